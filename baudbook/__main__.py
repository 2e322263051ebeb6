"""Entry point for `python -m baudbook` and spark-submit."""

import sys

from baudbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
