"""File I/O inside tasks, using Arrow's file systems (mounted, HDFS, S3, GCS, Azure)."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    # Hadoop's scheme for S3 is s3a, and Arrow's is s3.
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", path), safe="/:@"))


@contextmanager
def whole_file(
    file_system: fs.FileSystem, path: str, drafts: str = ""
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate tasks are safe.

    The hidden temporary file is staged in `drafts`, which defaults to the target's directory.
    """
    parent = posixpath.dirname(path)
    temp_path = f"{drafts or parent}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
