"""Discovery of named queries and the DuckDB reference SQL used to validate them."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_JOB_DIRS = [Path(__file__).parent / name for name in ("plans", "streaming")]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the batch and streaming `queries` modules, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for job_dir in _JOB_DIRS
        for module_info in pkgutil.walk_packages(
            [str(job_dir)], f"{__package__}.{job_dir.name}."
        )
        if module_info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the jobs' `.sql` files by name, inlining each `{{name}}` reference as a subquery."""
    paths = [path for job_dir in _JOB_DIRS for path in job_dir.rglob("*.sql")]
    templates = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in templates}
