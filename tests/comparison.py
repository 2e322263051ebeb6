"""Helpers for comparing Spark results with Python or DuckDB rows, ignoring row order."""

import contextlib
import io
import math
from datetime import datetime

import duckdb

from baudbook.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def collect_sorted_rows(df):
    """Return a DataFrame's rows as sorted tuples."""
    return _sort_rows(df.collect())


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, with a tolerance for floats."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    """Assert that column names, types and rows match a DuckDB query over the tables."""
    with open_tables(data_dir) as connection:
        result = connection.sql(query)
        expected_dtypes = list(
            zip(result.columns, (_to_spark_type(str(dtype)) for dtype in result.types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, result.fetchall())


def open_tables(data_dir):
    """Return an in-process DuckDB connection with a view per table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def fold_text(text):
    """Trim and lowercase text in plain Python, treating null as an empty string."""
    return (text or "").strip("".join(map(chr, range(0x21)))).lower()


def _to_spark_type(duckdb_type):
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_rows(rows):
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _normalize_value(value):
    return value.astimezone().isoformat() if isinstance(value, datetime) else value


def _close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
