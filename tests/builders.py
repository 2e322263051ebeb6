"""Test data builders. All boards, people, numbers and sites in the tests are fictional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baudbook.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from baudbook.sources.tables import SCHEMAS

# Force the large-data code paths on small tables: disable broadcasts and trigger skew handling.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES: 0,
    HOT_GROUP_ROWS: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

SEPARATOR_LINE = (
    "--------------+-----------------------------------------------------------"
)


def at(**offset):
    """Return a timestamp offset from 2024-07-01 00:00 UTC, e.g. `at(hours=2)`."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(**offset)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. Missing dict keys become null."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(spark, name, rows):
    """Build a DataFrame with the schema of the named collection table."""
    return make_df(spark, SCHEMAS[name], rows)


def records(spark, *fields):
    """Build a `board_records` DataFrame with one row per dict and ids starting at 1."""
    rows = [
        {"record_id": n, "collected_at": at(), **record}
        for n, record in enumerate(fields, 1)
    ]
    return table(spark, "board_records", rows)


def make_delivery(delivery_id, **fields):
    """Build a `record_feed` row with default timestamps."""
    return {
        "delivery_id": delivery_id,
        "collected_at": at(),
        "arrived_at": at(),
        **fields,
    }


def lookup(spark, states=None):
    """Build an `area_codes` lookup table from a dict of area code to state."""
    return table(spark, "area_codes", (states or {"512": "TX", "515": "IA"}).items())


def make_listing_df(spark, *lines):
    """Build a `listing_lines` DataFrame for a single file with id 1."""
    return table(
        spark, "listing_lines", [(1, n, line) for n, line in enumerate(lines, 1)]
    )


def write_rows(path, name, rows):
    """Write rows to a Parquet file with the schema of the named collection table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(SCHEMAS[name], rows), path)


def write_collection(folder, **tables):
    """Write every collection table to `folder` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def list_part_files(folder):
    """Map each part file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in sorted(Path(folder).rglob("part-*"))
    }


def read_output_lines(folder):
    """Return the lines of all part files under `folder`."""
    texts = [path.read_text(encoding="utf-8") for path in list_part_files(folder)]
    return [line for text in texts for line in text.split("\n")[:-1]]


def read_output_objects(folder):
    """Return the parsed objects from the JSON Lines part files under `folder`."""
    return [json.loads(line) for line in read_output_lines(folder)]


def _make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
