"""Board record fields and the mapping between column names and JSON keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

RECORD_FIELDS = (
    "city",
    "state",
    "end_year",
    "start_year",
    "name",
    "phone",
    "software",
    "sysop",
)

# Descriptive board attributes: every field except the phone number.
DETAIL_FIELDS = tuple(field for field in RECORD_FIELDS if field != "phone")

# Columns whose JSON key differs from the column name. `end` and `count` clash with SQL built-ins.
JSON_KEYS = {"end_year": "end", "start_year": "start", "starts": "count"}


def string_columns(names: Sequence[str]) -> str:
    """Return a DDL schema with one string column per name."""
    return ", ".join(f"`{name}` string" for name in names)


def to_json_keys(df: DataFrame) -> DataFrame:
    """Rename columns to the keys used in JSON files."""
    return df.withColumnsRenamed(JSON_KEYS)


def from_json_keys(df: DataFrame) -> DataFrame:
    """Rename the keys used in JSON files to column names."""
    return df.withColumnsRenamed({key: column for column, key in JSON_KEYS.items()})
