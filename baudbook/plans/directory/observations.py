"""A common schema and precedence order for collected records and feed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import has_phone
from baudbook.schema import DETAIL_FIELDS, string_columns

# The latest observation takes precedence. Ties go to feed records, then to the highest source ID.
PRECEDENCE_COLUMNS = ("collected_at", "from_feed", "source_id")


def observation_schema(fields: Sequence[str] = DETAIL_FIELDS) -> str:
    """Return the DDL schema for observations with the given fields."""
    precedence_ddl = "collected_at timestamp, from_feed boolean, source_id bigint"
    return f"phone string, {string_columns(fields)}, {precedence_ddl}"


def from_records(records: DataFrame) -> DataFrame:
    """Convert collected records to observations, dropping those without a phone."""
    return _observations(records, "record_id", from_feed=False)


def from_feed(feed: DataFrame) -> DataFrame:
    """Convert feed records to observations, dropping those without a phone."""
    return _observations(feed, "delivery_id", from_feed=True)


def _observations(records: DataFrame, id_column: str, from_feed: bool) -> DataFrame:
    return records.filter(has_phone()).select(
        "phone",
        *DETAIL_FIELDS,
        "collected_at",
        F.lit(from_feed).alias("from_feed"),
        F.col(id_column).alias("source_id"),
    )
