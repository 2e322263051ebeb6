"""Record deduplication and field-level merging of each board's versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.aggregates import last_non_null
from baudbook.functions.boards import has_phone
from baudbook.functions.text import fold
from baudbook.operators.skew import should_pre_aggregate
from baudbook.schema import DETAIL_FIELDS, RECORD_FIELDS

# Approximate size of a partial aggregate relative to an input record. It also holds the
# normalized name, plus a timestamp and an id for every value.
_PARTIAL_MERGE_SIZE_FACTOR = 1.6


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records that match exactly on all fields, keeping the lowest record id."""
    return (
        records.groupBy(*RECORD_FIELDS)
        .agg(
            F.min("record_id").alias("record_id"),
            F.count("*").alias("copies"),
            F.min("collected_at").alias("first_collected"),
            F.max("collected_at").alias("last_collected"),
        )
        .select(
            "record_id", *RECORD_FIELDS, "copies", "first_collected", "last_collected"
        )
    )


def merge_fields(records: DataFrame) -> DataFrame:
    """Merge records by phone and normalized name, keeping the latest non-null value of each field.

    Fields are resolved independently, so they may come from different records. The phone column is
    scanned first, and map-side aggregation is used only if phones are heavily duplicated.
    """
    records = records.filter(has_phone())
    use_pre_aggregation = should_pre_aggregate(
        records, ["phone"], _PARTIAL_MERGE_SIZE_FACTOR
    )
    # Sorting by phone puts similar rows next to each other, which improves shuffle compression.
    repartitioned = (
        records.filter(~use_pre_aggregation)
        .sortWithinPartitions("phone")
        .repartition("phone")
    )
    return _merge_boards(repartitioned).unionByName(
        _merge_boards(records.filter(use_pre_aggregation))
    )


def _merge_boards(records: DataFrame) -> DataFrame:
    recency = F.struct("collected_at", "record_id")
    return (
        records.withColumn("name_key", fold("name"))
        .filter(F.col("name_key") != "")
        .groupBy("phone", "name_key")
        .agg(
            *[last_non_null(field, recency) for field in DETAIL_FIELDS],
            F.count("*").alias("record_count"),
        )
    )
