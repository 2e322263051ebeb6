"""Checks for field completeness and for records excluded from the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code, has_phone
from baudbook.functions.text import strip
from baudbook.functions.times import utc_month
from baudbook.functions.years import valid_year
from baudbook.plans.reports.enrichment import with_state
from baudbook.schema import RECORD_FIELDS


def count_unmatched_codes(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count records and starts for each area code missing from the lookup."""
    return (
        records.groupBy(area_code().alias("area_code"))
        .agg(
            F.count("*").alias("record_count"),
            F.count("start_year").alias("lost_starts"),
        )
        .join(lookup, "area_code", "left_anti")
    )


def count_outcomes_per_month(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count each month's records by their first failed check, or as `good_start` if none fails."""
    outcomes = {
        "no_phone": ~has_phone(),
        "unknown_area": F.col("state_code").isNull(),
        "no_start": F.col("start_year").isNull(),
        "odd_start": valid_year("start_year").isNull(),
        "good_start": F.lit(True),
    }
    return (
        with_state(records, lookup, "left")
        .withColumn(
            "fate",
            F.coalesce(
                *[F.when(condition, outcome) for outcome, condition in outcomes.items()]
            ),
        )
        .groupBy(utc_month("collected_at").alias("collected_month"))
        .agg(
            F.count("*").alias("record_count"),
            *[
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in outcomes
            ],
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per field and collection month.

    Values are pre-aggregated, so trimming and length checks run once per distinct value.
    """
    value, count = F.col("value"), F.col("count")
    return (
        records.withColumn("collected_month", utc_month("collected_at"))
        .unpivot("collected_month", list(RECORD_FIELDS), "field_name", "value")
        .groupBy("collected_month", "field_name", "value")
        .count()
        .groupBy("collected_month", "field_name")
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(strip(value) == "", count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
