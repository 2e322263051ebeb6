"""Merge and count year spans, defined by inclusive `first_year` and `last_year` columns.

Spans are counted from their endpoints and never exploded into one row per year. Years have four
digits, so after the first aggregation a key has at most about 10,000 rows in any window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent spans into contiguous year ranges."""
    window = Window.partitionBy(*keys).orderBy("first_year")
    max_previous_end = F.max("last_year").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, "first_year")
        .agg(F.max("last_year").alias("last_year"))
        .withColumn("_after_gap", F.col("first_year") > max_previous_end + 1)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .drop("_run")
    )


def count_at_endpoints(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count spans for each key and `calendar_year` in which a span starts or ends.

    `opened` counts spans that start in the year, `closed` those that end in it, and `running` those
    that include it.
    """
    return _with_running_count(_aggregate_endpoints(spans, keys), keys)


def count_per_year(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count spans like `count_at_endpoints`, but for every year from a key's first to its last."""
    year = F.col("calendar_year")
    gap_end = F.lead(year - 1).over(Window.partitionBy(*keys).orderBy(year))
    years = (
        _aggregate_endpoints(spans, keys)
        .withColumn("_years", F.sequence(year, F.coalesce(gap_end, year)))
        .select(
            *keys,
            "opened",
            "closed",
            F.posexplode("_years").alias("_gap", "calendar_year")
        )
    )
    zero_filled_counts = {
        count_col: F.when(F.col("_gap") == 0, F.col(count_col)).otherwise(0)
        for count_col in ("opened", "closed")
    }
    return _with_running_count(years.withColumns(zero_filled_counts), keys)


def _aggregate_endpoints(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = F.posexplode(F.array("first_year", "last_year")).alias(
        "_end", "calendar_year"
    )
    return (
        spans.select(*keys, endpoints)
        .groupBy(*keys, "calendar_year")
        .agg(
            F.count_if(F.col("_end") == 0).alias("opened"),
            F.count_if(F.col("_end") == 1).alias("closed"),
        )
    )


def _with_running_count(years: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("calendar_year")
    active_count = F.sum(F.col("opened") - F.col("closed")).over(window) + F.col(
        "closed"
    )
    return years.select(
        *keys, "calendar_year", "opened", "closed", active_count.alias("running")
    )
