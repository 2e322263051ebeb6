"""The two count reports. Years are grouped as raw strings, so '199?' is a distinct year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baudbook.sinks.reports import STARTS_PER_STATE, STARTS_PER_YEAR, Report
from baudbook.storage.keyed_table import KeyedTable


def count_starts(enriched_df: DataFrame, report: Report) -> DataFrame:
    """Count records with a non-null start year, grouped by the report's sort columns."""
    started_df = enriched_df.filter(F.col("start_year").isNotNull())
    return started_df.groupBy(*report.order).agg(F.count("*").alias("starts"))


def aggregate_durations(enriched_df: DataFrame) -> DataFrame:
    """Aggregate board counts and durations by start year and state, including null keys."""
    return enriched_df.groupBy(*STARTS_PER_STATE.order).agg(
        F.count("*").alias("boards"),
        F.sum("duration").alias("duration_sum"),
        F.avg("duration").alias("mean_duration"),
    )


def sum_over_states(state_counts_df: DataFrame) -> DataFrame:
    """Roll up the per-state report into the yearly report without rescanning the records."""
    return state_counts_df.groupBy("start_year").agg(F.sum("starts").alias("starts"))


def open_starts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the incrementally updated table of start counts per year and state."""
    schema = "start_year string, state_code string, starts bigint"
    return KeyedTable(spark, path, schema, STARTS_PER_STATE.order, buckets=1)


def preview_count_reports(enriched_df: DataFrame) -> DataFrame:
    """Return the first rows of both count reports, with a 1-based `row_no`."""
    state_counts_df = count_starts(enriched_df, STARTS_PER_STATE)
    return _numbered_preview(STARTS_PER_STATE, state_counts_df).unionByName(
        _numbered_preview(STARTS_PER_YEAR, sum_over_states(state_counts_df)),
        allowMissingColumns=True,
    )


def _numbered_preview(report: Report, df: DataFrame) -> DataFrame:
    row_no = F.row_number().over(Window.orderBy(*report.order))
    return report.preview(df).select(
        F.lit(report.name).alias("report"), row_no.alias("row_no"), "*"
    )
