"""Expose the records, the lookup table and the duration function to Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.functions.years import duration_sql
from baudbook.plans.reports.enrichment import enrich

RECORDS_VIEW = "boards"
LOOKUP_VIEW = "area_states"
DURATION_FUNCTION = "board_duration"


def publish_views(records_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Register both tables as global temporary views and return the enriched records.

    The records view is then replaced with the enriched records, so analysts need only one name.
    """
    spark = records_df.sparkSession
    register_duration_function(spark)
    records_df.createOrReplaceGlobalTempView(RECORDS_VIEW)
    lookup_df.createOrReplaceGlobalTempView(LOOKUP_VIEW)
    enriched_df = enrich(records_df, lookup_df)
    enriched_df.createOrReplaceGlobalTempView(RECORDS_VIEW)
    return enriched_df


def register_duration_function(spark: SparkSession) -> None:
    """Register the session-scoped SQL UDF `board_duration(start, end)`, which Catalyst inlines."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {DURATION_FUNCTION}(started STRING, ended STRING) "
        f"RETURNS INT RETURN {duration_sql('started', 'ended')}"
    )


def qualify_view_name(spark: SparkSession, view_name: str) -> str:
    """Return the qualified name of a global temporary view, usually `global_temp.VIEW`."""
    return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"


def query_duration_histogram(spark: SparkSession) -> DataFrame:
    """Query the records view for board counts by state and duration."""
    return spark.sql(f"""
        SELECT state_code, {DURATION_FUNCTION}(start_year, end_year) AS duration, count(*) AS boards
        FROM {qualify_view_name(spark, RECORDS_VIEW)}
        GROUP BY ALL
        """)
