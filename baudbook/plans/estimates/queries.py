"""Entry points for the estimation and sampling jobs, which read their tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.estimates import phones, records
from baudbook.plans.reports.enrichment import read_records_with_state
from baudbook.sinks.tables import write_table
from baudbook.sources.tables import read_table
from baudbook.storage.scratch import output_path


def approx_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct phones per start year and state, with totals."""
    return phones.estimate_distinct_phones(read_records_with_state(spark, data_dir))


def approx_feed_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of the feed and use them to estimate daily, weekly and total reach."""
    sketches = phones.daily_sketches(read_table(spark, data_dir, "record_feed"))
    return phones.estimate_reach(
        write_table(sketches, output_path(spark, output_dir, "daily_sketches"))
    )


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of known board duration per software product, for box plots."""
    return records.compute_duration_quartiles(
        read_table(spark, data_dir, "board_records")
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent board names (heavy hitters) in a long-tailed distribution."""
    return records.find_frequent_names(read_table(spark, data_dir, "board_records"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 records per state for manual review."""
    return records.sample_per_state(read_records_with_state(spark, data_dir))
