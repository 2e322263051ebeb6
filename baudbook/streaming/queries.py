"""Run the streaming jobs by replaying a directory of tables, with a mid-stream stop and restart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.sources.tables import read_tables
from baudbook.storage.scratch import scratch_path
from baudbook.streaming import crawl, listings, records
from baudbook.streaming.job import StreamJob
from baudbook.streaming.replay import replay


def stream_parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listing lines incrementally, preserving open blocks across batches and restarts."""
    return _replay(
        listings.ListingParser, spark, data_dir, F.col("line_no"), instalments=3
    )


def stream_enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming JSON record lines and append them to the enriched report."""
    return _replay(records.RecordEnricher, spark, data_dir, F.col("line_id"))


def stream_starts_per_year_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the starts report from a feed with at-least-once delivery."""
    return _replay(
        records.StartsAggregator, spark, data_dir, F.unix_micros("arrived_at")
    )


def stream_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming records against both the feed and the existing collection."""
    return _replay(
        records.RecordDeduplicator, spark, data_dir, F.unix_micros("arrived_at")
    )


def stream_current_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a phone directory with the latest delivered record and state for each number."""
    return _replay(
        records.PhoneDirectoryUpdater, spark, data_dir, F.unix_micros("arrived_at")
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records by collection date and state, counting late arrivals separately."""
    return _replay(
        records.DailyDeliveryCounter, spark, data_dir, F.unix_micros("arrived_at")
    )


def stream_download_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed file in a running crawl was saved within an hour."""
    return _replay(crawl.DownloadMatcher, spark, data_dir, F.unix_micros("fetched_at"))


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a running crawl's downloads by host and count the failures in each session."""
    return _replay(crawl.CrawlSessions, spark, data_dir, F.unix_micros("fetched_at"))


def _replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    position: Column,
    instalments: int = 2,
) -> DataFrame:
    job = job_class.on_collection(spark, data_dir, scratch_path(spark, "stream"))
    tables = read_tables(spark, data_dir, *job_class.streamed_tables)
    return replay(job, *tables, position=position, instalments=instalments)
