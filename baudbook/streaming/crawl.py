"""Streaming jobs that monitor a running crawl."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from baudbook.functions import urls
from baudbook.functions.times import seconds_between
from baudbook.plans.crawl.downloads import is_saved
from baudbook.plans.crawl.manifest import get_listing_requests
from baudbook.storage.folders import read_folders
from baudbook.storage.keyed_table import KeyedTable
from baudbook.streaming.job import BatchWritingJob, StreamJob, batch_name

SESSION_GAP_SECONDS = 30 * 60


class DownloadMatcher(StreamJob):
    """Joins the index page and download streams to find listings saved within an hour.

    Requests and matches are logged as they arrive, so pending requests are visible immediately.
    The join keeps its rows in the state store, so either stream may be arbitrarily late. Set the
    watermark delay, `lateness`, only if an upper bound is known: rows behind both streams'
    watermarks are evicted and remain unmatched. Each request's downloads are salted across
    `salts` join keys; this value must not change between restarts.
    """

    streamed_tables = ("index_pages", "downloads")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness: str | None = None,
        salts: int = 8,
    ) -> None:
        super().__init__(spark, path)
        self._lateness = lateness
        self._salts = salts
        self._log = self.folder / "log"

    def read(self) -> DataFrame:
        """Return one row per request-download match, and one with nulls per unmatched request."""
        schema = (
            "page_id bigint, target_url string, file_id bigint, wait_seconds bigint"
        )
        log = read_folders(self.spark, [self._log], schema)
        unmatched = (
            log.groupBy("page_id", "target_url")
            .agg(
                F.max("file_id").alias("file_id"),
                F.max("wait_seconds").alias("wait_seconds"),
            )
            .filter(F.col("file_id").isNull())
        )
        return log.filter(F.col("file_id").isNotNull()).unionByName(unmatched)

    def _writer(self, pages: DataFrame, downloads: DataFrame) -> DataStreamWriter:
        if self._lateness:
            pages = pages.withWatermark("fetched_at", self._lateness)
            downloads = downloads.withWatermark("fetched_at", self._lateness)
        requests = get_listing_requests(pages).select(
            "page_id", "target_url", F.col("fetched_at").alias("requested_at")
        )
        saved_downloads = downloads.filter(is_saved()).select(
            "page_id",
            F.col("url").alias("target_url"),
            F.pmod(F.hash("file_id"), F.lit(self._salts)).alias("salt"),
            "file_id",
            F.col("fetched_at").alias("saved_at"),
        )
        wait_seconds = F.floor(seconds_between("requested_at", "saved_at"))
        matches = (
            requests.withColumn("salt", F.explode(F.lit(list(range(self._salts)))))
            .join(saved_downloads, ["page_id", "target_url", "salt"])
            .filter(
                "saved_at >= requested_at AND saved_at <= requested_at + INTERVAL 1 HOUR"
            )
            .select(
                "page_id", "target_url", "file_id", wait_seconds.alias("wait_seconds")
            )
        )
        log = matches.unionByName(
            requests.drop("requested_at"), allowMissingColumns=True
        )
        return log.writeStream.format("parquet").option("path", self._log.path)


class CrawlSessions(BatchWritingJob):
    """Maintains a table of per-host download sessions, split at gaps of over 30 minutes.

    Each batch is pre-aggregated to one partial session per host and half hour, so even a hot host
    adds at most 48 rows per day to the window. These are then merged with stored sessions within
    the session gap, so an arbitrarily late download can extend a session or bridge two.
    """

    streamed_tables = ("downloads",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "host string, first_at timestamp, last_at timestamp, attempts long, failures long"
        self._sessions = KeyedTable(
            spark, f"{path}/sessions", schema, ["host", "first_at"]
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that may still be open."""
        return self._sessions.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            urls.host("url").alias("host"),
            F.col("fetched_at").alias("first_at"),
            F.col("fetched_at").alias("last_at"),
            F.lit(1).alias("attempts"),
            (~is_saved()).cast("int").alias("failures"),
        ).filter(F.col("host").isNotNull())

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = F.floor(F.unix_seconds("first_at") / SESSION_GAP_SECONDS)
        earliest_start = batch_df.select(F.min("first_at")).scalar()
        is_within_gap = (
            seconds_between("last_at", earliest_start) <= SESSION_GAP_SECONDS
        )
        stored = self._sessions.read_matching(batch_df.select("host")).filter(
            is_within_gap
        )
        host_window = Window.partitionBy("host").orderBy("first_at")
        prev_end = F.max("last_at").over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        partials = (
            stored.unionByName(
                _merge_partial_sessions(batch_df.withColumn("group", time_bucket))
            )
            .withColumn(
                "after_gap", seconds_between(prev_end, "first_at") > SESSION_GAP_SECONDS
            )
            .withColumn("group", F.count_if("after_gap").over(host_window))
        )
        self._sessions.upsert(
            batch_name(batch_id), _merge_partial_sessions(partials), replacing=stored
        )


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("host", "group").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
    )
    return merged.drop("group")
