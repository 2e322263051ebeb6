"""Recrawl scheduling: the fetch queue and the estimated change rate of each listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.times import SECONDS_PER_DAY, seconds_between
from baudbook.functions.urls import host
from baudbook.operators.sequences import Sequences
from baudbook.plans.crawl.changes import classify_downloads
from baudbook.plans.crawl.downloads import is_saved
from baudbook.plans.crawl.manifest import get_listing_requests
from baudbook.storage.scratch import materialize


def build_fetch_queue(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Queue the distinct listings that have not been saved since a page last mentioned them.

    `turn_no` starts at 1 per host, so a downloader that follows it round-robin requests one file
    at a time from each host. Listings that were never saved come first, then the stalest. URLs
    without a host cannot be fetched and are dropped.
    """
    requested = get_listing_requests(pages).selectExpr(
        "target_url", "fetched_at AS named_at"
    )
    saved = downloads.filter(is_saved()).selectExpr(
        "url AS target_url", "fetched_at AS saved_at"
    )
    due_listings = (
        requested.unionByName(saved, allowMissingColumns=True)
        .groupBy("target_url")
        .agg(F.max("named_at").alias("named_at"), F.max("saved_at").alias("saved_at"))
        .filter("saved_at IS NULL OR saved_at < named_at")
        .select(host("target_url").alias("host"), "*")
        .filter(F.col("host").isNotNull())
    )
    host_queues = Sequences.by_sort(
        materialize(due_listings), ["host"], ["saved_at", "target_url"]
    )
    return host_queues.with_number("turn_no").to_frame()


def estimate_change_rates(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate `changes_per_day` for each URL saved at two or more distinct times.

    A revisit detects at most one change, so the naive ratio is biased low. The estimator corrects
    for this (Cho and Garcia-Molina, "Estimating Frequency of Change", 2003).
    """
    revisits = F.col("revisits")
    changes = F.col("changes")
    observed_days = (
        seconds_between(F.min("fetched_at"), F.max("fetched_at")) / SECONDS_PER_DAY
    )
    changes_per_revisit = F.log((revisits + 0.5) / (revisits - changes + 0.5))
    return (
        downloads.join(classify_downloads(downloads, lines), "file_id")
        .groupBy("url")
        .agg(
            F.count("previous_file_id").alias("revisits"),
            F.count_if(F.col("verdict") == "changed").alias("changes"),
            observed_days.alias("observed_days"),
        )
        .filter(F.col("observed_days") > 0)
        .withColumn(
            "changes_per_day", changes_per_revisit * revisits / F.col("observed_days")
        )
    )
