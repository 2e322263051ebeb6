"""Reconcile download attempts with index pages and pair successive downloads of each URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.operators.ranking import keep_last
from baudbook.operators.sequences import Sequences
from baudbook.plans.crawl.manifest import extract_listing_mentions

HTTP_OK = 200


def is_saved() -> Column:
    """Return whether an attempt saved its listing. Status is null if the host did not respond."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return each `url` with the `fetched_at` and `file_id` of its latest successful download."""
    saved = downloads.filter(is_saved()).select("url", "fetched_at", "file_id")
    return keep_last(saved, ["url"], ["fetched_at", "file_id"])


def reconcile_downloads(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Assign each (page, URL) pair an `outcome`: unlisted, missing, saved or failed.

    Mentions and attempts are unioned and counted in one aggregation instead of a full outer join.
    """
    mentions = extract_listing_mentions(pages).select(
        "page_id", F.col("target_url").alias("url")
    )
    attempts = downloads.select("page_id", "url", is_saved().alias("saved"))
    outcome = (
        F.when(F.col("mentions") == 0, "unlisted")
        .when(F.col("attempts") == 0, "missing")
        .when(F.col("saved"), "saved")
        .otherwise("failed")
    )
    return (
        mentions.unionByName(attempts, allowMissingColumns=True)
        .groupBy("page_id", "url")
        .agg(
            F.count_if(F.col("saved").isNull()).alias("mentions"),
            F.count("saved").alias("attempts"),
            F.bool_or("saved").alias("saved"),
        )
        .select("page_id", "url", "mentions", "attempts", outcome.alias("outcome"))
    )


def retry_list(reconciled: DataFrame) -> DataFrame:
    """Return the requested listings whose download is missing or failed."""
    return reconciled.filter(F.col("outcome").isin("missing", "failed"))


def pair_successive_downloads(downloads: DataFrame) -> DataFrame:
    """Pair each saved `file_id` with the `previous_file_id` of its URL, null for the first."""
    saved = downloads.filter(is_saved()).select("url", "fetched_at", "file_id")
    return (
        Sequences.by_sort(saved, ["url"], ["fetched_at", "file_id"])
        .with_previous("previous_file_id", F.col("file_id"))
        .to_frame()
        .select("file_id", "previous_file_id")
    )
