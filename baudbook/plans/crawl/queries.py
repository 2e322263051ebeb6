"""Entry points for the crawl jobs, which read their input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.crawl import changes, depth, downloads, manifest, recrawls
from baudbook.sinks.tables import write_table
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.scratch import materialize, output_path


def download_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the download manifest for the listing files mentioned in the fetched index pages."""
    targets = manifest.build_listing_manifest(
        read_table(spark, data_dir, "index_pages")
    )
    return write_table(targets, output_path(spark, output_dir, "manifest"), "json")


def page_link_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the internal links of all crawled pages as targets to fetch."""
    return manifest.build_link_manifest(read_table(spark, data_dir, "pages"))


def download_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile requested listings with download attempts, and write the retry list."""
    pages, attempts = read_tables(spark, data_dir, "index_pages", "downloads")
    reconciled = materialize(downloads.reconcile_downloads(pages, attempts))
    path = output_path(spark, output_dir, "retry_list")
    write_table(downloads.retry_list(reconciled), path, "json")
    return reconciled


def recrawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boards added, removed and changed between successive downloads of a listing."""
    return changes.find_changed_boards(
        *read_tables(spark, data_dir, "downloads", "listing_lines")
    )


def unchanged_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag downloads that are identical to the previous version and need no reparsing."""
    return changes.classify_downloads(
        *read_tables(spark, data_dir, "downloads", "listing_lines")
    )


def index_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index page's link depth from a front page, and identify unreachable pages."""
    return depth.compute_crawl_depth(read_table(spark, data_dir, "index_pages"))


def download_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each due listing once, round-robin by host to avoid overloading any of them."""
    return recrawls.build_fetch_queue(
        *read_tables(spark, data_dir, "index_pages", "downloads")
    )


def listing_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each listing changes, to decide how often to fetch it."""
    return recrawls.estimate_change_rates(
        *read_tables(spark, data_dir, "downloads", "listing_lines")
    )
