"""Build manifests of URLs to fetch by scanning crawled pages. Nothing is downloaded here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.functions import urls
from baudbook.functions.text import all_matches

# A listing is named after its area code. The name can appear in links, link text or comments.
LISTING_NAME_PATTERN = r"([0-9]{1,3})\.txt"
SITE_LINK_PATTERN = r'href="(/[^"]*)"'


def extract_page_matches(
    pages: DataFrame, pattern: str, output_column: str
) -> DataFrame:
    """Explode `html` into one row per match: a 1-based `match_no` and the first capture group."""
    matches = F.posexplode(all_matches("html", pattern)).alias(
        "match_no", output_column
    )
    return (
        pages.select("*", matches)
        .drop("html")
        .withColumn("match_no", F.col("match_no") + 1)
    )


def extract_listing_mentions(pages: DataFrame) -> DataFrame:
    """Return each mention of a listing with its `file_key` and `target_url`."""
    return extract_page_matches(pages, LISTING_NAME_PATTERN, "file_key").withColumn(
        "target_url", _page_relative_listing_url()
    )


def get_listing_requests(pages: DataFrame) -> DataFrame:
    """Return one row per page and distinct `target_url` that it mentions."""
    file_keys = F.explode(F.array_distinct(all_matches("html", LISTING_NAME_PATTERN)))
    return pages.withColumn("file_key", file_keys).withColumn(
        "target_url", _page_relative_listing_url()
    )


def build_listing_manifest(
    pages: DataFrame, download_folder: str = "downloads"
) -> DataFrame:
    """Build the download manifest with the URL and destination file of each listing mention."""
    file_name = F.concat(F.lit(f"{download_folder}/"), "file_key", F.lit(".txt"))
    return extract_listing_mentions(pages).select(
        "page_id", "match_no", "file_key", "target_url", file_name.alias("file_name")
    )


def build_link_manifest(
    pages: DataFrame, pattern: str = SITE_LINK_PATTERN
) -> DataFrame:
    """Return the paths captured by the pattern's first group, resolved against the page origin."""
    target_url = F.concat(urls.origin("url"), "link_path")
    return extract_page_matches(pages, pattern, "link_path").select(
        "page_id", "match_no", "link_path", target_url.alias("target_url")
    )


def listing_url(base_url: Column) -> Column:
    """Build a listing URL by appending KEY/KEY.txt to `base_url`, where KEY is `file_key`."""
    return F.concat(base_url, "file_key", F.lit("/"), "file_key", F.lit(".txt"))


def _page_relative_listing_url() -> Column:
    return listing_url(urls.directory("url"))
