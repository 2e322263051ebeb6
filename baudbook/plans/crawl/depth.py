"""Crawl depth of each index page, measured from the nearest front page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.urls import host
from baudbook.operators.joins import join_lookup
from baudbook.operators.paths import find_nearest_origin
from baudbook.plans.crawl.manifest import extract_page_matches
from baudbook.storage.scratch import materialize

ANY_LINK_PATTERN = r'href="([^"]*)"'
FRONT_PAGE_SUFFIX = "/index.html"


def compute_crawl_depth(pages: DataFrame) -> DataFrame:
    """Return each URL's `depth` in links from the nearest `front_url`, or null if unreachable.

    A link counts if it appears in any fetch of a page and exactly matches a fetched URL.
    """
    nodes = materialize(pages.select(F.col("url").alias("node")).distinct())
    links = (
        extract_page_matches(pages, ANY_LINK_PATTERN, "target")
        .select(F.col("url").alias("source"), "target")
        .distinct()
    )
    links = join_lookup(links, nodes.toDF("target"), ["target"], "left_semi")
    links = links.withColumn("region", host("source"))
    reachable = find_nearest_origin(
        links, nodes.filter(F.col("node").endswith(FRONT_PAGE_SUFFIX))
    )
    return nodes.join(reachable, "node", "left").toDF("url", "depth", "front_url")
