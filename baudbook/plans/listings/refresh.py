"""A record store that is incrementally refreshed as listings are recrawled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.plans.crawl.downloads import get_latest_downloads
from baudbook.plans.listings.parser import PARSED_SCHEMA, parse_lines
from baudbook.schema import RECORD_FIELDS
from baudbook.storage.keyed_table import KeyedTable
from baudbook.storage.scratch import materialize


class ListingRecordStore:
    """Stores the records parsed from each listing's latest downloaded file.

    Each listing also has a marker row with a null `close_line`. It tracks the current file even
    if that file has no records, and is updated in the same commit as the records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"url string, fetched_at timestamp, {PARSED_SCHEMA}"
        self._table = KeyedTable(spark, path, schema, ["url", "close_line"])

    def refresh(self, batch: str, downloads: DataFrame, lines: DataFrame) -> None:
        """Replace records only for listings that have a newer file in this batch."""
        if self._table.has_batch(batch):
            return
        incoming = materialize(get_latest_downloads(downloads))
        version = F.struct("fetched_at", "file_id")
        existing_rows = self._table.read_matching(incoming.select("url"))
        current_versions = existing_rows.filter("close_line IS NULL").select(
            "url", version.alias("held")
        )
        updates = materialize(
            incoming.join(current_versions, "url", "left")
            .filter(F.col("held").isNull() | (version > F.col("held")))
            .drop("held")
        )
        parsed = parse_lines(
            join_lookup(lines, updates.select("file_id"), ["file_id"], "left_semi")
        )
        new_rows = join_lookup(parsed, updates, ["file_id"]).unionByName(
            updates, allowMissingColumns=True
        )
        stale_rows = join_lookup(
            existing_rows, updates.select("url"), ["url"], "left_semi"
        )
        self._table.upsert(batch, new_rows, replacing=stale_rows)

    def read(self) -> DataFrame:
        """Return the records, each with the `url` of its listing."""
        records = self._table.read().filter("close_line IS NOT NULL")
        return records.select("url", "file_id", "close_line", *RECORD_FIELDS)
