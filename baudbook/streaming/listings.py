"""Incremental parsing of streamed listing lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.blocks import resolve_block_fields
from baudbook.plans.listings.parser import PARSED_SCHEMA, filter_record_blocks
from baudbook.plans.listings.patterns import extract_field_values, is_separator
from baudbook.schema import RECORD_FIELDS, string_columns
from baudbook.storage.folders import read_folders
from baudbook.storage.keyed_table import KeyedTable
from baudbook.streaming.job import BatchWritingJob, batch_name

_OPEN_BLOCK_SCHEMA = f"file_id bigint, line_no bigint, {string_columns(RECORD_FIELDS)}"


class ListingParser(BatchWritingJob):
    """Parses a stream of listing lines, ordered within each file, into the Parquet table `records`.

    Each micro-batch uses the batch parser, so large files are still split across tasks. The fields
    of each file's open block are stored separately, keyed by file. A later batch with lines from
    that file treats those fields as an extra line and leaves other files' open blocks unchanged.
    """

    streamed_tables = ("listing_lines",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._records = self.folder / "records"
        self._open_blocks = KeyedTable(
            spark, f"{path}/open_blocks", _OPEN_BLOCK_SCHEMA, ["file_id"]
        )

    def read(self) -> DataFrame:
        """Return the records whose closing separator has been processed."""
        return read_folders(
            self.spark, self._records.complete_children(), PARSED_SCHEMA
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Open blocks are committed last, so a batch recorded in that table is already complete.
        if self._open_blocks.has_batch(batch_name(batch_id)):
            return
        prev_blocks = self._open_blocks.read_matching(
            batch_df.select("file_id"), eager=True
        )
        lines = prev_blocks.withColumn("line", F.lit("")).unionByName(
            batch_df, allowMissingColumns=True
        )
        field_values = {
            field: F.coalesce(value, field)
            for field, value in extract_field_values().items()
        }
        blocks = resolve_block_fields(
            lines, ["file_id"], "line_no", is_separator(), field_values
        )
        records_writer = filter_record_blocks(blocks).write.format("parquet")
        (self._records / f"batch={batch_id}").write_once(records_writer)
        open_blocks = (
            blocks.filter("NOT closed")
            .drop("closed")
            .dropna("all", subset=RECORD_FIELDS)
        )
        self._open_blocks.upsert(
            batch_name(batch_id), open_blocks, replacing=prev_blocks
        )
