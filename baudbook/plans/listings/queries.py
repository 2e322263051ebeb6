"""Entry points for the listing jobs. Each reads its input tables from `data_dir`."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.listings import audits, parser, recovery, salvage
from baudbook.plans.listings.batches import RecordStore
from baudbook.plans.listings.folders import DownloadFolder
from baudbook.plans.listings.refresh import ListingRecordStore
from baudbook.sinks.records import append_records
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.drills import InjectedFailure, fail_on_call
from baudbook.storage.scratch import output_path, scratch_path


def parse_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all listing lines into records and append them to a JSON Lines directory."""
    records = parser.parse_lines(_lines(spark, data_dir))
    append_records(records, output_path(spark, output_dir, "records"))
    return records


def parse_listings_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse in batches, fail between a write and its commit, resume, and return stored counts."""
    lines = _lines(spark, data_dir)
    path = scratch_path(spark, "record-store")
    with suppress(InjectedFailure):
        RecordStore(spark, path).add(lines, on_written=fail_on_call(2))
    resumed_store = RecordStore(spark, path)
    resumed_store.add(lines)
    return resumed_store.summary()


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of raw files with mixed encodings and line endings as numbered lines."""
    return _unpack_download_folder(spark, data_dir).lines()


def parse_listing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a directory of raw files and append the records under that same directory."""
    return _unpack_download_folder(spark, data_dir).parse()


def ingest_saved_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a saved crawl's manifest and records, and reconcile saved and requested files."""
    crawl = _unpack_download_folder(spark, data_dir, output_dir)
    manifest_path = output_path(spark, output_dir, "manifest")
    return crawl.account(
        crawl.write_manifest("http://lists.example/", manifest_path), crawl.parse()
    )


def refresh_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the records from three out-of-order batches of recrawls."""
    downloads, lines = read_tables(spark, data_dir, "downloads", "listing_lines")
    store = ListingRecordStore(spark, scratch_path(spark, "listing-records"))
    for batch_no in range(3):
        store.refresh(
            f"batch-{batch_no}",
            downloads.filter(f"pmod(file_id, 3) = {batch_no}"),
            lines,
        )
    return store.read()


def segment_listing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the listings into numbered blocks to index the raw text."""
    return parser.index_blocks(_lines(spark, data_dir))


def extract_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field names and values extracted from each listing line."""
    return parser.extract_field_assignments(_lines(spark, data_dir))


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boards that the parser retains and drops, per file."""
    return audits.count_lost_phone_lines_per_file(_lines(spark, data_dir))


def overwritten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field values overwritten by a later line in the same block."""
    return audits.find_overwritten_values(_lines(spark, data_dir))


def lost_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that appear in a listing but in none of its parsed records."""
    return audits.find_phones_without_record(_lines(spark, data_dir))


def misfiled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boards listed in the file for a different area code."""
    return audits.find_misfiled_records(
        *read_tables(spark, data_dir, "downloads", "listing_lines", "area_codes")
    )


def unparsed_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most common formats among lines that match no pattern."""
    return audits.rank_unparsed_shapes(_lines(spark, data_dir))


def recover_unparsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover phones, locations and years from unparsed lines using parsed-line statistics."""
    return recovery.recover_fields(_lines(spark, data_dir))


def salvage_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records lost to malformed separators, nonstandard phones or truncated files."""
    return salvage.salvage_records(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_lines")


def _unpack_download_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DownloadFolder:
    files = read_table(spark, data_dir, "listing_files")
    return DownloadFolder.unpack(files, output_path(spark, output_dir, "downloads"))
