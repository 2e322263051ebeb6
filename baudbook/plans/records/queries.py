"""Entry points that run the record file jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.records import consolidation, repair, validation
from baudbook.sinks.records import append_records
from baudbook.sinks.tables import write_lines, write_table
from baudbook.sources.records import read_records, read_written_records
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import output_path, scratch_path


def read_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON-lines record files with the fixed schema, without failing on malformed lines."""
    path = scratch_path(spark, "record-files")
    write_lines(read_table(spark, data_dir, "record_lines"), path)
    return read_records(spark, path)


def append_records_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append `board_records`, then `record_feed`, to one JSON-lines directory and read it back."""
    path = output_path(spark, output_dir, "records")
    for records in read_tables(spark, data_dir, "board_records", "record_feed"):
        append_records(records, path)
    return read_written_records(spark, [Folder(spark, path)])


def quarantine_record_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid lines of a records file and quarantine the invalid ones with a reason."""
    lines, lookup = read_tables(spark, data_dir, "record_lines", "area_codes")
    accepted_path = output_path(spark, output_dir, "accepted")
    quarantine_path = output_path(spark, output_dir, "quarantine")
    return validation.quarantine(lines, lookup, accepted_path, quarantine_path).select(
        "line_id", "verdict"
    )


def compact_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records to a new table, removing duplicates appended by reruns."""
    deduplicated = consolidation.deduplicate_records(
        read_table(spark, data_dir, "board_records")
    )
    return write_table(deduplicated, output_path(spark, output_dir, "compacted"))


def merge_board_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each board's partial records, keeping the latest non-null value of each field."""
    return consolidation.merge_fields(read_table(spark, data_dir, "board_records"))


def repair_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records to a new table with normalized phones, states and years."""
    repaired = repair.repair_fields(read_table(spark, data_dir, "board_records"))
    return write_table(repaired, output_path(spark, output_dir, "repaired"))
