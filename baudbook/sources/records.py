"""Readers for JSON Lines records that apply a fixed schema regardless of file contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.functions.json_text import is_blank_line, parse_object
from baudbook.schema import JSON_KEYS, RECORD_FIELDS, from_json_keys, string_columns
from baudbook.storage.folders import Folder, read_folders

RECORD_KEYS = tuple(JSON_KEYS.get(field, field) for field in RECORD_FIELDS)


def with_parsed_record(
    lines: DataFrame, keys: Sequence[str] = RECORD_KEYS
) -> DataFrame:
    """Parse `keys` from `line` into a `record` struct of strings, or null if not a JSON object."""
    return lines.withColumn("record", parse_object("line", string_columns(keys)))


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with the eight record fields and `duration`; other columns pass through.

    Blank lines are skipped. Any other line that is not a JSON object produces a row of nulls, so
    a corrupt file never fails the job and malformed records can still be counted.
    """
    passthrough_columns = [column for column in lines.columns if column != "line"]
    # Parse duration separately so that a type mismatch does not null out the other fields.
    duration = F.when(
        F.col("record.duration").isNotNull(),
        F.from_json("line", "duration int")["duration"],
    )
    records = with_parsed_record(
        lines.filter(~is_blank_line("line")), (*RECORD_KEYS, "duration")
    )
    fields = [F.col("record")[key].alias(key) for key in RECORD_KEYS]
    return from_json_keys(
        records.select(*passthrough_columns, *fields, duration.alias("duration"))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory; see `parse_record_lines`."""
    return parse_record_lines(spark.read.text(path).toDF("line"))


def read_written_records(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    """Read `build_records_writer` output, using the faster JSON source as it is well-formed."""
    return from_json_keys(
        read_folders(spark, folders, string_columns(RECORD_KEYS), "json")
    )
