"""Parse numbered listing lines into blocks and records.

Input rows are (`file_id`, `line_no`, `line`) in any order. Large files are processed in chunks,
so parallelism is not limited by file size or block size.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import has_phone
from baudbook.functions.logic import any_of
from baudbook.operators.blocks import resolve_block_fields
from baudbook.operators.sequences import Sequences
from baudbook.plans.listings.patterns import (
    LISTING_PATTERNS,
    PHONE_LINE,
    FieldPattern,
    extract_field_values,
    is_separator,
)
from baudbook.schema import RECORD_FIELDS, string_columns

PARSED_SCHEMA = f"file_id bigint, close_line bigint, {string_columns(RECORD_FIELDS)}"


def parse_lines(
    lines: DataFrame,
    file: str = "file_id",
    patterns: Sequence[FieldPattern] = LISTING_PATTERNS,
) -> DataFrame:
    """Return one record per closed block that has a phone, keyed by file and `close_line`.

    Each field takes its last value in the block. Lines after a file's last separator are dropped.
    Custom `patterns` may extract additional fields, but one of them must extract `phone`.
    The result is eagerly materialized, so it can be reused without recomputation.
    """
    prefilters = dict.fromkeys(pattern.screen for pattern in reversed(patterns))
    candidate_lines = lines.filter(
        is_separator() | any_of(prefilter(F.col("line")) for prefilter in prefilters)
    )
    field_exprs = extract_field_values(patterns)
    return filter_record_blocks(
        resolve_block_fields(
            candidate_lines, [file], "line_no", is_separator(), field_exprs
        )
    )


def parse_phones(lines: DataFrame) -> DataFrame:
    """Parse only the `phone` of each record, to avoid shuffling the other fields' lines."""
    return parse_lines(lines, patterns=[replace(PHONE_LINE, fields=("phone",))])


def filter_record_blocks(blocks: DataFrame) -> DataFrame:
    """Filter resolved blocks to those that are closed and have a phone."""
    records = blocks.filter(F.col("closed") & has_phone()).drop("closed")
    return records.withColumnRenamed("line_no", "close_line")


def with_close_line(lines: DataFrame) -> DataFrame:
    """Add `close_line`: the `line_no` of the block's closing separator, or null if it has none."""
    flagged_lines = lines.withColumn(
        "_separator", F.when(is_separator(), F.col("line_no"))
    )
    return (
        Sequences.by_position(flagged_lines, ["file_id"], "line_no")
        .with_next("close_line", F.col("_separator"))
        .to_frame()
        .withColumn("close_line", F.coalesce("_separator", "close_line"))
        .drop("_separator")
    )


def extract_field_assignments(
    lines: DataFrame, patterns: Sequence[FieldPattern] = LISTING_PATTERNS
) -> DataFrame:
    """Replace `line` with one (`field_name`, `field_value`) row per extracted field."""
    passthrough_cols = [column for column in lines.columns if column != "line"]
    field_exprs = extract_field_values(patterns)
    stack_args = [arg for field in field_exprs for arg in (F.lit(field), F.col(field))]
    return (
        lines.withColumns(field_exprs)
        .select(
            *passthrough_cols,
            F.stack(F.lit(len(field_exprs)), *stack_args).alias(
                "field_name", "field_value"
            ),
        )
        .filter(F.col("field_value").isNotNull())
    )


def index_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's 1-based number within its file, line range, size and `closed` flag."""
    flagged_lines = lines.select("file_id", "line_no", is_separator().alias("closes"))
    return (
        Sequences.by_position(flagged_lines, ["file_id"], "line_no")
        .with_number("block_no", step_after=F.col("closes"))
        .to_frame()
        .groupBy("file_id", "block_no")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("line_count"),
            F.bool_or("closes").alias("closed"),
        )
    )
