"""Audits for data that the parser silently drops or misattributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.functions.aggregates import collect_ordered_list
from baudbook.functions.boards import PHONE_PATTERN, area_code
from baudbook.functions.logic import any_of
from baudbook.functions.text import all_matches, first_match, line_shape
from baudbook.operators.joins import join_lookup
from baudbook.plans.crawl.manifest import LISTING_NAME_PATTERN
from baudbook.plans.listings.parser import (
    extract_field_assignments,
    parse_phones,
    with_close_line,
)
from baudbook.plans.listings.patterns import (
    LISTING_PATTERNS,
    PHONE_LINE,
    is_separator,
    matches_field_pattern,
)
from baudbook.schema import RECORD_FIELDS
from baudbook.storage.scratch import materialize


def count_lost_phone_lines_per_file(lines: DataFrame) -> DataFrame:
    """Count each file's phone lines by outcome: parsed, overwritten or in an unclosed last block."""
    blocks = (
        with_close_line(lines.withColumn("is_phone", PHONE_LINE.test(F.col("line"))))
        .groupBy("file_id", "close_line")
        .agg(F.count("*").alias("lines"), F.count_if("is_phone").alias("phones"))
    )
    is_tail = F.col("close_line").isNull()
    is_record = ~is_tail & (F.col("phones") > 0)
    return blocks.groupBy("file_id").agg(
        F.sum("lines").alias("line_count"),
        F.count("close_line").alias("closed_blocks"),
        F.count_if(is_record).alias("record_count"),
        F.sum(F.when(is_record, F.col("phones") - 1).otherwise(0)).alias(
            "overwritten_phones"
        ),
        F.sum(F.when(is_tail, F.col("lines")).otherwise(0)).alias("tail_lines"),
        F.sum(F.when(is_tail, F.col("phones")).otherwise(0)).alias("tail_phones"),
    )


def find_overwritten_values(lines: DataFrame) -> DataFrame:
    """List, per record and field, the overwritten values that differ from the final value.

    Only overwritten values are collected, so a huge block with no phone or no closing separator
    uses no extra memory.
    """
    field_keys = ["file_id", "close_line", "field_name"]
    closed_block_lines = materialize(
        with_close_line(lines).filter("line_no < close_line")
    )
    assignments = materialize(
        extract_field_assignments(
            _filter_records_with_repeated_fields(closed_block_lines)
        )
    )
    final_values = assignments.groupBy(*field_keys).agg(
        F.max_by("field_value", "line_no").alias("kept_value")
    )
    return (
        join_lookup(assignments, final_values, field_keys)
        .filter(F.col("field_value") != F.col("kept_value"))
        .groupBy(*field_keys, "kept_value")
        .agg(collect_ordered_list("field_value", "line_no").alias("lost_values"))
    )


def find_phones_without_record(lines: DataFrame) -> DataFrame:
    """Find phone numbers that appear in a file's text but have no parsed record in that file."""
    parsed_phones = parse_phones(lines).select("file_id", "phone").distinct()
    return (
        lines.select(
            "file_id", "line_no", F.explode(all_matches("line", PHONE_PATTERN, 0))
        )
        .groupBy("file_id", F.col("col").alias("phone"))
        .agg(F.count("*").alias("mentions"), F.min("line_no").alias("first_line"))
        .join(parsed_phones, ["file_id", "phone"], "left_anti")
    )


def find_misfiled_records(
    downloads: DataFrame, lines: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find the records whose area code does not match the one in their file name."""
    file_keys = downloads.select(
        "file_id", first_match("url", rf"/{LISTING_NAME_PATTERN}\z").alias("file_key")
    )
    misfiled = (
        join_lookup(parse_phones(lines), file_keys, ["file_id"])
        .withColumn("area_code", area_code())
        .filter(F.col("area_code") != F.col("file_key"))
    )
    states = lookup.select("area_code", "state_code")
    for join_key, state_column in (
        ("file_key", "file_state"),
        ("area_code", "phone_state"),
    ):
        misfiled = join_lookup(
            misfiled, states.toDF(join_key, state_column), [join_key], "left"
        )
    return misfiled.select(
        "file_id", "close_line", "phone", "file_key", "file_state", "phone_state"
    )


def rank_unparsed_shapes(lines: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the most common shapes among the lines that match no parser pattern."""
    line = F.col("line")
    order_by = [F.desc("line_count"), F.asc("shape")]
    return (
        lines.filter((line != "") & ~is_separator() & ~matches_field_pattern())
        .groupBy(line_shape(line).alias("shape"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
        .select("shape", "rank_no", "line_count", "file_count")
    )


def _filter_records_with_repeated_fields(lines: DataFrame) -> DataFrame:
    """Filter to the lines of the few records that may assign the same field more than once."""
    line = F.col("line")
    block_keys = ["file_id", "close_line"]

    def may_assign(field: str) -> Column:
        return any_of(
            pattern.screen(line)
            for pattern in LISTING_PATTERNS
            if field in pattern.fields
        )

    has_repeated_field = any_of(
        F.count_if(may_assign(field)) > 1 for field in RECORD_FIELDS
    )
    candidates = (
        lines.groupBy(*block_keys)
        .agg((F.bool_or(PHONE_LINE.test(line)) & has_repeated_field).alias("wanted"))
        .filter("wanted")
    )
    return join_lookup(
        lines, materialize(candidates.select(*block_keys)), block_keys, "left_semi"
    )
