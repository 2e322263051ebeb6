"""Lenient listing parser for recovering boards that the strict parser drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import has_phone, standard_phone
from baudbook.functions.text import matches, strip
from baudbook.operators.blocks import resolve_block_fields
from baudbook.operators.joins import join_lookup
from baudbook.plans.listings.patterns import (
    LISTING_PATTERNS,
    PHONE_LINE,
    FieldPattern,
    extract_field_values,
    is_separator,
)
from baudbook.schema import RECORD_FIELDS

_LENIENT_SEPARATOR = r"[-=+]{20,}"
_LENIENT_PHONE_LINE = FieldPattern(
    r"(\(?\d{3}\)?[-./ ]?\d{3}[-./ ]?\d{4})\s*\|(.*)", ("phone", "name")
)
_NON_PHONE_PATTERNS = [
    pattern for pattern in LISTING_PATTERNS if pattern is not PHONE_LINE
]


def parse_leniently(lines: DataFrame) -> DataFrame:
    """Return one record per phone line, keyed by `file_id` and `phone_line` (its line number).

    Lines are stripped first. A phone line, in standard or nonstandard format, starts a new
    record, and any separator-like line or the end of the file closes it.
    """
    raw, line = F.col("raw"), F.col("line")
    is_phone_line = _LENIENT_PHONE_LINE.test(line) | PHONE_LINE.test(raw)
    # Insert a null sentinel row just before each phone line to close the previous block.
    position_offsets = F.when(is_phone_line, F.lit([-1, 0])).otherwise(F.lit([0]))
    delimited_lines = (
        lines.withColumns({"raw": line, "line": strip(line)})
        .withColumn("half_step", F.explode(position_offsets))
        .selectExpr(
            "file_id",
            "line_no * 2 + half_step AS position",
            "if(half_step = 0, raw, NULL) AS raw",
            "if(half_step = 0, line, NULL) AS line",
        )
    )
    is_block_end = line.isNull() | matches(line, _LENIENT_SEPARATOR)
    field_exprs = extract_field_values(_NON_PHONE_PATTERNS)
    for field in PHONE_LINE.fields:
        candidates = _LENIENT_PHONE_LINE.extract(line, field), PHONE_LINE.extract(
            raw, field
        )
        field_exprs[field] = strip(F.coalesce(*candidates))
    field_exprs["phone_line"] = F.when(
        is_phone_line, F.shiftright("position", 1).cast("string")
    )
    return (
        resolve_block_fields(
            delimited_lines, ["file_id"], "position", is_block_end, field_exprs
        )
        .filter(has_phone())
        .withColumn("phone", standard_phone())
        .select("file_id", F.col("phone_line").cast("bigint"), *RECORD_FIELDS)
    )


def salvage_records(lines: DataFrame) -> DataFrame:
    """Return leniently parsed records whose phone line is not used by a strictly parsed record.

    Phone numbers get reassigned between boards, so a record is kept even if another has its phone.
    """
    is_phone_line = PHONE_LINE.test(F.col("line"))
    field_exprs = {"phone_line": F.when(is_phone_line, F.col("line_no").cast("string"))}
    candidate_lines = lines.filter(is_separator() | is_phone_line)
    parsed_phone_lines = (
        resolve_block_fields(
            candidate_lines, ["file_id"], "line_no", is_separator(), field_exprs
        )
        .filter("closed AND phone_line IS NOT NULL")
        .select("file_id", F.col("phone_line").cast("bigint"))
    )
    return join_lookup(
        parse_leniently(lines),
        parsed_phone_lines,
        parsed_phone_lines.columns,
        "left_anti",
    )
