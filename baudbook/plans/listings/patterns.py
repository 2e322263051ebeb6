"""Block separator and field extraction patterns for the listing format.

--------------+-----------------------------------------------------------
 512-555-0001 | Example Board
              | Austin, TX (1990-1994)
     SOFTWARE | WWIV
        SYSOP | A. Person
--------------+-----------------------------------------------------------
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from baudbook.functions.logic import any_of
from baudbook.functions.text import first_match, matches, strip, anchor_pattern
from baudbook.schema import RECORD_FIELDS

SEPARATOR = "-" * 14 + "+" + "-" * 59


@dataclass(frozen=True)
class FieldPattern:
    """A full-line Java regex whose capture groups map to `fields`, in order.

    `screen` is an optional cheap prefilter that every matching line must pass. It avoids running
    the regex, which may backtrack heavily, on lines that cannot match.
    """

    regex: str
    fields: tuple[str, ...]
    screen: Callable[[Column], Column] = F.isnotnull

    def test(self, line: Column) -> Column:
        """Return whether the line matches the pattern."""
        return self.screen(line) & matches(line, self.regex)

    def extract(self, line: Column, field: str) -> Column:
        """Return the text captured for `field`, or null if the line does not match."""
        group_index = self.fields.index(field) + 1
        return F.when(
            self.screen(line),
            first_match(line, anchor_pattern(self.regex), group_index),
        )


def _has_phone_dash(line: Column) -> Column:
    return (line.substr(5, 1) == "-") & (line.substr(4, 1) != "-")


def _ends_with_parenthesis(line: Column) -> Column:
    return line.endswith(")")


def _ends_with_years(line: Column) -> Column:
    return _ends_with_parenthesis(line) & matches(line, r".*\(\d{4}(?:-\d{4})?\)")


def _contains(text: str) -> Callable[[Column], Column]:
    return lambda line: line.contains(text)


# Supported listing line formats.
PHONE_LINE = FieldPattern(
    r".(\d{3}-\d{3}-\d{4}).*\| (.*)", ("phone", "name"), _has_phone_dash
)
LISTING_PATTERNS = (
    PHONE_LINE,
    FieldPattern(
        r".*\| (.*), ([A-Z]{2}) .*\(\d{4}(?:-\d{4})?\)",
        ("city", "state"),
        _ends_with_years,
    ),
    FieldPattern(r".*\((\d{4})\)", ("start_year",), _ends_with_parenthesis),
    FieldPattern(
        r".*\((\d{4})-(\d{4})\)", ("start_year", "end_year"), _ends_with_parenthesis
    ),
    FieldPattern(r".*SOFTWARE \| (.*)", ("software",), _contains("SOFTWARE | ")),
    FieldPattern(r".*SYSOP \| (.*)", ("sysop",), _contains("SYSOP | ")),
)


def is_separator() -> Column:
    """Return whether `line` is a block separator. Only an exact match counts."""
    return F.col("line") == SEPARATOR


def matches_field_pattern() -> Column:
    """Return whether `line` matches any listing pattern."""
    return any_of(pattern.test(F.col("line")) for pattern in LISTING_PATTERNS)


def extract_field_values(
    patterns: Sequence[FieldPattern] = LISTING_PATTERNS,
) -> dict[str, Column]:
    """Map each field to an expression for its stripped value in `line`, or null if absent.

    Later patterns take precedence. Standard record fields come first, in schema order.
    """
    line = F.col("line")
    exprs_by_field: dict[str, list[Column]] = {field: [] for field in RECORD_FIELDS}
    for pattern in patterns:
        for field in pattern.fields:
            exprs_by_field.setdefault(field, []).insert(0, pattern.extract(line, field))
    return {
        field: strip(F.coalesce(*exprs))
        for field, exprs in exprs_by_field.items()
        if exprs
    }
