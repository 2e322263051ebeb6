"""Expressions for a board's years of operation, which records store as raw strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baudbook.functions.text import matches

# Default duration in years for a board with no known end year.
ASSUMED_DURATION = 1

_YEAR_PATTERN = r"[0-9]{4}"
# Nine digits at most, so that the difference of two integers cannot overflow.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]{1,9}\s*\z"


def valid_year(text: Column | str) -> Column:
    """Return the year as an integer if the string is exactly four ASCII digits, else null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(matches(column, _YEAR_PATTERN), column.try_cast("int"))


def has_valid_start() -> Column:
    """Return whether `start_year` is valid, in a form that allows not-null filter pushdown."""
    return matches("start_year", _YEAR_PATTERN)


def has_valid_years() -> Column:
    """Return whether both years are valid, in a form that allows not-null filter pushdown."""
    return has_valid_start() & matches("end_year", _YEAR_PATTERN)


def span_columns() -> dict[str, Column]:
    """Return the `first_year` and `last_year` columns for a board's active period.

    The span covers only the start year if the end year is missing, invalid or before the start.
    `first_year` is null for a record without a valid start year.
    """
    start_year = valid_year("start_year")
    return {
        "first_year": start_year,
        "last_year": F.greatest(start_year, valid_year("end_year")),
    }


def known_duration() -> Column:
    """Return `end_year` minus `start_year` if both are valid, else null."""
    return valid_year("end_year") - valid_year("start_year")


def duration_sql(start: str, end: str) -> str:
    """Return the duration rule as SQL, so that jobs and analysts share one definition.

    The duration defaults to `ASSUMED_DURATION` if `end` is not an integer. Otherwise it is `end`
    minus `start`, which may be zero or negative, or null if `start` is not an integer.
    """
    return (
        f"CASE WHEN {end} IS NULL OR {end} NOT RLIKE r'{_INTEGER_PATTERN}' THEN {ASSUMED_DURATION} "
        f"WHEN {start} RLIKE r'{_INTEGER_PATTERN}' "
        f"THEN try_cast({end} AS INT) - try_cast({start} AS INT) END"
    )


def duration() -> Column:
    """Return a record's years of operation; see `duration_sql`."""
    return F.expr(duration_sql("start_year", "end_year"))


def duration_is_assumed() -> Column:
    """Return whether `duration` uses the default because `end_year` is null or not an integer."""
    return F.col("end_year").isNull() | ~F.col("end_year").rlike(_INTEGER_PATTERN)
