"""Cleaning of values that exclude a record from the reports or group it under a spurious year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import standard_phone
from baudbook.functions.text import first_match, anchor_pattern
from baudbook.functions.times import utc_day

# The year in which the first dial-up board went online.
FIRST_BOARD_YEAR = 1978

# Two or four digits, optionally padded or prefixed with "c." or an apostrophe.
_LOOSE_YEAR = r"\s*(?:ca?\. ?|')?([0-9]{2}|[0-9]{4})\s*"
_LOOSE_STATE = r"\s*([A-Za-z]{2})\s*"


def repair_fields(records: DataFrame) -> DataFrame:
    """Normalize states, years and phones, and list the changed fields in `repaired_fields`.

    Only unambiguous values are repaired; `199?` and `present` are left unchanged.
    """
    normalized = {
        "state": F.upper(first_match("state", anchor_pattern(_LOOSE_STATE))),
        "end_year": _parse_plausible_year("end_year"),
        "start_year": _parse_plausible_year("start_year"),
        "phone": standard_phone(),
    }
    changed_fields = [
        F.when(F.col(f"_{field}") != F.col(field), field) for field in normalized
    ]
    return (
        records.withColumns({f"_{field}": value for field, value in normalized.items()})
        .withColumn("repaired_fields", F.array_compact(F.array(*changed_fields)))
        .withColumns({field: F.coalesce(f"_{field}", field) for field in normalized})
        .select(*records.columns, "repaired_fields")
    )


def _parse_plausible_year(field: str) -> Column:
    """Parse a year, expanding two-digit values and correcting those that are a century off.

    Returns null unless the result is between `FIRST_BOARD_YEAR` and the collection year.
    """
    digits = first_match(field, anchor_pattern(_LOOSE_YEAR))
    raw_year = digits.cast("int")
    year = FIRST_BOARD_YEAR + F.pmod(raw_year - FIRST_BOARD_YEAR, F.lit(100))
    is_repairable = (F.length(digits) == 2) | (F.abs(year - raw_year) <= 100)
    return F.when(
        is_repairable & (year <= F.year(utc_day("collected_at"))), year.cast("string")
    )
