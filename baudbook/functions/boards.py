"""Validation and normalization of a record's phone, state, software and sysop fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baudbook.functions.text import fold, matches, null_if_empty, anchor_pattern

PHONE_PATTERN = r"[0-9]{3}-[0-9]{3}-[0-9]{4}"

# Placeholder values used in the sysop field when the operator is unknown.
SYSOP_PLACEHOLDERS = (
    "anonymous",
    "na",
    "none",
    "operator",
    "staff",
    "sysop",
    "unknown",
    "various",
)

# Ten digits in any common format, with or without the country code.
_LENIENT_PHONE_PATTERN = (
    r"\s*(?:\+?1[-. ]?)?\(?([0-9]{3})\)?[-./ ]?([0-9]{3})[-./ ]?([0-9]{4})\s*"
)

# A trailing version such as " 2.5" or " v3". Possessive to avoid a stack overflow on long versions.
_VERSION_SUFFIX_PATTERN = r" v?[0-9]++(?:\.[0-9]++)*+\z"


def area_code(phone: Column | str = "phone") -> Column:
    """Return the first three characters of a phone number, without trimming."""
    return F.substring(phone, 1, 3)


def has_phone() -> Column:
    """Return whether a record's phone number is neither null nor empty."""
    return F.col("phone").isNotNull() & (F.col("phone") != "")


def is_well_formed_phone(phone: Column | str = "phone") -> Column:
    """Return whether a phone number is formatted exactly as ddd-ddd-dddd."""
    return matches(phone, PHONE_PATTERN)


def is_placeholder_phone() -> Column:
    """Return whether a record's phone is a placeholder for an unknown number."""
    return F.col("phone").endswith("-000-0000")


def standard_phone(phone: Column | str = "phone") -> Column:
    """Rewrite a phone such as `(512) 555-0001` as ddd-ddd-dddd; null if it is no whole number."""
    normalized = F.regexp_replace(
        phone, anchor_pattern(_LENIENT_PHONE_PATTERN), "$1-$2-$3"
    )
    return F.when(matches(phone, _LENIENT_PHONE_PATTERN), normalized)


def valid_state(state: str = "state") -> Column:
    """Return the state if it is exactly two uppercase ASCII letters, else null."""
    return F.when(matches(state, r"[A-Z]{2}"), F.col(state))


def product(software: Column | str = "software") -> Column:
    """Return the normalized software name without its version suffix, or null if blank."""
    return null_if_empty(F.regexp_replace(fold(software), _VERSION_SUFFIX_PATTERN, ""))


def sysop_or_null() -> Column:
    """Return a record's sysop, or null if its normalized value is in `SYSOP_PLACEHOLDERS`."""
    normalized = F.regexp_replace(F.lower("sysop"), r"[^\p{L}\p{N}]+", "")
    return F.when(~normalized.isin(*SYSOP_PLACEHOLDERS), F.col("sysop"))


def persons(sysop: Column | str = "sysop") -> Column:
    """Return the distinct normalized names in a comma-separated list of operators."""
    names = F.transform(F.split(sysop, ","), fold)
    return F.array_remove(F.array_distinct(names), "")
