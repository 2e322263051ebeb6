"""String trimming, normalization and pattern matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to U+0020: the control characters and the space.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing characters up to U+0020; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def fold(text: Column | str) -> Column:
    """Normalize a string for comparison by trimming and lowercasing it."""
    return F.lower(strip(text))


def null_if_empty(text: Column | str) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. Avoids `$`, which also matches before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return F.regexp_like(text, F.lit(anchor_pattern(pattern)))


def all_matches(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every non-overlapping match, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group (possibly empty) from the first match, or null if there is no match."""
    return F.get(all_matches(text, pattern, group), 0)


def line_shape(line: Column | str) -> Column:
    """Reduce a line to its layout: mask words as `a` and numbers as `9`, and collapse spaces."""
    words_masked = F.regexp_replace(line, r"[A-Za-z]([A-Za-z ]*[A-Za-z])?", "a")
    return F.regexp_replace(F.regexp_replace(words_masked, r"[0-9]+", "9"), r" +", " ")


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams, computed in a single pass over the string."""
    return F.array_distinct(all_matches(text, r"(?s)(?=(.{3}))."))


def digest(*values: Column | str) -> Column:
    """Hash a sequence of strings into a compact SHA-256 key that distinguishes null from empty."""
    return F.unhex(F.sha2(F.to_json(F.array(*values)), 256))
