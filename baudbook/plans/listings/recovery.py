"""Recover phones, locations and years from lines that the strict patterns miss.

Loose patterns extract candidates from every line. Lines that match a strict pattern provide the
ground truth for their candidates, from which two scores are derived:

* layout score: based on the format of a value and its prefix. Phones appear at the start of a
  line, so one at the end of a comment is rejected, as is free text that could pass for a city;
* value score: based on how often the area code, location or year has been confirmed.

The remaining candidates are scored on both, and the best per line and kind is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code
from baudbook.functions.text import fold, null_if_empty, strip
from baudbook.operators.joins import join_lookup
from baudbook.operators.ranking import keep_last
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.plans.listings.patterns import (
    extract_field_values,
    is_separator,
    matches_field_pattern,
)
from baudbook.storage.scratch import materialize

# An unseen value in a well-known layout scores just under 0.5, and is kept by default.
MIN_CONFIDENCE = 0.4

_Fields = dict[str, Column]


@dataclass(frozen=True)
class _LoosePattern:
    """An unanchored regex whose three capture groups are the components of a value.

    `build` creates fields from the text before the match and the groups; the first field is
    validated against the strict patterns. `value_key` returns the join key for the value score.
    `lead` trims the text before the match to the part that precedes the value.
    """

    kind: str
    regex: str
    build: Callable[[Column, Column, Column, Column], _Fields]
    value_key: Callable[[_Fields], Column]
    lead: Callable[[Column], Column] = lambda before: before


def _build_phone_fields(
    before: Column, area: Column, exchange: Column, number: Column
) -> _Fields:
    return {"phone": F.concat_ws("-", area, exchange, number)}


def _build_location_fields(
    before: Column, comma: Column, spacing: Column, state: Column
) -> _Fields:
    return {"city": strip(F.substring_index(before, "|", -1)), "state": F.upper(state)}


def _years(before: Column, start: Column, dash: Column, end: Column) -> _Fields:
    """Build year fields, expanding a two-digit end to the first such year on or after the start."""
    start_year = start.try_cast("int")
    expanded_end = start_year + F.pmod(end.try_cast("int") - start_year, F.lit(100))
    end_year = F.when(F.length(end) == 2, expanded_end.cast("string")).otherwise(
        null_if_empty(end)
    )
    return {"start_year": start, "end_year": end_year}


_LOOSE_PATTERNS = (
    _LoosePattern(
        "phone",
        r"\(?(?<!\d)(\d{3})\)?[-./ ]?(\d{3})[-./ ]?(\d{4})(?!\d)",
        _build_phone_fields,
        lambda fields: area_code(fields["phone"]),
    ),
    _LoosePattern(
        "place",
        r"(?<=[^|])(,)( *)([A-Za-z]{2})(?![\p{L}\d'])",
        _build_location_fields,
        lambda fields: F.concat_ws(",", fold(fields["city"]), fields["state"]),
        lead=lambda before: F.regexp_extract(before, r"(?s)\A.*\|", 0),
    ),
    _LoosePattern(
        "years",
        r"(?<![\d-])(?<!- )(\d{4})( ?- ?|)(\d{4}|\d{2}|)(?!\d)",
        _years,
        lambda fields: fields["start_year"],
    ),
)


def recover_fields(
    lines: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return likely field values that the strict patterns failed to extract.

    Output columns are `file_id`, `line_no`, `field_name`, the standardized `field_value`, and a
    `confidence` between 0 and 1.
    """
    candidates = materialize(_extract_candidates(lines))
    confirmed_count = F.count_if("confirmed")
    layout_scores = (
        candidates.filter("understood")
        .groupBy("kind", "layout")
        .agg((confirmed_count / (F.count("*") + 1)).alias("layout_score"))
        .filter(F.col("layout_score") >= min_confidence)
    )
    value_scores = (
        candidates.filter("confirmed")
        .groupBy("kind", "value_key")
        .agg(((confirmed_count + 1) / (confirmed_count + 2)).alias("value_score"))
    )
    unlabeled = candidates.filter(F.col("confirmed").isNull())
    scored = join_lookup(unlabeled, materialize(layout_scores), ["kind", "layout"])
    scored = join_lookup(
        scored, materialize(value_scores), ["kind", "value_key"], "left"
    )
    confidence = F.col("layout_score") * F.coalesce("value_score", F.lit(0.5))
    accepted = scored.withColumn("confidence", confidence).filter(
        confidence >= min_confidence
    )
    top_candidates = keep_last(
        accepted, ["file_id", "line_no", "kind"], ["confidence", "match_no"]
    )
    fields = F.explode("fields").alias("field_name", "field_value")
    return top_candidates.select("file_id", "line_no", fields, "confidence").filter(
        "field_value IS NOT NULL"
    )


def _extract_candidates(lines: DataFrame) -> DataFrame:
    """Return one row per match of a loose pattern.

    `confirmed` is null if the strict patterns do not extract the candidate's field from that line.
    """
    segment_exprs = {
        f"{loose.kind}_pieces": _pieces(loose) for loose in _LOOSE_PATTERNS
    }
    return (
        ensure_min_parallelism(lines.filter(~is_separator()))
        .filter(F.col("line").rlike(r"\d{4}|,"))
        .withColumns(
            extract_field_values()
            | segment_exprs
            | {"understood": matches_field_pattern()}
        )
        .select(
            "file_id",
            "line_no",
            "understood",
            F.inline(F.concat(*map(_extract_matches, _LOOSE_PATTERNS))),
        )
    )


def _pieces(loose: _LoosePattern) -> Column:
    """Split a line into each match's preceding text and three groups, then the trailing text."""
    single_line = F.replace("line", F.lit("\n"), F.lit(" "))
    return F.split(F.regexp_replace(single_line, loose.regex, "\n$1\n$2\n$3\n"), "\n")


def _extract_matches(loose: _LoosePattern) -> Column:
    segments = F.col(f"{loose.kind}_pieces")

    def build_candidate(_: Column, match_no: Column) -> Column:
        before = F.array_join(F.slice(segments, 1, 4 * match_no + 1), "")
        fields = loose.build(
            before, *(F.get(segments, 4 * match_no + group) for group in (1, 2, 3))
        )
        primary_field, primary_value = next(iter(fields.items()))
        return F.struct(
            F.lit(loose.kind).alias("kind"),
            match_no.alias("match_no"),
            _layout_signature(loose.lead(before), primary_value).alias("layout"),
            loose.value_key(fields).alias("value_key"),
            (F.col(primary_field) == primary_value).alias("confirmed"),
            F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())).alias(
                "fields"
            ),
        )

    return F.transform(
        F.array_repeat(F.lit(0), F.shiftright(F.size(segments), 2)), build_candidate
    )


def _layout_signature(before: Column, value: Column) -> Column:
    """Remove whitespace and `(`, then mask runs of Unicode letters as `a` and of digits as `9`."""
    compacted = F.regexp_replace(F.concat_ws("=", before, value), r"[\s(]+", "")
    return F.regexp_replace(
        F.regexp_replace(compacted, r"[\p{L}\p{M}]+", "a"), r"\d+", "9"
    )
