"""Validate and merge hand-edited lookup editions, given as CSV lines (`line_no`, `line`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code
from baudbook.functions.csv_text import csv_fields
from baudbook.functions.text import matches
from baudbook.sinks.tables import write_lookup, write_table
from baudbook.storage.scratch import materialize


def validate_lookup_lines(lines: DataFrame) -> DataFrame:
    """Add a `verdict` to each line, and `area_code` and `state_code` to the well-formed ones.

    In a join, malformed lines ('blank', 'field_count', 'bad_code', 'no_state') would drop records
    and duplicate codes ('conflict', 'repeat') would cause fan-out. The 'ok' lines do neither.
    """
    code = F.get("fields", 0)
    state = F.get("fields", 1)
    format_error = (
        F.when(F.trim("line") == "", "blank")
        .when(F.size("fields") != 2, "field_count")
        .when(~matches(code, r"[0-9]{3}"), "bad_code")
        .when(F.trim(state) == "", "no_state")
    )
    is_well_formed = F.col("fault").isNull()
    parsed = (
        lines.withColumn("fields", csv_fields("line"))
        .withColumn("fault", format_error)
        .withColumns(
            {
                "area_code": F.when(is_well_formed, code),
                "state_code": F.when(is_well_formed, state),
            }
        )
    )
    code_stats = parsed.groupBy("area_code").agg(
        F.min("line_no").alias("first_line"),
        (F.min("state_code") != F.max("state_code")).alias("disputed"),
    )
    verdict = (
        F.when(~is_well_formed, F.col("fault"))
        .when(F.col("disputed"), "conflict")
        .when(F.col("line_no") > F.col("first_line"), "repeat")
        .otherwise("ok")
    )
    # Safe to broadcast: there are at most 1,000 three-digit codes.
    return parsed.join(F.broadcast(code_stats), "area_code", "left").select(
        "line_no", "line", verdict.alias("verdict"), "area_code", "state_code"
    )


def with_record_counts(validated_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Add `record_count`: the number of records matching each well-formed line's area code."""
    counts = records.groupBy(area_code().alias("area_code")).count()
    record_count = F.when(F.col("area_code").isNotNull(), F.coalesce("count", F.lit(0)))
    return validated_lines.join(counts, "area_code", "left").select(
        *validated_lines.columns, record_count.alias("record_count")
    )


def merge(lookup: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Upsert an edition's 'ok' lines into the lookup. Existing codes are never deleted."""
    old_state = F.col("old_state_code")
    new_state = F.col("state_code")
    change_kind = (
        F.when(old_state.isNull(), "inserted")
        .when(new_state.isNull(), "retained")
        .when(old_state == new_state, "unchanged")
        .otherwise("updated")
    )
    return (
        lookup.withColumnRenamed("state_code", "old_state_code")
        .join(validated_lines.filter(F.col("verdict") == "ok"), "area_code", "full")
        .select(
            "area_code",
            old_state,
            F.coalesce(new_state, old_state).alias("state_code"),
            change_kind.alias("change_kind"),
        )
    )


def publish_edition(
    lookup: DataFrame, lines: DataFrame, lookup_path: str, quarantine_path: str
) -> DataFrame:
    """Write the merged lookup as CSV and the rejected lines as JSON; return the changes."""
    validated_lines = materialize(validate_lookup_lines(lines))
    merged = materialize(merge(lookup, validated_lines))
    write_lookup(merged, lookup_path)
    rejected_lines = validated_lines.filter(~F.col("verdict").isin("ok", "repeat"))
    write_table(
        rejected_lines.select("line_no", "verdict", "line"), quarantine_path, "json"
    )
    return merged
