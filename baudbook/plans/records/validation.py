"""Validation of record files before analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code, is_well_formed_phone
from baudbook.functions.json_text import is_blank_line
from baudbook.functions.text import null_if_empty
from baudbook.functions.years import valid_year
from baudbook.operators.joins import join_lookup
from baudbook.sinks.tables import write_lines, write_table
from baudbook.sources.records import with_parsed_record
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import materialize


def validate_record_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add a `verdict` to each `line`: its first validation error, or 'ok'."""
    phone = F.col("record.phone")
    name = F.col("record.name")
    start = F.col("record.start")
    end = F.col("record.end")
    invalid_start, invalid_end = (
        year.isNotNull() & valid_year(year).isNull() for year in (start, end)
    )
    status = (
        F.when(is_blank_line("line"), "blank")
        .when(F.col("record").isNull(), "malformed")
        .when(null_if_empty(phone).isNull(), "no_phone")
        .when(~is_well_formed_phone(phone), "bad_phone")
        .when(F.col("known_area").isNull(), "unknown_area")
        .when(null_if_empty(name).isNull(), "no_name")
        .when(invalid_start | invalid_end, "bad_year")
        .when(start.isNull() & end.isNotNull(), "end_without_start")
        .when(end < start, "end_before_start")
        .otherwise("ok")
    )
    records = with_parsed_record(lines, ("phone", "name", "start", "end"))
    known_areas = lookup.select("area_code", F.lit(True).alias("known_area")).distinct()
    return join_lookup(
        records.withColumn("area_code", area_code(phone)),
        known_areas,
        ["area_code"],
        "left",
    ).select(*lines.columns, status.alias("verdict"))


def quarantine(
    lines: DataFrame, lookup: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines to a records file and invalid lines, with their `verdict`, to a table.

    Both outputs use the same materialized validation result, so each line is in exactly one.
    """
    for path in (accepted_path, quarantine_path):
        Folder(lines.sparkSession, path).require_absent()
    validated = materialize(validate_record_lines(lines, lookup))
    write_lines(validated.filter(F.col("verdict") == "ok"), accepted_path)
    write_table(validated.filter(F.col("verdict") != "ok"), quarantine_path)
    return validated
