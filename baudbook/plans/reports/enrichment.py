"""Enrich records with their area code, years of operation and state derived from the area code."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.functions.boards import area_code
from baudbook.functions.years import duration, has_valid_start, span_columns
from baudbook.operators.joins import join_lookup
from baudbook.schema import RECORD_FIELDS
from baudbook.sources.tables import read_tables

_ID_COLUMNS = ("record_id", "delivery_id", "line_id")


def with_state(
    records_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `area_code` and join the lookup table to add `state_code`.

    Records with an unmatched area code are dropped unless `how` is 'left'. The operator-reported
    `state` column is too unreliable to use instead and is left unchanged.
    """
    return join_lookup(
        records_df.withColumn("area_code", area_code()),
        lookup_df.select("area_code", "state_code"),
        ["area_code"],
        how,
    )


def read_records_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's records and add their state. This is the input to most analyses."""
    return with_state(*read_tables(spark, data_dir, "board_records", "area_codes"))


def with_year_range(records_df: DataFrame) -> DataFrame:
    """Filter to records with a valid start year and add `first_year` and `last_year`."""
    return records_df.filter(has_valid_start()).withColumns(span_columns())


def enrich(records_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of the enriched report, preserving any ID columns."""
    id_columns = [column for column in _ID_COLUMNS if column in records_df.columns]
    return with_state(records_df, lookup_df).select(
        *id_columns,
        "area_code",
        *RECORD_FIELDS,
        duration().alias("duration"),
        "state_code"
    )
