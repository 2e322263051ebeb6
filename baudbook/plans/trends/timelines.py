"""Histories of individual boards, operators and phone numbers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.functions.boards import has_phone, sysop_or_null, persons, product
from baudbook.functions.text import fold
from baudbook.operators.ranking import keep_last
from baudbook.operators.sequences import Sequences
from baudbook.operators.spans import merge_spans
from baudbook.plans.reports.enrichment import with_year_range


def switches(records_df: DataFrame) -> DataFrame:
    """Count software product transitions between a board's successive start years."""
    transitions_df = _count_transitions(records_df, product())
    return transitions_df.toDF("from_product", "to_product", "switches", "mean_gap")


def moves(records_df: DataFrame) -> DataFrame:
    """Count `state_code` transitions between a board's successive start years.

    Boards with a placeholder sysop are excluded because they cannot be distinguished from other
    boards with the same name.
    """
    transitions_df = _count_transitions(
        records_df.withColumn("sysop", sysop_or_null()), F.col("state_code")
    )
    return transitions_df.toDF("from_state", "to_state", "moves", "mean_gap")


def summarize_careers(records_df: DataFrame) -> DataFrame:
    """Summarize each operator's phone count and active years, merging overlapping spans."""
    spans_df = with_year_range(records_df).withColumn("person", F.explode(persons()))
    phone_counts_df = spans_df.groupBy("person").agg(
        F.count_distinct("phone").alias("phone_count")
    )
    tenure_df = (
        merge_spans(spans_df, ["person"])
        .groupBy("person")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.sum(F.col("last_year") - F.col("first_year") + 1)
            .cast("int")
            .alias("active_years"),
            F.count("*").cast("int").alias("stints"),
        )
    )
    return phone_counts_df.join(tenure_df, "person")


def build_phone_history(records_df: DataFrame) -> DataFrame:
    """List each reused phone number's boards chronologically, with the year gaps between them."""
    holders_df = (
        with_year_range(records_df)
        .withColumn("name_key", fold("name"))
        .filter(has_phone() & (F.col("name_key") != ""))
        .groupBy("phone", "name_key")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
    gap_years = F.col("first_year") - F.col("previous_end")
    order_by = ["first_year", "last_year", "name_key"]
    return (
        Sequences.by_sort(holders_df, ["phone"], order_by, aggregated_from=records_df)
        .with_number("holder_no")
        .with_previous("previous_end", F.col("last_year"))
        .with_next("next_start", F.col("first_year"))
        .to_frame()
        .filter(F.coalesce("previous_end", "next_start").isNotNull())
        .select(
            "phone",
            F.col("holder_no").cast("int"),
            "name_key",
            "first_year",
            "last_year",
            gap_years.alias("gap_years"),
        )
    )


def _count_transitions(records_df: DataFrame, attribute: Column) -> DataFrame:
    """Return each (old, new) value pair of an attribute with its count and mean gap in years.

    A board is keyed by its normalized name and sysop, regardless of phone number. Deduplicating to
    the latest record per board and year limits each window partition to 10,000 rows.
    """
    board_key = ["name_key", "sysop_key"]
    history_df = (
        with_year_range(records_df)
        .select(
            fold("name").alias("name_key"),
            fold("sysop").alias("sysop_key"),
            attribute.alias("later"),
            "first_year",
            "collected_at",
            "record_id",
        )
        .filter("name_key != '' AND sysop_key != '' AND later IS NOT NULL")
    )
    board_window = Window.partitionBy(*board_key).orderBy("first_year")
    return (
        keep_last(history_df, [*board_key, "first_year"], ["collected_at", "record_id"])
        .withColumn("earlier", F.lag("later").over(board_window))
        .withColumn("gap", F.col("first_year") - F.lag("first_year").over(board_window))
        .filter(F.col("earlier") != F.col("later"))
        .groupBy("earlier", "later")
        .agg(F.count("*"), F.avg("gap"))
    )
