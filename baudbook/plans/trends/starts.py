"""Start count breakdowns for charts. Input records must be enriched with `state_code`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baudbook.functions.boards import product
from baudbook.functions.text import fold
from baudbook.functions.years import has_valid_start, valid_year
from baudbook.operators.grains import aggregate_grains
from baudbook.operators.ranking import keep_first
from baudbook.sinks.files import write_files
from baudbook.storage.scratch import materialize

_DRILLDOWN_GRAINS = {
    "year_area": ("start_year", "state_code", "area_code"),
    "year_state": ("start_year", "state_code"),
    "year": ("start_year",),
    "area": ("state_code", "area_code"),
    "state": ("state_code",),
    "total": (),
}


def rollup_starts(records_df: DataFrame) -> DataFrame:
    """Count starts and distinct phone numbers from the grand total down to year and area code.

    Each number belongs to one area code, so distinct counts are additive across areas and states.
    They are additive across years if each number is counted only in its first year. Subtotals can
    therefore be rolled up from the finest grain without duplicating records for each grouping set.
    """
    phone_years_df = (
        records_df.filter(F.col("start_year").isNotNull())
        .groupBy("phone", "start_year", "state_code", "area_code")
        .count()
    )
    first_years_df = phone_years_df.groupBy("phone", "state_code", "area_code").agg(
        F.min("start_year").alias("start_year"), F.sum("count").alias("phone_starts")
    )
    base_grain_df = (
        phone_years_df.unionByName(first_years_df, allowMissingColumns=True)
        .groupBy(*_DRILLDOWN_GRAINS["year_area"])
        .agg(
            F.sum("count").alias("starts"),
            F.count("count").alias("phones"),
            F.count("phone_starts").alias("first_phones"),
        )
    )
    phone_count = F.when(F.grouping("start_year") == 0, F.sum("phones")).otherwise(
        F.sum("first_phones")
    )
    return aggregate_grains(
        base_grain_df,
        _DRILLDOWN_GRAINS,
        F.sum("starts").alias("starts"),
        phone_count.alias("phone_count"),
    )


def build_series_per_state(records_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Build a zero-filled `starts` series on a shared year axis for every state in the lookup."""
    dated_df = _with_calendar_year(records_df)
    counts_df = materialize(dated_df.groupBy("state_code", "calendar_year").count())
    # Years have four digits, which bounds the size of the axis and of every series.
    year_axis = counts_df.agg(F.sort_array(F.collect_set("calendar_year"))).scalar()
    state_counts_df = counts_df.groupBy("state_code").agg(
        F.map_from_entries(F.collect_list(F.struct("calendar_year", "count"))).alias(
            "by_year"
        ),
        F.sum("count").alias("total"),
    )
    starts = F.transform(
        "axis_years", lambda year: F.coalesce(F.col("by_year")[year], F.lit(0))
    )
    return (
        lookup_df.select("state_code")
        .distinct()
        .join(state_counts_df, "state_code", "left")
        .withColumn("axis_years", year_axis)
        .select(
            "state_code",
            "axis_years",
            starts.alias("starts"),
            F.coalesce("total", F.lit(0)).alias("total_starts"),
        )
    )


def write_series(series_df: DataFrame, path: str) -> None:
    """Write all per-state series as a single JSON array to `series.json` in a new directory."""
    document = F.to_json(F.sort_array(F.collect_list(F.struct(*series_df.columns))))
    file_df = series_df.agg(
        F.lit("series.json").alias("file_path"), document.alias("file_bytes")
    )
    write_files(file_df, path)


def rank_states_with_growth(records_df: DataFrame) -> DataFrame:
    """Rank states by start count in each year, with their share and year-over-year growth."""
    year_window = Window.partitionBy("calendar_year")
    prev_year_window = (
        Window.partitionBy("state_code").orderBy("calendar_year").rangeBetween(-1, -1)
    )
    starts = F.col("starts")
    prev_starts = F.col("previous_starts")
    return (
        _with_calendar_year(records_df)
        .groupBy("calendar_year", "state_code")
        .agg(F.count("*").alias("starts"))
        .withColumn("year_share", starts / F.sum(starts).over(year_window))
        .withColumn("rank_no", F.rank().over(year_window.orderBy(starts.desc())))
        .withColumn(
            "previous_starts",
            F.coalesce(F.sum(starts).over(prev_year_window), F.lit(0)),
        )
        .withColumn("growth", F.try_divide(starts - prev_starts, prev_starts))
    )


def get_top_cities(records_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top cities by distinct phone count, breaking ties alphabetically."""
    city_counts_df = (
        records_df.withColumn("city_key", fold("city"))
        .filter(F.col("city_key") != "")
        .groupBy("state_code", "city_key")
        .agg(F.count_distinct("phone").alias("phone_count"))
    )
    order_by = [F.desc("phone_count"), F.asc("city_key")]
    return keep_first(city_counts_df, ["state_code"], order_by, top_n).select(
        "state_code", "rank_no", "city_key", "phone_count"
    )


def compute_software_shares(records_df: DataFrame) -> DataFrame:
    """Return each product's share of starts per year, including a share for unknown software."""
    product_counts_df = (
        _with_calendar_year(records_df)
        .groupBy("calendar_year", "software")
        .count()
        .groupBy("calendar_year", product().alias("product"))
        .agg(F.sum("count").alias("starts"))
    )
    totals_df = product_counts_df.groupBy("calendar_year").agg(
        F.sum("starts").alias("total")
    )
    # Safe to broadcast: four-digit years limit the totals to 10,000 rows.
    return product_counts_df.join(F.broadcast(totals_df), "calendar_year").select(
        *product_counts_df.columns,
        (F.col("starts") / F.col("total")).alias("year_share")
    )


def _with_calendar_year(records_df: DataFrame) -> DataFrame:
    return records_df.filter(has_valid_start()).withColumn(
        "calendar_year", valid_year("start_year")
    )
