"""Trend jobs that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.reports.enrichment import read_records_with_state
from baudbook.plans.trends import activity, starts, timelines
from baudbook.sources.tables import read_table
from baudbook.storage.scratch import materialize, output_path


def starts_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start counts with subtotals, from the national total down to year and area code."""
    return starts.rollup_starts(read_records_with_state(spark, data_dir))


def starts_chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly start counts as aligned time series for charting, one per state."""
    lookup_df = read_table(spark, data_dir, "area_codes")
    series_df = materialize(
        starts.build_series_per_state(
            read_records_with_state(spark, data_dir), lookup_df
        )
    )
    starts.write_series(series_df, output_path(spark, output_dir, "chart_series"))
    return series_df


def state_growth_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by start count in each year, with their share and year-over-year growth."""
    return starts.rank_states_with_growth(read_records_with_state(spark, data_dir))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities in each state by distinct phone count."""
    return starts.get_top_cities(read_records_with_state(spark, data_dir))


def software_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each software product's share of the boards started in each year."""
    return starts.compute_software_shares(read_records_with_state(spark, data_dir))


def yearly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and active boards per year."""
    return activity.compute_turnover(read_records_with_state(spark, data_dir))


def active_phones_per_year_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active phone numbers per state and year."""
    return activity.active_phones(read_records_with_state(spark, data_dir))


def rivals_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competing boards in each board's area code in the year it opened."""
    return activity.count_competitors(read_records_with_state(spark, data_dir))


def software_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often boards switched from one software product to another."""
    return timelines.switches(read_table(spark, data_dir, "board_records"))


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boards that moved from one state to another, for a flow map."""
    return timelines.moves(read_records_with_state(spark, data_dir))


def sysop_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's phone count and active years."""
    return timelines.summarize_careers(read_table(spark, data_dir, "board_records"))


def phone_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of phone numbers used by more than one board."""
    return timelines.build_phone_history(read_table(spark, data_dir, "board_records"))
