"""Entry points that run the data quality checks on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.quality import coverage, states
from baudbook.plans.reports.enrichment import read_records_with_state
from baudbook.sources.tables import read_table, read_tables


def state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the area codes whose records report more than one state."""
    return states.find_state_conflicts(read_table(spark, data_dir, "board_records"))


def area_code_states(
    spark: SparkSession, data_dir: str, codes: Sequence[str | None] = ("512", None)
) -> DataFrame:
    """List the states reported for the given area codes. None selects a missing area code."""
    return states.count_states_in_areas(
        read_table(spark, data_dir, "board_records"), codes
    )


def state_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the reported state against the state implied by the area code."""
    return states.compare_implied_and_reported_states(
        read_records_with_state(spark, data_dir)
    )


def fill_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states from the same area code and flag conflicts with the lookup."""
    return states.fill_by_majority(
        *read_tables(spark, data_dir, "board_records", "area_codes")
    )


def unmatched_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped from every report because their area code is not in the lookup."""
    return coverage.count_unmatched_codes(
        *read_tables(spark, data_dir, "board_records", "area_codes")
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile collected records against reported starts for each month."""
    return coverage.count_outcomes_per_month(
        *read_tables(spark, data_dir, "board_records", "area_codes")
    )


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each record field per month."""
    return coverage.profile_fields(read_table(spark, data_dir, "board_records"))
