"""Entry points that train and apply the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.models import regions, states, years
from baudbook.plans.reports.enrichment import read_records_with_state
from baudbook.sources.tables import read_table
from baudbook.storage.scratch import output_path


def predict_missing_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each board's state from its area code and city, to impute missing states."""
    records = read_table(spark, data_dir, "board_records")
    return states.predict_states(records, output_path(spark, output_dir, "state_model"))


def predict_missing_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict start years so that records without one can be included in the charts."""
    records = read_table(spark, data_dir, "board_records")
    return years.predict_starts(records, output_path(spark, output_dir, "start_model"))


def predict_open_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict durations to replace the one-year default for boards without an end year."""
    records = read_table(spark, data_dir, "board_records")
    return years.predict_durations(
        records, output_path(spark, output_dir, "duration_model")
    )


def cluster_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster area codes by start-year distribution to distinguish early and late regions."""
    return regions.cluster_areas(read_records_with_state(spark, data_dir))
