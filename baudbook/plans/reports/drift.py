"""Drift in yearly counts between consecutive report runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.json_text import parse_object
from baudbook.operators.joins import join_lookup
from baudbook.operators.sequences import Sequences
from baudbook.sinks.reports import STARTS_PER_YEAR
from baudbook.storage.scratch import materialize


def compute_yearly_drift(lines_df: DataFrame) -> DataFrame:
    """Return the years whose count differs between each run and the previous run.

    Runs with any malformed line are skipped, since their missing years would appear as decreases.
    """
    start = F.col("entry.start")
    count = F.col("entry.count")
    is_valid = F.schema_of_variant(start).eqNullSafe("STRING") & count.isNotNull()
    counts_df = materialize(
        lines_df.filter(F.col("report") == STARTS_PER_YEAR.name)
        .withColumn("entry", parse_object("line", "start variant, count bigint"))
        .groupBy("run_id", start.cast("string").alias("start_year"))
        .agg(F.sum(count).alias("figure"), F.bool_and(is_valid).alias("sound"))
    )
    valid_runs_df = (
        counts_df.groupBy("run_id")
        .agg(F.bool_and("sound").alias("sound"))
        .filter("sound")
    )
    compared_run_id = F.explode(F.array("run_id", "previous_run_id"))
    run_pairs_df = materialize(
        Sequences.by_sort(valid_runs_df, [], ["run_id"])
        .with_previous("previous_run_id", F.col("run_id"))
        .to_frame()
        .filter(F.col("previous_run_id").isNotNull())
        .select(compared_run_id.alias("figure_run_id"), "run_id", "previous_run_id")
    )
    is_current_run = F.col("figure_run_id") == F.col("run_id")
    return (
        join_lookup(
            counts_df.withColumnRenamed("run_id", "figure_run_id"),
            run_pairs_df,
            ["figure_run_id"],
        )
        .groupBy("run_id", "start_year", "previous_run_id")
        .agg(
            F.sum(F.when(~is_current_run, F.col("figure")).otherwise(0)).alias(
                "previous_starts"
            ),
            F.sum(F.when(is_current_run, F.col("figure")).otherwise(0)).alias("starts"),
        )
        .withColumn("difference", F.col("starts") - F.col("previous_starts"))
        .filter(F.col("difference") != 0)
    )
