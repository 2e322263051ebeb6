"""Infer lookup entries for missing area codes from the states reported in the records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code, is_well_formed_phone, valid_state
from baudbook.operators.joins import join_lookup
from baudbook.operators.ranking import get_mode_per_key

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def suggest_entries(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest the `state_code` with the most distinct phones for each unknown area code.

    Operators often report the wrong state, so `is_safe` requires the 95% Wilson lower bound of the
    vote share to exceed 0.5. Counting distinct phones keeps reruns from inflating the counts.
    """
    reported_states = records.filter(is_well_formed_phone()).select(
        area_code().alias("area_code"), valid_state().alias("state_code"), "phone"
    )
    vote_counts = (
        join_lookup(
            reported_states.dropna(),
            lookup.select("area_code"),
            ["area_code"],
            "left_anti",
        )
        .groupBy("area_code", "state_code")
        .agg(F.count_distinct("phone").alias("count"))
    )
    return (
        get_mode_per_key(vote_counts, ["area_code"], "state_code")
        .withColumn(
            "least_share", _wilson_lower_bound(F.col("votes"), F.col("all_votes"))
        )
        .withColumn("is_safe", F.col("least_share") > 0.5)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * F.sqrt(
        successes / trials * (trials - successes) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
