"""Consistency checks between reported states and area codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code, valid_state
from baudbook.functions.logic import any_of
from baudbook.operators.joins import join_lookup
from baudbook.operators.ranking import get_mode_per_key
from baudbook.plans.reports.enrichment import with_state
from baudbook.storage.scratch import materialize


def find_state_conflicts(records: DataFrame) -> DataFrame:
    """Return the area codes whose records report multiple states, along with those states."""
    return (
        _count_reported_states(records)
        .dropna()
        .groupBy("area_code")
        .agg(
            F.count("*").alias("state_count"),
            F.sort_array(F.collect_list("state")).alias("states"),
            F.sum("record_count").alias("record_count"),
        )
        .filter(F.col("state_count") > 1)
    )


def count_states_in_areas(records: DataFrame, codes: Sequence[str | None]) -> DataFrame:
    """Count the states reported in the given area codes. None selects records without a phone."""
    area_filter = any_of(area_code().eqNullSafe(code) for code in codes)
    # This looser filter uses the raw column, so it can be pushed down to the scan.
    phone = F.col("phone")
    prefix_filter = any_of(phone.startswith(code) for code in codes if code is not None)
    return _count_reported_states(
        records.filter(phone.isNull() | prefix_filter).filter(area_filter)
    )


def compare_implied_and_reported_states(records_with_state: DataFrame) -> DataFrame:
    """Count each (implied `state_code`, reported `state`) pair, with its share per `state_code`."""
    pair_counts = (
        records_with_state.filter(F.col("state").isNotNull())
        .groupBy("state_code", "state")
        .agg(F.count("*").alias("record_count"))
    )
    totals = pair_counts.groupBy("state_code").agg(F.sum("record_count").alias("total"))
    return pair_counts.join(totals, "state_code").select(
        *pair_counts.columns,
        (F.col("record_count") / F.col("total")).alias("state_share"),
        (F.col("state") == F.col("state_code")).alias("agrees"),
    )


def fill_by_majority(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Impute missing states with the area code's mode and compare the result with the lookup."""
    state_counts = records.groupBy(
        area_code().alias("area_code"), valid_state().alias("state")
    ).count()
    majority_states = get_mode_per_key(
        state_counts.dropna(), ["area_code"], "state"
    ).select(
        "area_code",
        F.col("state").alias("majority_state"),
        (F.col("votes") / F.col("all_votes")).alias("vote_share"),
    )
    missing_state = records.filter(F.col("state").isNull() | (F.col("state") == ""))
    enriched = with_state(missing_state.select("record_id", "phone"), lookup, "left")
    return join_lookup(
        enriched, materialize(majority_states), ["area_code"], "left"
    ).select(
        "record_id",
        "area_code",
        "majority_state",
        "vote_share",
        "state_code",
        (F.col("majority_state") == F.col("state_code")).alias("agrees"),
    )


def _count_reported_states(records: DataFrame) -> DataFrame:
    grouped = records.groupBy(area_code().alias("area_code"), "state")
    return grouped.agg(F.count("*").alias("record_count"))
