"""Version history (SCD Type 2) of each phone's entry, with validity intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.ranking import keep_last
from baudbook.operators.sequences import Sequences
from baudbook.operators.skew import find_hot_groups, repartition_by_row_count
from baudbook.plans.directory.observations import PRECEDENCE_COLUMNS, observation_schema
from baudbook.schema import DETAIL_FIELDS, string_columns
from baudbook.storage.keyed_table import KeyedTable
from baudbook.storage.scratch import materialize

_VERSION_SCHEMA = (
    f"phone string, version_no int, {string_columns(DETAIL_FIELDS)}, "
    "valid_from timestamp, valid_to timestamp, observations bigint"
)


class BoardHistory:
    """A table of versions, stored alongside the observations they are derived from.

    A late-arriving observation can split a version in two, and finding the split point requires
    the earlier observations. A merge therefore recomputes versions, for the affected phones only.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._observations = KeyedTable(
            spark,
            f"{path}/observations",
            observation_schema(),
            ["phone", *PRECEDENCE_COLUMNS],
        )
        self._versions = KeyedTable(
            spark, f"{path}/versions", _VERSION_SCHEMA, ["phone", "version_no"]
        )

    def merge(self, batch_id: str, observations: DataFrame) -> None:
        """Merge a batch of observations unless already applied. Batches may arrive in any order."""
        if self._versions.has_batch(batch_id):
            return
        self._observations.upsert(batch_id, observations)
        if self._versions.is_empty():
            self._versions.replace(batch_id, build_versions(self._observations.read()))
        else:
            phones = materialize(observations.select("phone").distinct())
            affected = materialize(self._observations.read_matching(phones))
            self._versions.upsert(
                batch_id, build_versions(affected), self._versions.read_matching(phones)
            )

    def read(self) -> DataFrame:
        """Return all versions."""
        return self._versions.read()


def build_versions(observations: DataFrame) -> DataFrame:
    """Collapse each phone's consecutive unchanged observations into versions, numbered from 1.

    Except for hot keys, all steps share a single shuffle. Each step buffers its own copy of a
    task's rows, so the partition count scales with the number of observations.
    """
    keys, order_by = ["phone"], ["collected_at"]
    is_hot = find_hot_groups(observations, keys)
    unskewed = observations if is_hot is None else observations.filter(~is_hot)
    versions = _collapse_unchanged_runs(
        Sequences(
            _deduplicate_observations(repartition_by_row_count(unskewed, keys)),
            keys,
            order_by,
        )
    )
    if is_hot is None:
        return versions
    hot_timelines = Sequences.by_range(
        _deduplicate_observations(observations.filter(is_hot)), keys, order_by
    )
    return versions.union(_collapse_unchanged_runs(hot_timelines))


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    deduplicated = keep_last(
        observations, ["phone", "collected_at"], PRECEDENCE_COLUMNS
    )
    return deduplicated.select(
        "phone", "collected_at", F.struct(*DETAIL_FIELDS).alias("details")
    )


def _collapse_unchanged_runs(timelines: Sequences) -> DataFrame:
    is_last_of_version = ~F.col("details").eqNullSafe(F.col("next.details"))
    return (
        timelines.with_next("next", F.struct("collected_at", "details"))
        .with_number("version_no", step_after=is_last_of_version)
        .to_frame()
        .groupBy(
            "phone", F.col("version_no").cast("int").alias("version_no"), "details"
        )
        .agg(
            F.min("collected_at").alias("valid_from"),
            F.max(F.when(is_last_of_version, F.col("next.collected_at"))).alias(
                "valid_to"
            ),
            F.count("*").alias("observations"),
        )
        .select(
            "phone", "version_no", "details.*", "valid_from", "valid_to", "observations"
        )
    )
