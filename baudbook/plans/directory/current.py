"""The latest record for each phone, and the starts report derived from those records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.ranking import keep_last
from baudbook.plans.directory.observations import PRECEDENCE_COLUMNS, observation_schema
from baudbook.plans.reports.counts import open_starts_table
from baudbook.plans.reports.enrichment import with_state
from baudbook.schema import DETAIL_FIELDS
from baudbook.storage.keyed_table import KeyedTable


class CurrentBoards:
    """A stored table with one row per phone. Each batch upserts only the phones that it changes.

    `fields` lists the detail columns to store and must include `start_year`.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[str] = DETAIL_FIELDS
    ) -> None:
        schema = f"{observation_schema(fields)}, in_collection boolean, replaced_start string"
        self._table = KeyedTable(spark, path, schema, ["phone"])
        self._fields = fields

    def merge(self, batch_id: str, observations: DataFrame) -> None:
        """Upsert a batch. Merge the collection first; feed batches may be late or out of order."""
        existing = self._table.read_matching(observations.select("phone")).select(
            "phone",
            F.struct(*PRECEDENCE_COLUMNS).alias("stored_precedence"),
            "in_collection",
            F.col("start_year").alias("replaced_start"),
        )
        is_newer = F.coalesce(
            F.struct(*PRECEDENCE_COLUMNS) > F.col("stored_precedence"), F.lit(True)
        )
        incoming = observations.select("phone", *self._fields, *PRECEDENCE_COLUMNS)
        changes = (
            keep_last(incoming, ["phone"], PRECEDENCE_COLUMNS)
            .join(existing, "phone", "left")
            .filter(is_newer)
            .withColumn(
                "in_collection", F.coalesce("in_collection", ~F.col("from_feed"))
            )
            .drop("stored_precedence")
        )
        self._table.upsert(batch_id, changes)

    def start_changes(self, batch_id: str) -> DataFrame:
        """Return a merged batch's `starts` deltas: 1 per new start year, -1 per replaced one."""
        deltas = F.stack(F.lit(2), "start_year", F.lit(1), "replaced_start", F.lit(-1))
        return (
            self._table.read_batch(batch_id)
            .select("phone", deltas.alias("start_year", "starts"))
            .filter(F.col("start_year").isNotNull())
        )

    def read(self) -> DataFrame:
        """Return each phone's record and its feed merge `outcome`: inserted, updated or kept."""
        outcome = (
            F.when(~F.col("in_collection"), "inserted")
            .when(F.col("from_feed"), "updated")
            .otherwise("kept")
        )
        columns = ["phone", *self._fields, "collected_at", outcome.alias("outcome")]
        return self._table.read().select(*columns)


class CurrentStarts:
    """Incrementally maintained start counts per year and state, with each phone counted once.

    Deltas are read back from the rows that the batch wrote to the boards table, so if a run fails
    between the two writes, retrying the merge still brings the report up to date.
    """

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame) -> None:
        self._boards = CurrentBoards(spark, f"{path}/boards", fields=["start_year"])
        self._report = open_starts_table(spark, f"{path}/report")
        self._lookup = lookup

    def merge(self, batch_id: str, observations: DataFrame) -> None:
        """Merge a batch of observations, skipping it if it was already applied."""
        if self._report.has_batch(batch_id):
            return
        self._boards.merge(batch_id, observations)
        deltas = with_state(self._boards.start_changes(batch_id), self._lookup)
        self._report.add_counts(
            batch_id, deltas.select("start_year", "state_code", "starts")
        )

    def read(self) -> DataFrame:
        """Return the report."""
        return self._report.read()
