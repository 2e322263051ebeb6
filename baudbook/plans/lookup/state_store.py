"""Enriched records partitioned by state and kept in sync with the lookup."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.plans.reports.enrichment import enrich
from baudbook.schema import RECORD_FIELDS, string_columns
from baudbook.sources.tables import SCHEMAS
from baudbook.storage.folders import Folder, read_folders
from baudbook.storage.keyed_table import KeyedTable

_SCHEMA = (
    f"record_id bigint, area_code string, {string_columns(RECORD_FIELDS)}, "
    "duration int, state_code string, state_key string"
)


class StateStore:
    """A Parquet table in `records/` partitioned by state, plus the lookup used to build it.

    When the lookup changes, only partitions that gain or lose an area code are rebuilt. They are
    staged first and then swapped in, and the replaced files are archived. The new lookup is
    committed last, so an interrupted restatement can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)
        self._records = self._root / "records"
        self._lookup = KeyedTable(
            spark, f"{path}/lookup", SCHEMAS["area_codes"], ["area_code"], buckets=1
        )

    def build(self, records: DataFrame, lookup: DataFrame) -> None:
        """Run the initial load of a new store."""
        _write_state_partitions(records, lookup, self._records)
        self._lookup.replace("initial", lookup)

    def restate(self, records: DataFrame, lookup: DataFrame) -> None:
        """Update the store to match a full rebuild of the same records with a new lookup."""
        lookup = lookup.select("area_code", "state_code")
        old_lookup = self._lookup.read()
        lookup_diff = lookup.exceptAll(old_lookup).union(old_lookup.exceptAll(lookup))
        # Safe to collect: one key per affected partition, bounded by the states in both lookups.
        partition_keys = [
            row[0]
            for row in lookup_diff.select(_state_key("state_code")).distinct().collect()
        ]
        if not partition_keys:
            return
        batch_id = uuid.uuid4().hex
        staging_dir = self._root / f"staging/{batch_id}"
        _write_state_partitions(
            records,
            lookup.filter(_state_key("state_code").isin(partition_keys)),
            staging_dir,
        )
        for key in partition_keys:
            staged_partition = staging_dir / f"state_key={key}"
            live_partition = self._records / f"state_key={key}"
            live_partition.set_aside()
            if staged_partition.exists():
                staged_partition.move_to(live_partition)
        self._lookup.replace(batch_id, lookup)

    def read(self, state_code: str | None = None) -> DataFrame:
        """Return all records, or a single state's records using partition pruning."""
        records = read_folders(self._root.spark, [self._records], _SCHEMA)
        if state_code is not None:
            records = records.filter(
                F.col("state_key") == _state_key(F.lit(state_code))
            )
        return records.drop("state_key")


def _write_state_partitions(
    records: DataFrame, lookup: DataFrame, folder: Folder
) -> None:
    enriched = enrich(records, lookup).withColumn("state_key", _state_key("state_code"))
    # Rebalance so small states are written as one file and large ones are split across tasks.
    rebalanced = enriched.hint("rebalance", "state_key")
    folder.write(rebalanced.write.partitionBy("state_key").format("parquet"))


def _state_key(state_code: Column | str) -> Column:
    """Build a readable partition key that is safe on any file system and tells 'ZU' from 'zu'."""
    sanitized = F.left(F.regexp_replace(state_code, r"[^A-Za-z0-9]", ""), F.lit(24))
    return F.concat_ws("-", sanitized, F.md5(state_code))
