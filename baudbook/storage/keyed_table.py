"""A Parquet table with one row per key, updated in named batches."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baudbook.functions.logic import any_of
from baudbook.operators.joins import join_lookup
from baudbook.operators.ranking import keep_last
from baudbook.session import STORE_BUCKETS, get_size_limit
from baudbook.storage.folders import Folder, read_folders
from baudbook.storage.scratch import materialize, materialize_and_aggregate

_METADATA_COLUMNS = ("_commit", "_live")
_STATE_FILE = "state.json"
# Compaction rewrites a whole bucket once its deltas reach this fraction of its base layer's size.
_COMPACTION_RATIO = 0.25


class _Layer(NamedTuple):
    """The data files written to one bucket by one batch."""

    bucket: int
    batch: str
    size: int


class _Snapshot(NamedTuple):
    """The table state after a commit, with layers ordered oldest first."""

    commits: int
    buckets: int
    layers: list[_Layer]

    def by_bucket(self) -> dict[int, list[_Layer]]:
        layers_by_bucket: dict[int, list[_Layer]] = {}
        for layer in self.layers:
            layers_by_bucket.setdefault(layer.bucket, []).append(layer)
        return layers_by_bucket


class KeyedTable:
    """A merge-on-read table that supports upserts on plain Parquet directories.

    Each batch writes its rows to `batches/BATCH`, bucketed by the hash of the first key column and
    sorted by key. It is committed by a marker in `current/` that lists the layers of all buckets.
    Writes are therefore atomic and idempotent: a failed write leaves the table unchanged, and an
    already committed batch is skipped.

    Lookups and upserts touch only the buckets of their keys. A bucket with more than
    `compact_after` layers is compacted independently, so read cost does not grow with the table's
    history; unreferenced layers can be expired. The first batch fixes the number of `buckets`,
    which defaults to the session's `STORE_BUCKETS`. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        buckets: int | None = None,
    ) -> None:
        self._folder = Folder(spark, path)
        self._markers = self._folder / "current"
        self._schema = StructType.fromDDL(f"{schema}, _commit int, _live boolean")
        self._keys = list(keys)
        self._compact_after = compact_after
        self._blank = _Snapshot(0, buckets or get_size_limit(spark, STORE_BUCKETS), [])

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._markers.matching("*")

    def has_batch(self, batch: str) -> bool:
        """Return True if the batch has been committed."""
        if not re.fullmatch(r"[^\W_][\w-]*", batch):
            raise ValueError(
                f"a batch name is letters and digits joined by '_' or '-': {batch!r}"
            )
        is_current = bool(self._markers.matching(f"*.{batch}"))
        return is_current or (self._folder / f"superseded/{batch}").exists()

    def read(self) -> DataFrame:
        """Return the current rows. Base layers are not shuffled as long as the deltas are small."""
        bucket_layers = self._state().by_bucket().values()
        rows = self._load(layers[0] for layers in bucket_layers)
        if delta_layers := [layer for layers in bucket_layers for layer in layers[1:]]:
            deltas = self._load(delta_layers)
            join_condition = [rows[key].eqNullSafe(deltas[key]) for key in self._keys]
            rows = rows.join(deltas, join_condition, "left_anti").unionByName(
                self._latest(deltas)
            )
        return _live(rows)

    def read_matching(
        self, lookup_keys: DataFrame, *, eager: bool = False
    ) -> DataFrame:
        """Return the rows matching `lookup_keys`, which must contain at least the first key column.

        `lookup_keys` is evaluated to plan the lookup and again on every use of the result. An
        `eager` lookup evaluates it once and materializes both its distinct rows and the result,
        which is worthwhile when many rows share a key.
        """
        snapshot = self._state()
        bucket_key = self._keys[0]
        if not snapshot.layers:
            return self.read()
        distinct_keys = lookup_keys.distinct()
        pruning_aggs = (
            F.collect_set(self._bucket(snapshot)),
            F.min(bucket_key),
            F.max(bucket_key),
        )
        if eager:
            distinct_keys, (buckets, min_key, max_key) = materialize_and_aggregate(
                distinct_keys, *pruning_aggs
            )
        else:
            buckets, min_key, max_key = lookup_keys.agg(*pruning_aggs).first()
        by_bucket = snapshot.by_bucket()
        candidates = self._load(
            layer for bucket in buckets for layer in by_bucket.get(bucket, [])
        )
        candidates = candidates.filter(
            F.col(bucket_key).between(F.lit(min_key), F.lit(max_key))
        )
        matches = _live(
            self._latest(
                join_lookup(candidates, distinct_keys, lookup_keys.columns, "left_semi")
            )
        )
        return materialize(matches) if eager else matches

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows written by a committed batch."""
        folders = (self._folder / f"batches/{batch}").matching("_bucket=*")
        return _live(read_folders(self._folder.spark, folders, self._schema))

    def upsert(
        self, batch: str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert or replace rows by key. Keys in `replacing` but not in `rows` are deleted."""
        changes = rows.withColumn("_live", F.lit(True))
        if replacing is not None:
            tombstones = replacing.select(*self._keys, F.lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(batch, "changes", changes, kept=self._state().layers)
        self._compact()

    def replace(self, batch: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._commit(batch, "full", rows.withColumn("_live", F.lit(True)), kept=[])

    def add_counts(self, batch: str, counts: DataFrame) -> None:
        """Add `counts` to a small table of totals. Keys whose totals are all zero are deleted."""
        measures = [column for column in counts.columns if column not in self._keys]
        totals = (
            self.read()
            .unionByName(counts)
            .groupBy(*self._keys)
            .agg(*[F.sum(measure).alias(measure) for measure in measures])
        )
        self.replace(
            batch, totals.filter(any_of(F.col(measure) != 0 for measure in measures))
        )

    def _compact(self) -> None:
        """Compact buckets with too many deltas, rewriting the base layer if they are large."""
        snapshot = self._state()
        layers_to_merge = set()
        rewritten_buckets = []
        for bucket, (base_layer, *delta_layers) in snapshot.by_bucket().items():
            if len(delta_layers) >= self._compact_after:
                layers_to_merge.update(delta_layers)
                if (
                    sum(layer.size for layer in delta_layers)
                    >= _COMPACTION_RATIO * base_layer.size
                ):
                    layers_to_merge.add(base_layer)
                    rewritten_buckets.append(bucket)
        if layers_to_merge:
            # A tombstone must be retained as long as an older layer may still contain its key.
            should_retain = F.col("_live") | ~self._bucket(snapshot).isin(
                rewritten_buckets
            )
            rows = self._latest(self._load(layers_to_merge)).filter(should_retain)
            retained_layers = [
                layer for layer in snapshot.layers if layer not in layers_to_merge
            ]
            self._commit(
                f"compaction-{snapshot.commits}", "compacted", rows, retained_layers
            )

    def _commit(
        self, batch: str, commit_type: str, rows: DataFrame, kept: list[_Layer]
    ) -> None:
        if self.has_batch(batch):
            return
        snapshot = self._state()
        previous_markers = self._markers.matching("*")
        bucketed_rows = (
            rows.withColumns(
                {"_commit": F.lit(snapshot.commits), "_bucket": self._bucket(snapshot)}
            )
            .hint("rebalance", "_bucket")
            .sortWithinPartitions("_bucket", *self._keys)
        )
        folder = self._folder / f"batches/{batch}"
        folder.set_aside()
        folder.write(bucketed_rows.write.format("parquet").partitionBy("_bucket"))
        bucket_sizes: Counter[int] = Counter()
        for path, size in folder.file_sizes("_bucket=*/part-*").items():
            bucket_sizes[int(path.split("/")[-2].removeprefix("_bucket="))] += size
        layers = kept + [
            _Layer(bucket, batch, size) for bucket, size in bucket_sizes.items()
        ]

        staged_marker = folder / "_marker"
        (staged_marker / _STATE_FILE).write_text(
            json.dumps(_Snapshot(snapshot.commits + 1, snapshot.buckets, layers))
        )
        staged_marker.move_to(
            self._markers / f"{snapshot.commits:09d}.{commit_type}.{batch}"
        )
        for marker in previous_markers:
            marker.move_to(
                self._folder / f"superseded/{marker.name.rpartition('.')[2]}"
            )

    def _state(self) -> _Snapshot:
        if not (markers := self._markers.matching("*")):
            return self._blank
        commits, buckets, layers = json.loads((markers[-1] / _STATE_FILE).read_text())
        return _Snapshot(commits, buckets, [_Layer(*layer) for layer in layers])

    def _bucket(self, snapshot: _Snapshot) -> Column:
        bucket_key = F.col(self._keys[0]).cast(self._schema[self._keys[0]].dataType)
        return F.pmod(F.xxhash64(bucket_key), F.lit(snapshot.buckets))

    def _load(self, layers: Iterable[_Layer]) -> DataFrame:
        folders = [
            self._folder / f"batches/{layer.batch}/_bucket={layer.bucket}"
            for layer in layers
        ]
        return read_folders(self._folder.spark, folders, self._schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return keep_last(rows, self._keys, _METADATA_COLUMNS)


def _live(rows: DataFrame) -> DataFrame:
    return rows.filter("_live").drop(*_METADATA_COLUMNS)
