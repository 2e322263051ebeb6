"""Directed graph traversal. Each iteration is materialized, so executor loss costs only one."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.operators.chunks import CHUNK_ROWS, map_chunks
from baudbook.operators.joins import join_lookup
from baudbook.storage.scratch import materialize, materialize_and_check_any

_UNREACHED = np.iinfo(np.int64).max


def find_nearest_origin(
    edges: DataFrame, origins: DataFrame, chunk_size: int = CHUNK_ROWS
) -> DataFrame:
    """Run a multi-source BFS from `origins` (`node`) over `edges` (`region`, `source`, `target`).

    Returns every reachable `node` (a string) with its minimum `depth` and the smallest `origin` at
    that depth.

    Each iteration processes only the regions in which the previous one improved a node, and each
    task searches as far as its local edges allow. The edges of a `region` are colocated unless
    there are too many. If most paths stay within one region, few iterations are needed regardless
    of the graph's depth.
    """
    edges = materialize(edges.withColumn("region", F.xxhash64("region")))
    regions = materialize(edges.select("source", "region").distinct())
    visited = materialize(
        origins.selectExpr("node", "0 AS depth", "node AS origin", "true AS improved")
    )
    while True:
        improved = visited.filter("improved").selectExpr(
            "node AS source", "depth", "origin"
        )
        frontier, has_frontier = materialize_and_check_any(
            improved.join(regions, "source")
        )
        if not has_frontier:
            return visited.drop("improved")
        active = join_lookup(
            edges, frontier.select("region").distinct(), ["region"], "left_semi"
        )
        seeded = join_lookup(active, frontier, ["region", "source"], "left").hint(
            "rebalance", "region"
        )
        candidates = map_chunks(
            seeded.drop("region"),
            _breadth_first_search,
            "node string, depth int, origin string",
            chunk_size,
        )
        best = (
            visited.withColumn("improved", F.lit(False))
            .unionByName(candidates.withColumn("improved", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("depth", "origin", "improved")).alias("best"))
        )
        visited = materialize(best.select("node", "best.*"))


def follow_pointers(pointers: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Resolve pointers (`node`, `target`) to their final target within a scope, counting `hops`.

    Each node must have at most one pointer, and there must be no cycles. Pointer jumping doubles
    the distance covered per iteration, so a chain of n pointers takes about log2(n) iterations.
    """
    paths = pointers.select(*scope, "node", "target", F.lit(1).alias("hops"))
    paths, changed = materialize_and_check_any(paths)
    while changed:
        successors = paths.select(
            *scope,
            F.col("node").alias("target"),
            F.struct("target", "hops").alias("onward"),
        )
        extended_paths = join_lookup(
            paths, successors, [*scope, "target"], "left"
        ).select(
            *scope,
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.col("onward").isNotNull().alias("moved"),
        )
        paths, changed = materialize_and_check_any(extended_paths, F.col("moved"))
    return paths.drop("moved")


def _breadth_first_search(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run a vectorized BFS on a chunk of edges, starting from those whose source has a `depth`.

    Nodes are dictionary-encoded, and each label packs a depth and an origin rank into one integer.
    """
    nodes = pa.concat_arrays([edges["source"], edges["target"]]).dictionary_encode()
    sources, targets = nodes.indices.to_numpy().reshape(2, -1)
    origins = pc.unique(edges["origin"].drop_null()).sort()
    stride = max(len(origins), 1)
    seed_edges = edges.drop_null()
    new_labels = (seed_edges["depth"].to_numpy().astype(np.int64) + 1) * stride
    new_labels += pc.index_in(seed_edges["origin"], origins).to_numpy()
    neighbours = targets[edges["depth"].is_valid().to_numpy(zero_copy_only=False)]

    out_degree = np.bincount(sources, minlength=len(nodes.dictionary))
    ends = out_degree.cumsum()
    adjacency = targets[np.argsort(sources)]
    labels = np.full(len(out_degree), _UNREACHED)
    while len(frontier := np.unique(neighbours[new_labels < labels[neighbours]])):
        np.minimum.at(labels, neighbours, new_labels)
        counts = out_degree[frontier]
        out_edges = np.arange(counts.sum()) + np.repeat(
            ends[frontier] - counts.cumsum(), counts
        )
        neighbours = adjacency[out_edges]
        new_labels = np.repeat(labels[frontier] + stride, counts)
    visited = np.flatnonzero(labels < _UNREACHED)
    depth, rank = np.divmod(labels[visited], stride)
    columns = [
        nodes.dictionary.take(visited),
        pa.array(depth, pa.int32()),
        origins.take(rank),
    ]
    return pa.record_batch(columns, names=["node", "depth", "origin"])
