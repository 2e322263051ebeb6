"""Connected components by iterative graph contraction.

Each task contracts its edges to one root per local component. A node that appears in several tasks
connects their roots, and those edges form the next, much smaller graph. Roots are chosen by hash,
so even a long chain shrinks by about half at every level.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.operators.chunks import CHUNK_ROWS, map_chunks
from baudbook.operators.groups import with_group_aggregates
from baudbook.operators.joins import join_lookup
from baudbook.storage.scratch import materialize, materialize_and_check_any


def connected_components(
    edges: DataFrame, edges_per_chunk: int = CHUNK_ROWS
) -> DataFrame:
    """Label each `node` in an undirected edge list (`source`, `target`) with its `component`.

    The label is an arbitrary node of the component. Nodes may be of any atomic type, but not null.
    """
    levels, has_unmerged_roots = [], True
    while has_unmerged_roots:
        # A node has at most one root per chunk, regardless of its degree.
        roots = (
            _contract_graph(edges, len(levels), edges_per_chunk)
            .groupBy("node")
            .agg(F.min("root").alias("component"), F.collect_set("root").alias("roots"))
        )
        level, has_unmerged_roots = materialize_and_check_any(
            roots, F.size("roots") > 1
        )
        levels.append(level.drop("roots"))
        edges = _drop_self_loops_and_duplicates(
            level.select("component", F.explode("roots"))
        )
    labels = levels.pop()
    for finer_level in reversed(levels):
        labels = materialize(_relabel(finer_level, labels))
    return labels


def summarise_clusters(
    rows: DataFrame, links: DataFrame, **aggregates: Column
) -> DataFrame:
    """Replace each row's `node` with aggregates over its cluster, or nulls if `node` is null.

    A cluster is a set of nodes transitively connected by shared `link` values in `links` (`node`,
    `link`). Each node is connected only to the minimum node with the same link, which avoids a
    quadratic number of pairs for common links. Both inputs are scanned more than once and should
    be cheap to read.
    """
    star_edges = with_group_aggregates(
        links.filter("link IS NOT NULL"), {("link",): {"least": F.min("node")}}
    )
    labels = connected_components(
        _drop_self_loops_and_duplicates(star_edges.select("node", "least"))
    )
    labelled = materialize(
        _relabel(rows.withColumnRenamed("node", "component"), labels)
    )
    return with_group_aggregates(labelled, {("component",): aggregates}).drop(
        "component"
    )


def merge_trees(
    root: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Add edges to an in-memory union-find forest mapping each node to its tree's minimum node."""
    while (root[sources] != root[targets]).any():
        lower_roots, higher_roots = np.sort([root[sources], root[targets]], axis=0)
        np.minimum.at(root, higher_roots, lower_roots)
        while (root[root] != root).any():
            root = root[root]
    return root


def _drop_self_loops_and_duplicates(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("source", "target").filter("source != target").distinct()


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each `component` with its label in the coarser graph, if it has one."""
    joined = join_lookup(
        rows, labels.toDF("component", "_merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("_merged", "component")).select(
        *rows.columns
    )


def _contract_graph(edges: DataFrame, level: int, edges_per_chunk: int) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        )
    )
    # Rebalancing co-locates each node's edges but splits the skewed partitions of high-degree nodes.
    ranked_edges = symmetric_edges.hint("rebalance", "source").withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(level))
            for endpoint in ("source", "target")
        }
    )
    return map_chunks(
        ranked_edges,
        _find_local_roots,
        f"node {node_type}, root {node_type}",
        edges_per_chunk,
    )


def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the minimum-rank node of its connected component within the chunk."""
    endpoints = pa.concat_arrays([edges["source"], edges["target"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate([edges["source_rank"], edges["target_rank"]])
    rank_order = np.argsort(rank)
    sources, targets = np.argsort(rank_order)[codes].reshape(2, -1)
    root = merge_trees(np.arange(len(rank)), sources, targets)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
