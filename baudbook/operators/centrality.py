"""PageRank on a graph defined by groups, where each group forms a clique.

Only small groups are expanded into pairwise edges. Nodes that belong to exactly the same large
groups form an equivalence class (`circle`), and scores propagate through large groups as one sum
per class.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.operators.joins import fits_broadcast, join_lookup
from baudbook.operators.skew import (
    SALT_COLUMN,
    count_salts,
    replicate_per_salt,
    with_salt,
)
from baudbook.storage.scratch import materialize, materialize_and_check_any

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class _Graph:
    """The incoming edges of each node, with large groups compressed into equivalence classes.

    `edges` (`source`, `node`, `weight`) holds the explicit edges. `circles` (`node`, `circle`) maps
    members of large groups to their class, and `contacts` (`source_circle`, `circle`) links classes
    that share a large group. Each class links to itself, so each of its nodes has a self-loop of
    weight -1 to cancel its own contribution.
    """

    edges: DataFrame
    circles: DataFrame | None = None
    contacts: DataFrame | None = None


def page_rank(
    groups: DataFrame, iterations: int, damping: float = 0.85, large_group: int = 64
) -> DataFrame:
    """Return `node`, `partners` (degree) and PageRank `score` for each node with a neighbour.

    `groups` has an array of distinct strings in `members`. Two nodes that share several groups
    count as neighbours only once. Scores are initialized uniformly and sum to 1.
    """
    graph = _build_graph(groups, large_group)
    join_edges = _choose_join_strategy(graph.edges)

    def aggregate_messages(contributions: DataFrame) -> DataFrame:
        messages = join_edges(contributions).select(
            "node", "weight", (F.col("share") * F.col("weight")).alias("share")
        )
        if graph.circles is not None:
            messages = messages.unionByName(
                _propagate_through_large_groups(graph, contributions)
            )
        return _totals(messages, "node").toDF("node", "partners", "received")

    nodes = graph.edges.select(F.col("node").alias("source")).distinct()
    degrees = materialize(aggregate_messages(nodes.withColumn("share", F.lit(0.0))))
    uniform_score = 1 / max(degrees.count(), 1)
    scores = degrees.select("node", "partners", F.lit(uniform_score).alias("score"))
    contribution = F.col("score") / F.col("partners")
    new_score = (1 - damping) * uniform_score + damping * F.col("received")
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            F.col("node").alias("source"), contribution.alias("share")
        )
        scores = aggregate_messages(contributions).select(
            "node", "partners", new_score.alias("score")
        )
        # With large groups, each iteration reads the scores twice, so the query plan would keep
        # doubling unless the lineage is truncated.
        if graph.circles is not None or iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores


def _choose_join_strategy(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Choose a broadcast, plain or salted join of edges to contributions for all iterations."""
    if fits_broadcast(edges):
        return lambda contributions: contributions.join(F.broadcast(edges), "source")
    salts = count_salts(edges, ["source"])
    if salts is None:
        return lambda contributions: edges.join(contributions, "source")
    salted_edges = with_salt(edges, salts)
    return lambda contributions: salted_edges.join(
        replicate_per_salt(contributions, salts), ["source", SALT_COLUMN]
    )


def _build_graph(groups: DataFrame, large_group: int) -> _Graph:
    is_large = F.col("size") > large_group
    memberships, has_large_groups = materialize_and_check_any(
        groups.filter(F.size("members") > 1)
        .select(F.array_sort("members").alias("members"))
        .distinct()
        .withColumns(
            {"group": F.monotonically_increasing_id(), "size": F.size("members")}
        )
        .select("group", "size", F.explode("members").alias("node")),
        is_large,
    )
    edges = (
        _build_co_member_pairs(memberships.filter(~is_large).select("group", "node"))
        .toDF("source", "node")
        .filter("source != node")
        .withColumn("weight", F.lit(1))
    )
    if not has_large_groups:
        return _Graph(materialize(edges))

    node_classes = materialize(_fingerprint_group_sets(memberships.filter(is_large)))
    class_memberships = join_lookup(
        memberships.filter(is_large), node_classes, ["node"]
    ).select("group", "circle")
    class_edges = materialize(
        _build_co_member_pairs(class_memberships.distinct()).toDF(
            "source_circle", "circle"
        )
    )
    labelled_edges = join_lookup(materialize(edges), node_classes, ["node"], "left")
    labelled_edges = join_lookup(
        labelled_edges, node_classes.toDF("source", "source_circle"), ["source"], "left"
    )
    uncovered_edges = join_lookup(
        labelled_edges, class_edges, class_edges.columns, "left_anti"
    )
    self_loops = node_classes.selectExpr("node AS source", "node", "-1 AS weight")
    edges = uncovered_edges.select(*self_loops.columns).union(self_loops)
    return _Graph(materialize(edges), node_classes, class_edges)


def _build_co_member_pairs(memberships: DataFrame) -> DataFrame:
    """Self-join (group, member) rows into distinct ordered pairs of members that share a group."""
    left = memberships.toDF("group", "one")
    right = memberships.toDF("group", "other")
    return left.join(right, "group").select("one", "other").distinct()


def _fingerprint_group_sets(memberships: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each node's set of groups without collecting the set."""
    hashes = [F.bit_xor(F.xxhash64("group", F.lit(seed))) for seed in (1, 2)]
    return memberships.groupBy("node").agg(F.concat_ws(":", *hashes).alias("circle"))


def _propagate_through_large_groups(
    graph: _Graph, contributions: DataFrame
) -> DataFrame:
    sources = graph.circles.toDF("source", "source_circle").join(
        contributions, "source"
    )
    outgoing_totals = _totals(sources.withColumn("weight", F.lit(1)), "source_circle")
    incoming_totals = _totals(
        graph.contacts.join(outgoing_totals, "source_circle"), "circle"
    )
    return graph.circles.join(incoming_totals, "circle").drop("circle")


def _totals(messages: DataFrame, key: str) -> DataFrame:
    return messages.groupBy(key).agg(
        F.sum("weight").alias("weight"), F.sum("share").alias("share")
    )
