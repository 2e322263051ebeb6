"""Compare graph operators with brute-force results on chains, hubs, cycles and isolated nodes."""

import itertools
import random
from collections import defaultdict

import pytest

from baudbook.operators.centrality import page_rank
from baudbook.operators.components import connected_components
from baudbook.operators.paths import follow_pointers, find_nearest_origin
from tests.builders import make_df
from tests.comparison import assert_rows


@pytest.mark.parametrize("chunk_edges", [40, 1_000_000])
def test_connected_components(spark, configure, chunk_edges):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *[(1000, node) for node in range(1000, 1200)],
        *[(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(90)],
        (5000, 5000),
    ]
    expected = set()
    for edge in edges:
        overlapping = {
            component for component in expected if not component.isdisjoint(edge)
        }
        expected = expected - overlapping | {frozenset(edge).union(*overlapping)}

    labels_df = connected_components(
        make_df(spark, "source long, target long", edges), chunk_edges
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("chunk_edges", [3, 1_000_000])
def test_find_nearest_origin(spark, chunk_edges):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(110)]
    origins = ["n0", "n1", "n2", "lone"]
    expected = frontier = {node: (0, node) for node in origins}
    while frontier:
        candidates = [
            (frontier[a][0] + 1, frontier[a][1], b) for a, b in edges if a in frontier
        ]
        candidates_desc = sorted(candidates, reverse=True)
        frontier = {
            b: (depth, origin)
            for depth, origin, b in candidates_desc
            if b not in expected
        }
        expected = expected | frontier

    edges_df = make_df(
        spark, "region string, source string, target string", [("", *e) for e in edges]
    )
    reached_df = find_nearest_origin(
        edges_df, make_df(spark, "node string", zip(origins)), chunk_edges
    )
    assert_rows(reached_df, [(node, *label) for node, label in expected.items()])


def test_find_nearest_origin_traverses_deep_chain(spark):
    chain = [("site", str(n), str(n + 1)) for n in range(5_000)]
    edges_df = make_df(spark, "region string, source string, target string", chain)
    reached_df = find_nearest_origin(edges_df, make_df(spark, "node string", [("0",)]))
    assert_rows(reached_df, [(str(n), n, "0") for n in range(5_001)])


def test_find_nearest_origin_follows_cross_region_paths(spark):
    edges = [
        ("x", "a", "b"),
        ("x", "b", "c"),
        ("x", "c", "d"),
        ("x", "d", "e"),
        ("x", "a", "p"),
    ]
    edges += [(None, "p", "d"), ("unreached", "q", "a")]
    edges_df = make_df(spark, "region string, source string, target string", edges)
    reached_df = find_nearest_origin(edges_df, make_df(spark, "node string", [("a",)]))
    assert_rows(reached_df.drop("origin"), zip("abpcde", [0, 1, 1, 2, 2, 3]))


def test_follow_pointers_stays_within_scope(spark):
    pointers = [("a", n, n + 1) for n in range(20)] + [("b", 20, 0)]
    resolved_df = follow_pointers(
        make_df(spark, "scope string, node int, target int", pointers), ["scope"]
    )
    assert_rows(
        resolved_df, [("a", n, 20, 20 - n) for n in range(20)] + [("b", 20, 0, 1)]
    )


@pytest.mark.parametrize("large_group", [3, 64])
def test_page_rank(spark, at_any_scale, large_group):
    groups = ["abcdefgh", "efghijk", "hstu", "ab", "ba", "ak", "ek", "az", "q", ""]
    groups += [f"x{neighbour}" for neighbour in "abcdeilmnopr"]
    adjacency = defaultdict(set)
    for group in groups:
        for source, target in itertools.permutations(group, 2):
            adjacency[source].add(target)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(3):
        contribs = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            n: 0.15 / len(scores) + 0.85 * sum(map(contribs.get, adjacency[n]))
            for n in scores
        }

    groups_df = make_df(
        spark, "members array<string>", [(list(group),) for group in groups]
    )
    ranks_df = page_rank(groups_df, iterations=3, large_group=large_group)
    assert_rows(
        ranks_df,
        [(node, len(adjacency[node]), score) for node, score in scores.items()],
    )
