"""Test exact top-k search against brute-force scoring of all pairs."""

import math
import operator
import random

import duckdb
import numpy as np
import pytest

from baudbook.llm import top_k as search
from baudbook.llm.queries import nearest_embeddings
from baudbook.llm.statements import NEAREST_EMBEDDINGS_SQL
from baudbook.llm.tables import SCHEMAS
from baudbook.llm.top_k import quantise, top_k
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id bigint, vector array<bigint>", rows)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("largest", "lengths", "block_rows"),
    [
        (100, [32], 8192),
        (1, [3], 40),
        (9, range(6), 3),
        (2**29, [8], 99),
        (2**30, [7], 99),
    ],
    ids=["dense", "tied", "ragged", "large", "huge"],
)
def test_top_k_matches_brute_force(spark, largest, lengths, block_rows):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(rng.choice(lengths))])
        for n in range(-50, 250)
    ]
    actual_df = top_k(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), 5, block_rows
    )
    assert_rows(actual_df, brute_force_top_k(rows[::10], rows, 5))


def test_terminates_early_when_no_unseen_candidate_can_qualify(monkeypatch):
    steps, read_lists = [], search._read_lists

    def read_lists_spy(*args):
        for step in read_lists(*args):
            steps.append(step)
            yield step

    monkeypatch.setattr(search, "_read_lists", read_lists_spy)
    vectors = np.ones((1_000, 4))
    vectors[[7, 70]] = 50
    _, indices = search._top_k_indices(
        np.ones((1, 4)), vectors, np.argsort(-vectors, axis=0), k=2
    )
    assert indices.tolist() == [7, 70] and len(steps) == 1


def test_quantise_drops_invalid_embeddings(spark):
    invalid = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    df = make_df(
        spark, SCHEMAS["embeddings"], enumerate([[-0.001, 0.5, 0.999], [], *invalid])
    )
    assert_rows(quantise(with_conflicting_columns(df)), [(0, [-1, 128, 255]), (1, [])])


def test_handles_duplicate_ids_nulls_and_fewer_than_k_candidates(spark):
    df = make_vectors_df(
        spark, [(1, [2]), (1, [2]), (2, [3]), (2, [4]), (None, [9]), (3, None)]
    )
    assert_rows(top_k(df, df), [(1, 1, 2, 6), (2, 1, 1, 6)])
    assert top_k(df, df.limit(0)).collect() == top_k(df.limit(0), df).collect() == []


def test_sample_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_rows(nearest_embeddings(spark, sample_dir), expected)
