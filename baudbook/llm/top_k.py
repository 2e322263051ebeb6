"""Exact top-k inner product search using Fagin's no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Candidates and
queries are partitioned into blocks, and each block pair is searched independently. Each dimension
has a list of candidates sorted by descending magnitude. Scanning these lists accumulates a partial
score per candidate. No unread value exceeds the next list entry in magnitude, which gives lower
and upper bounds on the score. A query terminates early once only k candidates can still qualify.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.operators.ranking import keep_first
from baudbook.storage.scratch import materialize

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Queries per scan of the sorted lists. Together with the block size, this bounds task memory.
_QUERY_BATCH_SIZE = 256


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each valid `embedding` as floor(scale * x) and return `vec_id` and `vector`.

    An embedding is dropped if it is null or has a component that is null, non-finite or would
    overflow a 64-bit integer. Extra columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Spark orders NaN above all numbers, so this check also rejects NaN.
    is_valid = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return the top k candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Self-matches (same id) are excluded and ties
    go to the smaller id. If there are fewer than k candidates, all are returned. Shorter vectors
    are zero-padded and null components count as zero. Rows with a null id or vector are dropped,
    and ids are deduplicated by keeping the minimum vector. Scores must fit in 64 bits.
    """
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_rows
    )

    def replicate_and_group(rows: DataFrame, name: str, num_blocks: int):
        block_id = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return rows.withColumn(name, block_id).groupBy("query_block", "candidate_block")

    hits = (
        replicate_and_group(queries, "candidate_block", num_candidate_blocks)
        .cogroup(replicate_and_group(candidates, "query_block", num_query_blocks))
        .applyInArrow(lambda left, right: _search_block(left, right, k), _HIT_SCHEMA)
    )
    top_hits = keep_first(hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return top_hits.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )


def _assign_blocks(
    rows: DataFrame, name: str, block_rows: int
) -> tuple[DataFrame, int]:
    vectors = materialize(
        rows.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
    )
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    return (
        vectors.withColumn(name, F.pmod(F.hash("vec_id"), F.lit(num_blocks))),
        num_blocks,
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hit_batches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        weights, vectors = _to_padded_matrices(queries["vector"], candidates["vector"])
        sorted_lists = np.argsort(-np.abs(vectors), axis=0)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = weights[start : start + _QUERY_BATCH_SIZE]
            # Fetch k + 1 candidates, since one of them may be a self-match.
            query_idx, candidate_idx = _top_k_indices(
                batch, vectors, sorted_lists, min(k + 1, len(candidate_ids))
            )
            scores = (
                (batch[query_idx] * vectors[candidate_idx]).sum(axis=1).astype(np.int64)
            )
            hit_batches.append(
                np.array(
                    [query_ids[start + query_idx], candidate_ids[candidate_idx], scores]
                )
            )
    hits = np.concatenate(hit_batches, axis=1)
    return pa.table(
        list(hits[:, hits[0] != hits[1]]), names=["query_id", "vec_id", "score"]
    )


def _to_padded_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Zero-pad the vectors to equal length, using the fastest dtype that keeps all sums exact."""
    vectors = pa.concat_arrays([*queries.chunks, *candidates.cast(queries.type).chunks])
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(vectors), lengths.max()), np.int64)
    padded[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().fill_null(0)
    matrices = np.split(padded, [len(queries)])
    score_bound = np.dot(
        *(np.abs(matrix.astype(np.float64)).max(axis=0) for matrix in matrices)
    )
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _top_k_indices(
    weights: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of query and candidate indices for each query's top k candidates."""
    active_queries = np.arange(len(weights))
    partial_scores = np.zeros((len(weights), len(vectors)), weights.dtype)
    index_pairs = []
    for new_values, unread_bound in _read_lists(vectors, lists):
        partial_scores += weights[active_queries] @ new_values.T
        error_bound = np.abs(weights[active_queries]) @ unread_bound.T
        kth_lower_bound = np.partition(partial_scores - error_bound, -k, axis=1)[
            :, [-k]
        ]
        can_qualify = partial_scores + error_bound >= kth_lower_bound
        is_done = can_qualify.sum(axis=1) == k
        query_idx, candidate_idx = np.nonzero(can_qualify[is_done])
        index_pairs.append((active_queries[is_done][query_idx], candidate_idx))
        active_queries = active_queries[~is_done]
        partial_scores = partial_scores[~is_done]
        if not len(active_queries):
            break
    # Queries that are still active after a full scan have a tie at rank k.
    score_order = np.argsort(-partial_scores, axis=1, kind="stable")
    index_pairs.append((np.repeat(active_queries, k), score_order[:, :k].ravel()))
    query_idx, candidate_idx = map(np.concatenate, zip(*index_pairs))
    return query_idx, candidate_idx


def _read_lists(
    vectors: np.ndarray, lists: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the sorted lists in lockstep, yielding new values and a bound on unread magnitudes.

    Both arrays have the same layout as `vectors`. The first step is small, which is enough for
    sparse or peaked vectors; each later step reads three quarters of the remaining entries.
    """
    sorted_values = np.take_along_axis(vectors, lists, axis=0)
    is_unread = np.ones(vectors.shape, bool)
    num_vectors = len(vectors)
    depth = 0
    next_depth = math.ceil(len(vectors) / 8)
    while depth < num_vectors:
        new_values = np.zeros_like(vectors)
        np.put_along_axis(
            new_values, lists[depth:next_depth], sorted_values[depth:next_depth], axis=0
        )
        np.put_along_axis(is_unread, lists[depth:next_depth], False, axis=0)
        yield new_values, is_unread * np.abs(
            sorted_values[min(next_depth, num_vectors - 1)]
        )
        depth = next_depth
        next_depth = num_vectors - (num_vectors - next_depth) // 4
