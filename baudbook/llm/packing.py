"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split. Each piece over half the capacity starts a new sequence. Then, in each round:

1. Pending pieces and gaps (free space in open sequences) are sorted together by descending size.
2. Pieces are assigned by bracket matching, with gaps as opening brackets and pieces as closing
   brackets. Each piece gets the smallest gap that fits. When pieces compete for a gap, the first
   in sort order gets it and the next piece takes the next gap. A prefix sum across partitions
   gives each bracket's depth, and matching brackets are adjacent within a depth, so the matching
   runs in parallel.
3. Gaps shrink by the size of their assigned pieces. Unmatched pieces carry over to the next round.

New sequences are opened only when a lower bound shows that the pending pieces require them.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baudbook.llm.documents import map_text_batches, sanitise_text
from baudbook.llm.tokenization import TOKEN_ID_DTYPE, Tokenizer
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
# Open the required sequences evenly over this many rounds, leaving small pieces to fill the later
# ones. The result is within about 1% of sequential best-fit decreasing.
_OPENING_ROUNDS = 4


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Each piece has a `doc_id`, a
    zero-based `piece` index, `start` and `length` in tokens, and `token_ids` as little-endian
    32-bit integers. Null or empty text yields only `end_id`. Every row is treated as a document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    encode = tokenizer.for_tasks(docs.sparkSession)
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = [ids + end_bytes for ids in encode(batch["text"].to_pylist())]
        token_counts = np.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
        )
        stop = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        spans = zip(
            doc_idx, start * TOKEN_ID_DTYPE.itemsize, stop * TOKEN_ID_DTYPE.itemsize
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "token_ids": pa.array(
                    [encoded[i][lo:hi] for i, lo, hi in spans], pa.binary()
                ),
            }
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    return map_text_batches(ensure_min_parallelism(texts), split_batch, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that each sequence is filled contiguously.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Existing `sequence_id`
    and `offset` columns are replaced and all others are preserved. Equal lengths are placed in
    input order, duplicate rows are placed separately, and empty input yields no sequences.
    """
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("id"),
            F.col("length").alias("size"),
            F.struct("*").alias("row"),
        )
    )
    invalid = indexed.filter(f"size IS NULL OR size NOT BETWEEN 1 AND {capacity}")
    if not invalid.select("size").isEmpty():
        raise ValueError(f"every length must be from 1 to {capacity}")

    # Sequences started by a large piece get even ids; sequences opened empty get odd ids.
    large = indexed.filter(2 * F.col("size") > capacity).withColumn(
        "sequence_id", 2 * F.col("id")
    )
    small = indexed.filter(2 * F.col("size") <= capacity)
    gaps = large.select("sequence_id", (capacity - F.col("size")).alias("room")).filter(
        "room > 0"
    )
    placements = _place_in_rounds(small.select("id", "size"), gaps, capacity)
    packed = large.withColumn("offset", F.lit(0).cast("bigint"))
    if placements:
        packed = packed.unionByName(
            small.join(reduce(DataFrame.union, placements), "id")
        )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's `token_ids` and list their `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    tokens = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            tokens.alias("token_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _place_in_rounds(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> list[DataFrame]:
    """Return one DataFrame of piece placements (`id`, `sequence_id`, `offset`) per round."""
    placements, n_opened = [], 0
    for round_idx in itertools.count():
        piece_counts, gap_counts = _histograms(pending, gaps, capacity)
        if not piece_counts.any():
            return placements
        n_needed = _min_sequences_needed(piece_counts, gap_counts)
        n_new = math.ceil(n_needed / max(_OPENING_ROUNDS - round_idx, 1))
        new_sequences = pending.sparkSession.range(n_opened, n_opened + n_new)
        gaps = gaps.union(new_sequences.select(2 * F.col("id") + 1, F.lit(capacity)))
        n_opened += n_new
        gap_counts[capacity] += n_new

        result = materialize(
            _assign_offsets(
                _match_pieces_to_slots(
                    pending, _split_gaps_into_slots(gaps, piece_counts, gap_counts)
                ),
                capacity,
            )
        )
        placed = result.filter("is_piece AND sequence_id IS NOT NULL")
        placements.append(placed.select("id", "sequence_id", "offset"))
        pending = result.filter("sequence_id IS NULL").select("id", "size")
        gaps = result.filter("NOT is_piece").select("sequence_id", "room")


def _histograms(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces and gaps by size, collecting at most `2 * capacity` rows to the driver."""
    entries = pending.selectExpr("0 AS kind", "size").union(
        gaps.selectExpr("1", "room")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in entries.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, from excess tokens and pieces at each size cutoff."""
    sizes = np.arange(len(piece_counts))
    capacity, bound = int(sizes[-1]), 0
    for min_size in np.flatnonzero(piece_counts).tolist():
        excess_tokens = int(
            (piece_counts[min_size:] - gap_counts[min_size:]) @ sizes[min_size:]
        )
        excess_pieces = int(
            piece_counts[min_size:].sum() - gap_counts @ (sizes // min_size)
        )
        bound = max(
            bound, excess_tokens / capacity, excess_pieces / (capacity // min_size)
        )
    return math.ceil(bound)


def _split_gaps_into_slots(
    gaps: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Split gaps that fit the largest piece several times into slots, to need fewer rounds."""
    min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    max_slots = math.ceil(piece_counts.sum() / gap_counts[max_size:].sum())
    extra_slots = f"greatest(least(room DIV {max_size}, {max_slots}) - 1, 0)"
    return (
        gaps.filter(F.col("room") >= min_size)
        .selectExpr(
            "*", f"explode(sequence(0, {extra_slots})) AS id", "false AS is_piece"
        )
        .withColumn(
            "size", F.expr(f"if(id = 0, room - {extra_slots} * {max_size}, {max_size})")
        )
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return all slots and pieces; matched pieces get their slot's `sequence_id` and `room`."""
    entries = pending.withColumn("is_piece", F.lit(True)).unionByName(slots, True)
    sort_keys = [F.desc("size"), "is_piece", "sequence_id", "id"]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are resampled in every job, so materialize to keep the ordering stable.
    ranked = materialize(
        sorted_entries.withColumns(
            {"part": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    # A run is the rows of one size and kind within a partition, so the number of runs is at most
    # the number of partitions plus twice the capacity.
    run_keys = ["part", "size", "is_piece"]
    step = F.when(F.col("is_piece"), -1).otherwise(1)
    depth_delta = step * F.col("entries")
    runs = (
        ranked.groupBy(*run_keys)
        .agg(F.min("rank").alias("first"), F.count("*").alias("entries"))
        .withColumn(
            "base", F.sum(depth_delta).over(Window.orderBy("first")) - depth_delta
        )
    )
    depth = (
        F.col("base")
        + step * (F.col("rank") - F.col("first"))
        + F.greatest(step, F.lit(0))
    )
    # Each size crosses a depth at most once per direction, capping a window at 2 * capacity rows.
    depth_window = Window.partitionBy("depth").orderBy("rank")
    slot_cols = {
        name: F.when(F.col("is_piece"), F.lag(name).over(depth_window)).otherwise(
            F.col(name)
        )
        for name in ("sequence_id", "room")
    }
    return (
        ranked.join(F.broadcast(runs), run_keys)
        .withColumn("depth", depth)
        .withColumns(slot_cols)
    )


def _assign_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute each placed piece's `offset`, and keep one gap row per sequence with `room` left."""
    unplaced_id = F.when(F.col("sequence_id").isNull(), F.col("id"))
    window = Window.partitionBy("sequence_id", "unplaced").orderBy("rank")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    used_tokens = F.sum(F.when(F.col("is_piece"), F.col("size")).otherwise(0))
    return (
        matched.filter("is_piece OR id = 0")
        .withColumn("unplaced", unplaced_id)
        .select(
            "is_piece",
            "id",
            "size",
            "sequence_id",
            (capacity - F.col("room") + used_tokens.over(window) - F.col("size")).alias(
                "offset"
            ),
            (F.col("room") - used_tokens.over(full_window)).alias("room"),
        )
        .filter("is_piece OR room > 0")
    )
