"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the bit counts of its 32 two-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

Points within distance r differ in at most r coordinates. The coordinates are split into groups,
with one grid ignoring each combination of r groups, so such points share a cell in at least one
grid. Candidate pairs in a cell are filtered by Manhattan distance, then by Hamming distance.
Oversized cells are subdivided in the same way, using the individual bits that vary within them.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    join_document_results,
    map_text_batches,
)
from baudbook.operators.components import connected_components, merge_trees
from baudbook.operators.joins import join_lookup
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.scratch import materialize, materialize_and_check_any

_SEED = 42
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# Probability that two random segments have the same bit count.
_SAME_COUNT = 3 / 8
# Number of a text's shingles to process per batch.
_SHINGLE_BATCH_SIZE = 1 << 15


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` in hex, and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. The
    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    See `fingerprint` for text handling. Null text is treated as empty, and all texts without words
    are linked. Returns one row per input row, even if its id is null or duplicated. Other columns
    are ignored.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily.
    """
    is_first = F.struct(*DOC_KEY_COLUMNS) == F.struct(
        *(f"first.{name}" for name in DOC_KEY_COLUMNS)
    )
    duplicate_keys, has_ties = materialize_and_check_any(
        _assign_clusters(docs, shingle_words, max_distance)
        .filter("members > 1")
        .groupBy(*DOC_KEY_COLUMNS, is_first.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count"),
        F.col("stays"),
    )
    unique_docs = join_document_results(docs, duplicate_keys, "anti").select("doc.*")
    if not has_ties:
        return unique_docs
    tied_docs = join_document_results(docs, duplicate_keys.filter("stays"), "semi")
    return unique_docs.union(tied_docs.dropDuplicates(DOC_KEY_COLUMNS).select("doc.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in over half its shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are hashed with
    XXH64. Every occurrence of a shingle counts. Text shorter than a shingle is treated as a single
    shingle, and text without words returns zero.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, k, None) for k in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_limit: int = 1024
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connectivity as all near-duplicate pairs.

    Each input `fingerprint` must be unique. Each cell emits a spanning forest instead of all pairs.
    Cells with more than `cell_limit` fingerprints are subdivided, which affects performance but
    not the connected components.
    """
    # In unary code (00, 01, 11), the Manhattan distance between points is their Hamming distance.
    low = f"(fingerprint & {_LOW_BITS})"
    high = f"(fingerprint >> 1 & {_LOW_BITS})"
    point = F.expr(f"({low} | {high}) | shiftleft({low} & {high}, 1)")
    points = fingerprints.select(
        "fingerprint", point.alias("point"), F.lit(0).alias("cell")
    )
    masks = np.array(
        _choose_grid_masks(fingerprints.count(), max_distance), np.uint64
    ).view(np.int64)
    grid_masks = F.lit(masks)
    entries = _assign_cells(points, "point", grid_masks)
    final_entries = []
    while True:
        oversized, has_oversized = materialize_and_check_any(
            _find_oversized_cells(entries, max_distance, cell_limit)
        )
        if not has_oversized:
            break
        final_entries.append(join_lookup(entries, oversized, ["cell"], "anti"))
        entries_to_split = materialize(join_lookup(entries, oversized, ["cell"]))
        entries = _assign_cells(entries_to_split, "fingerprint", F.col("grids"))
    return (
        reduce(DataFrame.unionByName, final_entries, entries)
        .groupBy("cell")
        .agg(F.collect_list(F.struct("fingerprint", "point")).alias("members"))
        .filter(F.size("members") > 1)
        .select(F.sort_array("members").alias("members"))
        .mapInArrow(
            partial(_link_cells, max_distance=max_distance), "source long, target long"
        )
        .distinct()
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each row with its component's representative (`first`) and size (`members`)."""

    def compute_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        unsigned = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        signed = pa.array(np.array(unsigned, np.uint64).view(np.int64))
        return batch.drop_columns("text").append_column("fingerprint", signed)

    texts = ensure_min_parallelism(docs.select("doc_id", "text")).select(
        *document_key(),
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, fingerprint bigint"
    doc_fingerprints = materialize(
        map_text_batches(texts, compute_fingerprints, schema)
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("members"),
        )
    )
    labels = connected_components(link_fingerprints(distinct, max_distance))
    labelled = join_lookup(
        distinct, labels.toDF("fingerprint", "label"), ["fingerprint"], "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    components = labelled.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("members").alias("members")
    )
    clusters = materialize(components.filter("members > 1"))
    clusters = join_lookup(
        labelled.select("fingerprint", "label"), clusters, ["label"]
    ).drop("label")
    return (
        join_lookup(doc_fingerprints, materialize(clusters), ["fingerprint"], "left")
        .withColumn("first", F.coalesce("first", F.struct(*DOC_KEY_COLUMNS, "doc_id")))
        .fillna({"members": 1})
    )


def _choose_grid_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the segments that define its cells.

    More groups produce more and finer grids. The group count minimises the estimated cost for
    random fingerprints, weighting each cell entry as 100 comparisons.
    """

    def estimate_cost(n_groups: int) -> float:
        cell_size = n_fingerprints * _SAME_COUNT ** (
            _SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (100 + cell_size)

    n_groups = min(range(max_distance + 1, _SEGMENTS + 1), key=estimate_cost)
    return [
        sum(
            3 << 2 * segment
            for segment in range(_SEGMENTS)
            if segment % n_groups not in ignored
        )
        for ignored in itertools.combinations(range(n_groups), max_distance)
    ]


def _assign_cells(
    points: DataFrame, coordinate_col: str, grid_masks: Column
) -> DataFrame:
    """Emit one row per point and grid, replacing `cell` with the point's subcell in that grid."""
    cell = F.expr(f"xxhash64(cell, grid, {coordinate_col} & grid)")
    entries = points.withColumn("grid", F.explode(grid_masks))
    return entries.select(cell.alias("cell"), "fingerprint", "point")


def _find_oversized_cells(
    entries: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return the cells to subdivide, with `grids` masks over the bits that vary within each."""
    n_groups = max_distance + 1
    diff_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    varying_bits = "filter(sequence(0, 63), bit -> bit_get(differing, bit) = 1)"
    group_bits = f"filter(varying, (bit, index) -> index % {n_groups} = g)"
    grid_mask = f"aggregate({group_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return (
        entries.groupBy("cell")
        .agg(F.count("*").alias("size"), diff_mask.alias("differing"))
        .filter(F.col("size") > cell_limit)
        .withColumn("varying", F.expr(varying_bits))
        .filter(F.size("varying") >= n_groups)
        .selectExpr(
            "cell", f"transform(sequence(0, {n_groups - 1}), g -> {grid_mask}) AS grids"
        )
    )


def _link_cells(
    cells: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each cell by increasing index offset and yield spanning forest edges."""
    for batch in cells:
        members = batch["members"].flatten()
        hashes = members.field("fingerprint").to_numpy().view(np.uint64)
        points = members.field("point").to_numpy().view(np.uint64)
        cell_idx = np.append(pc.list_parent_indices(batch["members"]).to_numpy(), -1)
        roots = np.arange(len(hashes))
        active = np.arange(len(hashes))
        for step in itertools.count(1):
            active = active[cell_idx[active + step] == cell_idx[active]]
            if not len(active):
                break
            hits = active[
                np.bitwise_count(points[active] ^ points[active + step]) <= max_distance
            ]
            hits = hits[
                np.bitwise_count(hashes[hits] ^ hashes[hits + step]) <= max_distance
            ]
            roots = merge_trees(roots, hits, hits + step)
        edges = np.array([hashes[roots], hashes])[:, hashes[roots] != hashes].view(
            np.int64
        )
        yield pa.record_batch({"source": edges[0], "target": edges[1]})
