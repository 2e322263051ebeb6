"""Detect benchmark contamination in documents using only built-in Spark functions.

A SimHash fingerprint is computed for every sliding window of a document with the same shingle
count as a benchmark item. A multi-index over blocks of the item fingerprints (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012) returns all items within a
Hamming radius. These candidates are verified by the exact weighted Jaccard similarity of their
shingles.

Nearly all windows in a corpus share too few shingles with the benchmark to pass verification for
any item. They are pruned before fingerprinting, which does not affect the results.
"""

import itertools
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.llm import bloom
from baudbook.llm.documents import DOC_KEY_COLUMNS, document_key, join_document_results
from baudbook.operators.joins import fits_broadcast, join_lookup
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.scratch import materialize

# Weight of a shingle that occurs in at most one item. Weights are integers to keep sums exact.
FULL_WEIGHT = 16


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Words are lowercased runs of letters and digits. At the default similarity, two fingerprints
    differ in 10 bits on average, and in more than 17 for under 1% of such pairs. An item longer
    than `passage_shingles` is split into passages of that size, and matches if any passage does.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 17
    blocks: int = 6
    passage_shingles: int = 128

    @property
    def block_bits(self) -> list[range]:
        """The range of fingerprint bits covered by each block."""
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        return list(itertools.starmap(range, itertools.pairwise(boundaries)))

    @property
    def block_distance(self) -> int:
        """Per-block Hamming radius, met by at least one block of any pair within `max_distance`."""
        return self.max_distance // self.blocks


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and item (`item_id`, `text`) it contains.

    Each row has both ids and the best window's `similarity`, `first_word` (zero-based), `n_words`
    and Hamming `distance`; ties go to the first window. On either side, empty tables and texts that
    are null or shorter than a shingle produce no matches. Duplicate rows count once, null ids are
    preserved, and extra columns are ignored.
    """
    return _find_matches(docs, benchmark, config).drop(*DOC_KEY_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the other rows unchanged."""
    contaminated = materialize(
        _find_matches(docs, benchmark, config).select(*DOC_KEY_COLUMNS).distinct()
    )
    return join_document_results(docs, contaminated, "anti").select("doc.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_passages = materialize(_split_into_passages(benchmark, config))
    distinct_passages = item_passages.drop("item_id").dropDuplicates(["passage"])
    weights = materialize(_weight_common_shingles(distinct_passages))
    passages = materialize(_compute_fingerprints(distinct_passages, weights))
    windows = _build_windows(docs.select("doc_id", "text"), passages, config)
    candidates = _join_within_hamming_radius(
        materialize(_compute_fingerprints(windows, weights)), passages, config
    )

    verified = (
        join_lookup(
            candidates,
            passages.selectExpr(
                "passage", "terms AS item_terms", "weight AS item_weight"
            ),
            ["passage"],
        )
        .withColumn(
            "similarity",
            F.explode(F.transform(F.array(_intersection_weight()), _jaccard)),
        )
        .filter(F.col("similarity") >= config.min_similarity)
    )
    n_words = F.size("terms") + config.shingle_words - 1
    sort_key = F.struct(
        (-F.col("similarity")).alias("rank"), "start", n_words.alias("n"), "distance"
    )
    best_matches = verified.groupBy(*DOC_KEY_COLUMNS, "doc_id", "passage").agg(
        F.min(sort_key).alias("best")
    )
    return (
        join_lookup(
            best_matches, item_passages.select("passage", "item_id"), ["passage"]
        )
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", "item_id")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "item_id",
            "-best.rank AS similarity",
            "best.start AS first_word",
            "best.n AS n_words",
            "best.distance",
        )
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")


def _shingle_positions(config: MatchConfig) -> Column:
    last_start = F.size("words") - config.shingle_words
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _shingle_at(position: Column, config: MatchConfig) -> Column:
    return F.xxhash64(
        *(F.get("words", position + k) for k in range(config.shingle_words))
    )


def _shingles(config: MatchConfig) -> Column:
    return F.transform(
        _shingle_positions(config), lambda position: _shingle_at(position, config)
    )


def _split_into_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Split each item into passages of equal `size`; the last may overlap the previous one."""
    n_shingles = F.size("shingles")
    step = F.lit(config.passage_shingles)
    start = F.least("start", n_shingles - F.col("size"))
    return (
        benchmark.select("item_id", _extract_words("text"))
        .filter(F.size("words") >= config.shingle_words)
        .select("item_id", _shingles(config).alias("shingles"))
        .withColumn("size", F.least(n_shingles, step))
        .withColumn("start", F.explode(F.sequence(F.lit(0), n_shingles - 1, step)))
        .select(
            "item_id", "size", F.slice("shingles", start + 1, "size").alias("shingles")
        )
        .withColumn("passage", F.xxhash64("shingles"))
        .distinct()
    )


def _weight_common_shingles(passages: DataFrame) -> DataFrame:
    """Down-weight shingles that occur in multiple passages, such as those of a shared instruction.

    The weight decreases with the log of the passage count, like inverse document frequency.
    """
    weight = F.ceil(FULL_WEIGHT / F.log2(F.col("count") + 1)).cast("int")
    return (
        passages.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", weight.alias("weight"))
    )


def _compute_fingerprints(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace `shingles` with weighted `terms`, their total `weight` and a SimHash `fingerprint`.

    Input rows must be distinct.
    """
    group_keys = [column for column in df.columns if column != "shingles"]
    terms = join_lookup(
        df.select(*group_keys, F.explode("shingles").alias("shingle")),
        weights,
        ["shingle"],
        "left",
    ).fillna({"weight": FULL_WEIGHT})
    bit_exprs = [
        f"if(2 * sum(bit_get(shingle, {bit}) * weight) > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    ]
    byte_exprs = [
        f"({' | '.join(bit_exprs[offset : offset + 8])})" for offset in range(0, 64, 8)
    ]
    return terms.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("terms"),
        F.sum("weight").alias("weight"),
        F.expr(" | ".join(byte_exprs)).alias("fingerprint"),
    )


def _build_windows(
    docs: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the `shingles` of each candidate window (`size`, `start`).

    A document with fewer shingles than a passage is treated as a single window.
    """
    candidates = materialize(_find_candidate_windows(docs, passages, config))
    return (
        join_document_results(docs, candidates, "inner")
        .select(*DOC_KEY_COLUMNS, "doc.*", "windows")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .withColumn("words", _extract_words("text"))
        .select(
            *DOC_KEY_COLUMNS, "doc_id", "windows", _shingles(config).alias("shingles")
        )
        .select(*DOC_KEY_COLUMNS, "doc_id", "shingles", F.inline("windows"))
        .filter(
            F.col("start") <= F.greatest(F.size("shingles") - F.col("size"), F.lit(0))
        )
        .withColumn("shingles", F.slice("shingles", F.col("start") + 1, "size"))
    )


def _find_candidate_windows(
    docs: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document's `windows` that share enough shingles with passages of the same size.

    A matching window shares at least `min_similarity` of a passage's weight, and no shingle weighs
    more than `FULL_WEIGHT`. This gives `needed`, a lower bound on the number of shared shingles.
    """
    min_shared = F.floor(F.min("weight") * config.min_similarity / FULL_WEIGHT).cast(
        "int"
    )
    # Safe to broadcast: one row per size, so at most `passage_shingles` rows.
    thresholds = passages.groupBy("size").agg(
        F.greatest(min_shared, F.lit(1)).alias("needed")
    )

    def enumerate_windows(position: Column, index: Column) -> Column:
        """Return the candidate windows whose first matching shingle is at `position`."""
        last_required = F.get("known", index + F.col("needed") - 1)
        after_previous = F.get("known", index - 1) + 1
        min_start = F.greatest(
            last_required - F.col("size") + 1, after_previous, F.lit(0)
        )
        starts = F.sequence(min_start, position)
        windows = F.transform(
            starts, lambda start: F.struct("size", start.alias("start"))
        )
        return F.when(last_required.isNotNull() & (min_start <= position), windows)

    return (
        _find_matching_shingles(docs, passages, config)
        .groupBy(*DOC_KEY_COLUMNS, "size")
        .agg(F.sort_array(F.collect_set("position")).alias("known"))
        .join(F.broadcast(thresholds), "size")
        .select(
            *DOC_KEY_COLUMNS,
            F.explode(F.transform("known", enumerate_windows)).alias("windows"),
        )
        .filter(F.col("windows").isNotNull())
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.flatten(F.collect_list("windows")).alias("windows"))
    )


def _find_matching_shingles(
    docs: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the `position` of each document shingle found in a passage, per passage `size`."""
    passage_shingles = materialize(
        passages.select("size", F.explode("terms.shingle").alias("shingle")).distinct()
    )
    doc_shingles = (
        ensure_min_parallelism(docs)
        .select(*document_key(), _extract_words("text"))
        .withColumn("position", F.explode(_shingle_positions(config)))
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            _shingle_at(F.col("position"), config).alias("shingle"),
        )
    )
    if fits_broadcast(passage_shingles):
        return doc_shingles.join(F.broadcast(passage_shingles), "shingle")
    candidates, _ = bloom.screen(doc_shingles, passage_shingles, ["shingle"])
    return join_lookup(materialize(candidates), passage_shingles, ["shingle"])


def _join_within_hamming_radius(
    windows: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window exactly once to every `passage` of the same size within the Hamming radius.

    Each passage is indexed under every value within `block_distance` of one of its blocks, so a
    window needs only one lookup per block. Lookups use deduplicated fingerprints without shingles.
    """
    flip_masks = [
        [
            _bitmask(flipped_bits)
            for count in range(config.block_distance + 1)
            for flipped_bits in itertools.combinations(bits, count)
        ]
        for bits in config.block_bits
    ]
    block_flip_masks = F.from_json(
        F.lit(json.dumps(flip_masks)), "array<array<bigint>>"
    )[F.col("block")]
    masks = [F.lit(_bitmask(bits)).cast("bigint") for bits in config.block_bits]
    blocks = F.posexplode(
        F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    )
    index = (
        passages.select(
            "size", "passage", "fingerprint", blocks.alias("block", "value")
        )
        .withColumn("flip", F.explode(block_flip_masks))
        .selectExpr(
            "size", "block", "value ^ flip AS value", "passage", "fingerprint AS other"
        )
    )
    join_keys = ["size", "fingerprint"]
    probes = (
        windows.select(*join_keys)
        .distinct()
        .select("*", blocks.alias("block", "value"))
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    block_matches = [
        F.bit_count(diff_bits.bitwiseAND(mask)) <= config.block_distance
        for mask in masks
    ]
    neighbours = (
        join_lookup(probes, materialize(index), ["size", "block", "value"])
        .filter(F.col("block") == F.array_position(F.array(*block_matches), True) - 1)
        .select(*join_keys, "passage", F.bit_count(diff_bits).alias("distance"))
        .filter(F.col("distance") <= config.max_distance)
    )
    return join_lookup(windows, materialize(neighbours), join_keys)


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    unsigned = sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> 63 << 64)


def _intersection_weight() -> Column:
    """Return the total weight of the multiset intersection of the window's and item's terms."""

    def get_matched_weight(term: Column, index: Column) -> Column:
        def find_position(terms_col: str) -> Column:
            return F.array_position(f"{terms_col}.shingle", term["shingle"]).cast("int")

        item_term = F.get(
            "item_terms", find_position("item_terms") + index - find_position("terms")
        )
        return F.when(
            item_term["shingle"] == term["shingle"], term["weight"]
        ).otherwise(0)

    return F.aggregate(
        F.transform("terms", get_matched_weight), F.lit(0), lambda acc, x: acc + x
    )


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("weight") + F.col("item_weight") - shared)
