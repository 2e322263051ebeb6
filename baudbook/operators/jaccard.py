"""Trigram similarity join: generate candidates with MinHash LSH, then verify with exact Jaccard."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.functions.logic import evaluate_once
from baudbook.functions.text import trigrams
from baudbook.operators.joins import join_lookup
from baudbook.operators.skew import find_hot_groups
from baudbook.storage.scratch import materialize, materialize_and_check_any

_HASHES_PER_BAND = 7
# Probability that a pair exactly at the threshold shares no bucket; lower for more similar pairs.
_MISS_CHANCE = 0.003
_SEED = 1

# Texts with more trigrams than this are not indexed by trigram pairs.
_LONG_TEXT = 100
_TILE_ROWS = 256
# A 256-bit signature stored in four columns. Each trigram of a text sets one bit.
_SIGNATURE = [f"bits_{word}" for word in range(4)]

_CODE_POINT_BITS = 21
# The shifts and multipliers of the SplitMix64 bit mixer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def similar_pairs(
    texts: DataFrame, scope: Sequence[str], threshold: float, max_bucket_size: int = 64
) -> DataFrame:
    """Pair rows (`id`, `text`) in a scope whose trigram Jaccard `similarity` meets `threshold`.

    Each text must have at least three code points. `left_id` is less than `right_id`.
    """
    texts = materialize(texts)
    candidates = materialize(candidate_pairs(texts, scope, threshold, max_bucket_size))
    return _measure(candidates, texts, scope).filter(F.col("similarity") >= threshold)


def candidate_pairs(
    texts: DataFrame, scope: Sequence[str], threshold: float, max_bucket_size: int = 64
) -> DataFrame:
    """Return the candidate id pairs for `similar_pairs` to verify.

    Candidates share an LSH bucket of at most `max_bucket_size` rows. Larger buckets come from
    templated texts, so their rows are paired by prefix filtering on rare trigrams instead.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError(
            f"the threshold must be at least 0.5 and below 1, not {threshold}"
        )
    num_bands = math.ceil(
        math.log(_MISS_CHANCE) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    texts = texts.select("id", "text", F.xxhash64(F.lit(0), *scope).alias("scope"))
    bands = materialize(
        texts.select("id", "scope", _band_hashes("text", num_bands).alias("bands"))
    )
    bucketed = bands.withColumn("band", F.explode("bands")).select(
        F.xxhash64("band", "scope").alias("bucket"), "id"
    )
    members, any_oversized = materialize_and_check_any(
        _in_company(bucketed, max_bucket_size), F.col("crowded")
    )
    if not any_oversized:
        return _bucket_mates(members, members).distinct()
    overflow = materialize(texts.join(members.filter("crowded"), "id", "left_semi"))
    prefix_pairs = _pairs_in_tiles(
        _file_by_rare_trigrams(overflow, threshold), threshold
    )
    lsh_pairs = _bucket_mates(
        members.join(overflow, "id", "left_anti"), members.filter("NOT crowded")
    )
    return lsh_pairs.union(prefix_pairs).distinct()


def _bucket_mates(probes: DataFrame, members: DataFrame) -> DataFrame:
    pairs = probes.select("bucket", "id").join(
        members.selectExpr("bucket", "id AS mate"), "bucket"
    )
    return pairs.filter("id != mate").selectExpr(
        "least(id, mate) AS left_id", "greatest(id, mate) AS right_id"
    )


def _band_hashes(text_col: str, num_bands: int) -> Column:
    """Return one hash per LSH band, using NumPy as it is far faster than Spark array functions."""
    rng = np.random.default_rng(_SEED)
    multipliers = (
        rng.integers(2**64, size=(num_bands, _HASHES_PER_BAND), dtype=np.uint64) | 1
    )

    @F.arrow_udf("array<bigint>")
    def band_hashes(texts: pa.Array) -> pa.Array:
        trigram_hashes, starts = _trigram_hashes(texts.to_pylist())
        hashes = np.zeros((num_bands, len(starts)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            hashes[band] += np.minimum.reduceat(trigram_hashes * multiplier, starts)
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, hashes.T.ravel().view(np.int64))

    return band_hashes(text_col)


def _trigram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the trigram hashes of all texts, and each text's start offset."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    packed = (
        chars[:-2] << 2 * _CODE_POINT_BITS | chars[1:-1] << _CODE_POINT_BITS | chars[2:]
    )
    ends = np.cumsum([len(text) for text in texts])[:-1]
    hashes = np.delete(packed, np.concatenate([ends - 2, ends - 1]))
    for shift, multiplier in _MIX_STEPS:
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes, np.concatenate([[0], ends]) - 2 * np.arange(len(texts))


def _in_company(bucketed: DataFrame, max_bucket_size: int) -> DataFrame:
    """Drop single-row buckets and flag the rows of oversized buckets as `crowded`.

    Hot buckets are known to be oversized, so they bypass the window that counts the others.
    """
    is_hot = find_hot_groups(bucketed, ["bucket"])
    non_hot_df = bucketed if is_hot is None else bucketed.filter(~is_hot)
    flagged = (
        non_hot_df.withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
        .filter(F.col("size") > 1)
        .select("bucket", "id", (F.col("size") > max_bucket_size).alias("crowded"))
    )
    if is_hot is None:
        return flagged
    return flagged.unionByName(
        bucketed.filter(is_hot).withColumn("crowded", F.lit(True))
    )


def _file_by_rare_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix index in which any two similar texts share at least one `bucket`.

    Similar texts share one of their rarest trigrams, and two if each prefix is extended by one
    (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Trigram pairs give much smaller
    buckets, but long texts have too many pairs, so they and their potential matches are indexed by
    single trigrams. `most_shared` is an upper bound on the trigram overlap of two texts for which
    this is the first common bucket.
    """
    grams = materialize(
        texts.select("scope", "id", F.explode(_hashed_trigrams()).alias("gram"))
    )
    gram_counts = materialize(grams.groupBy("scope", "gram").count())
    signature = [
        F.expr(
            f"bit_or(if(gram >> 6 & 3 = {word}, shiftleft(1L, int(gram & 63)), 0L)) AS {name}"
        )
        for word, name in enumerate(_SIGNATURE)
    ]
    grams_by_frequency = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    size = F.col("size")
    prefix_len = (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")

    def make_entry(key: Column, max_overlap: Column) -> Column:
        return F.struct(key.alias("key"), max_overlap.alias("most_shared"))

    def make_pair_entries(gram: Column, i: Column) -> Column:
        rarer = F.slice("rare", 1, i)
        return F.transform(
            rarer, lambda other: make_entry(F.xxhash64(gram, other), size - i + 1)
        )

    pair_entries = F.when(
        size <= _LONG_TEXT, F.flatten(F.transform("rare", make_pair_entries))
    )
    single_entries = F.when(
        (size == 1) | (size > _LONG_TEXT * threshold),
        F.transform(
            F.slice("rare", 1, prefix_len), lambda gram, i: make_entry(gram, size - i)
        ),
    )
    return materialize(
        join_lookup(grams, gram_counts, ["scope", "gram"])
        .groupBy("scope", "id")
        .agg(grams_by_frequency.alias("grams"), F.count("*").alias("size"), *signature)
        .withColumn("rare", F.slice("grams", 1, prefix_len + 1))
        .select(
            "*",
            F.inline(F.flatten(F.array_compact(F.array(pair_entries, single_entries)))),
        )
        .selectExpr(
            "xxhash64(scope, key) AS bucket", "id", "size", "most_shared", *_SIGNATURE
        )
    )


def _pairs_in_tiles(index: DataFrame, threshold: float) -> DataFrame:
    """Pair texts within each bucket, pruning by overlap bounds and bitmap signatures.

    Large buckets are split into tiles, and each pair of tiles gets its own join key. Every bit
    that differs between two signatures implies a trigram that occurs in only one of the texts.
    """
    tiles = index.groupBy("bucket").count().filter("count > 1")
    tiles = materialize(
        tiles.select("bucket", F.ceil(F.col("count") / _TILE_ROWS).alias("tiles"))
    )
    tiled = join_lookup(index, tiles, ["bucket"]).withColumn(
        "tile", F.pmod(F.hash("id"), "tiles")
    )
    a = tiled.selectExpr(
        "*", "tile AS low", "explode(sequence(tile, tiles - 1)) AS high"
    )
    b = tiled.selectExpr("*", "explode(sequence(0, tile)) AS low", "tile AS high")
    hamming_sql = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _SIGNATURE)
    total_size = F.col("a.size") + F.col("b.size")
    max_overlap = F.least(
        "a.most_shared", "b.most_shared", (total_size - F.expr(hamming_sql)) / 2
    )
    return (
        a.alias("a")
        .join(b.alias("b"), ["bucket", "low", "high"])
        .filter("low < high OR a.id < b.id")
        .filter(max_overlap >= total_size * (threshold / (1 + threshold)) - 1e-9)
        .select(F.least("a.id", "b.id"), F.greatest("a.id", "b.id"))
    )


def _hashed_trigrams() -> Column:
    return F.transform(trigrams("text"), lambda gram: F.xxhash64(gram))


def _measure(
    candidates: DataFrame, texts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    ids = candidates.select(
        F.explode(F.array("left_id", "right_id")).alias("id")
    ).distinct()
    gram_sets = texts.join(ids, "id").select(
        *scope, "id", _hashed_trigrams().alias("grams")
    )
    gram_sets = materialize(gram_sets)

    def rename_for_side(side: str) -> DataFrame:
        return gram_sets.withColumnsRenamed({"id": f"{side}_id", "grams": side})

    similarity = F.col("shared") / (F.size("left") + F.size("right") - F.col("shared"))
    return (
        candidates.join(rename_for_side("left"), "left_id")
        .join(rename_for_side("right"), ["right_id", *scope])
        .withColumn("shared", evaluate_once(F.size(F.array_intersect("left", "right"))))
        .select("left_id", "right_id", *scope, similarity.alias("similarity"))
    )
