"""Match spellings at edit distance 1 without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.operators.skew import find_hot_groups, repartition_by_row_count

# Longer keys are hashed, so that key size does not grow with the length of the text.
_MAX_UNHASHED_KEY_LENGTH = 64


def find_preferred_spellings(
    spellings: DataFrame, scope: Sequence[str], swaps: bool = False
) -> DataFrame:
    """Return each distinct `spelling` that has a higher-ranked neighbour, with its best neighbour.

    Neighbours share a scope and differ by inserting, deleting or substituting one code point or,
    with `swaps`, by transposing two adjacent ones. They are ranked by `weight` descending, then by
    spelling ascending. The top neighbour is returned in `best_spelling` and `best_weight`.

    Each spelling is indexed by itself and by all its single-code-point deletions (symmetric
    delete). Neighbours always share such a deletion bucket, which holds at most one spelling per
    position and code point. One edit leaves either the first or the second half intact, so the
    halves serve as blocking keys for the shuffle and the buckets are built within each partition.
    Only the buckets of hot blocks need their own shuffle.
    `spellings` is scanned several times and should be cheap to read.
    """
    blocks = _build_blocking_keys(spellings, scope)
    is_hot = find_hot_groups(blocks, ["half"])
    shared_blocks = (
        repartition_by_row_count(
            blocks if is_hot is None else blocks.filter(~is_hot), ["half"]
        )
        .withColumn("sharers", F.count("*").over(Window.partitionBy("half")))
        .filter(F.col("sharers") > 1)
    )
    matches = _find_preferred_in_blocks(shared_blocks, scope, swaps)
    if is_hot is not None:
        hot_blocks = repartition_by_row_count(blocks.filter(is_hot), ["spelling"])
        matches = matches.union(_find_preferred_in_blocks(hot_blocks, scope, swaps))
    return (
        matches.groupBy(*scope, "spelling", "weight")
        .agg(F.min("best").alias("best"))
        .select(
            *scope,
            "spelling",
            "weight",
            F.col("best.spelling").alias("best_spelling"),
            (-F.col("best.lightness")).alias("best_weight"),
        )
    )


def _build_blocking_keys(spellings: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Emit each spelling's blocking keys (`half`), with the deletion positions that preserve each.

    Deleting the middle code point preserves both halves, so the two deletions that match a
    transposition always share a blocking key.
    """
    length = F.length("spelling")

    def make_block(
        side: int, variant_len: Column, first_pos: Column, last_pos: Column
    ) -> Column:
        split = F.shiftright(variant_len, 1)
        text = (
            F.right("spelling", variant_len - split)
            if side
            else F.left("spelling", split)
        )
        key = F.xxhash64(*scope, variant_len, F.lit(side), text)
        return F.struct(
            key.alias("half"), first_pos.alias("first_cut"), last_pos.alias("last_cut")
        )

    mid = F.shiftright(length - 1, 1)
    originals = [make_block(side, length, length, length) for side in (0, 1)]
    deletes = [
        make_block(0, length - 1, mid, length - 1),
        make_block(1, length - 1, F.lit(0), mid),
    ]
    blocks = spellings.select(
        *scope, "spelling", "weight", F.inline(F.array(*originals, *deletes))
    )
    return blocks.filter(F.col("last_cut") >= 0)


def _find_preferred_in_blocks(
    blocks: DataFrame, scope: Sequence[str], swaps: bool
) -> DataFrame:
    """Return each spelling's `best` neighbour per deletion bucket, where it ranks higher."""
    bucket_keys = ["half", "remainder", *scope]
    bucket_window = Window.partitionBy(*bucket_keys)
    variants = (
        blocks.withColumn("cut", F.explode(F.sequence("first_cut", "last_cut")))
        .select(
            *scope,
            "half",
            "spelling",
            "weight",
            "cut",
            _deletion_key().alias("remainder"),
        )
        .withColumn("file_size", F.count("*").over(bucket_window))
        .filter(F.col("file_size") > 1)
        .withColumn("removed", F.substring("spelling", F.col("cut") + 1, 1))
        .withColumn(
            "candidate", F.struct((-F.col("weight")).alias("lightness"), "spelling")
        )
    )
    is_original = F.col("cut") == F.length("spelling")
    insertion = F.when(is_original, F.min("candidate").over(bucket_window))
    deletion = F.min(F.when(is_original, F.col("candidate"))).over(bucket_window)
    substitution = F.min("candidate").over(Window.partitionBy(*bucket_keys, "cut"))
    adjacent_window = (
        Window.partitionBy(*bucket_keys, "removed").orderBy("cut").rangeBetween(-1, 1)
    )
    transposition = F.min("candidate").over(adjacent_window) if swaps else F.lit(None)
    return (
        variants.withColumn(
            "best", F.least(insertion, deletion, substitution, transposition)
        )
        .filter(F.col("best.spelling") != F.col("spelling"))
        .select(*scope, "spelling", "weight", "best")
    )


def _deletion_key() -> Column:
    spelling = F.col("spelling")
    position = F.col("cut")
    variant = F.concat(F.left(spelling, position), F.substr(spelling, position + 2))
    is_long = F.greatest(F.length(spelling) - 1, position) > _MAX_UNHASHED_KEY_LENGTH
    return F.when(is_long, F.concat(F.lit("#"), F.sha2(variant, 256))).otherwise(
        variant
    )
