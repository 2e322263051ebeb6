"""Detect and mitigate data skew caused by hot groups, which are too large for a single task.

Detection only affects how work is partitioned. Results are the same whether or not a group is
classified as hot, so neither sampling error nor hash collisions can change them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.session import HOT_GROUP_ROWS, TASK_ROWS, get_size_limit

SALT_COLUMN = "_salt"

# Hot groups are identified by hash bucket, which bounds the predicate size however many there are.
_NUM_BUCKETS = 1 << 16
# Group sizes are estimated from a sample in which a group at the size limit has this many rows.
_SAMPLED_AT_LIMIT = 1_000
# Maximum number of salts for a group at the size limit.
_SALTS_AT_LIMIT = 8


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches all hot groups, or None if there are none."""
    hot_buckets = _find_hot_buckets(df, keys)
    return _is_in_buckets(hot_buckets, keys) if hot_buckets else None


def count_salts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per group, or None if no group is hot.

    Hot groups share the shuffle partitions in proportion to their sizes.
    """
    hot_buckets = _find_hot_buckets(df, keys)
    num_partitions = get_shuffle_partitions(df)
    total_size = sum(hot_buckets.values())
    buckets_by_num_salts = defaultdict(list)
    for bucket, size in hot_buckets.items():
        target = int(min(size * _SALTS_AT_LIMIT, num_partitions * size / total_size))
        buckets_by_num_salts[
            max(2, min(num_partitions, 1 << target.bit_length()))
        ].append(bucket)
    cases = [
        F.when(_is_in_buckets(ids, keys), n) for n, ids in buckets_by_num_salts.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def with_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    """Add `SALT_COLUMN`, computed as each row's partition ID modulo `num_salts`.

    Using the partition ID also spreads exact duplicates and is deterministic across task retries.
    """
    return df.withColumn(SALT_COLUMN, F.spark_partition_id() % num_salts)


def replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once per `SALT_COLUMN` value, to join with the output of `with_salt`."""
    return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def should_pre_aggregate(
    df: DataFrame, keys: Sequence[str], partial_size_ratio: float
) -> Column:
    """Return a predicate on `keys` that is true where map-side aggregation reduces shuffle size.

    Each task then emits one partial aggregate per group, `partial_size_ratio` times the size of a
    row. One pass over the keys estimates the savings per shuffle partition. Partitions that would
    save more rows than the hot group limit are always pre-aggregated; the rest share one decision.
    """
    limit = get_size_limit(df.sparkSession, HOT_GROUP_ROWS)
    partition = F.pmod(F.hash(*keys), F.lit(get_shuffle_partitions(df)))
    num_partials = F.approx_count_distinct(F.xxhash64("_task", *keys))
    savings = (
        df.select(*keys, F.spark_partition_id().alias("_task"))
        .groupBy(partition)
        .agg(F.count("*") - num_partials * partial_size_ratio)
        .collect()
    )
    if sum(rows_saved for _, rows_saved in savings if rows_saved <= limit) >= 0:
        return F.lit(True)
    hot_partitions = [
        partition_id for partition_id, rows_saved in savings if rows_saved > limit
    ]
    return partition.isin(hot_partitions) if hot_partitions else F.lit(False)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has at most half as many splits as there are cores.

    Use before expensive per-row work: text compresses so well that one split can take minutes to
    process. Larger scans are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def repartition_by_row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into enough partitions to keep each near `TASK_ROWS` rows.

    Spark sizes a shuffle by compressed bytes and never exceeds the session's partition count,
    regardless of downstream memory needs. `df` is counted first and should be cheap to read.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        df.count() / (num_cores * get_size_limit(df.sparkSession, TASK_ROWS))
    )
    return df.repartition(num_cores * max(1, num_waves), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions, which caps how many tasks can share a hot group."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each bucket with a hot group to its largest group's size, as a multiple of the limit."""
    limit = get_size_limit(df.sparkSession, HOT_GROUP_ROWS)
    fraction = min(1.0, _SAMPLED_AT_LIMIT / limit)
    max_size_ratios = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.expr(_group_hash(keys)).alias("group"))
        .count()
        .filter(F.col("count") > limit * fraction)
        .groupBy(F.pmod("group", F.lit(_NUM_BUCKETS)))
        .agg(F.max("count") / (limit * fraction))
    )
    return dict(max_size_ratios.collect())


def _is_in_buckets(buckets: Iterable[int], keys: Sequence[str]) -> Column:
    return F.expr(
        f"pmod({_group_hash(keys)}, {_NUM_BUCKETS}) IN ({', '.join(map(str, buckets))})"
    )


def _group_hash(keys: Sequence[str]) -> str:
    columns = "".join(f", `{key}`" for key in keys)
    return f"xxhash64(0{columns})"
