"""Many-to-one lookup join, used by all jobs where the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.operators.skew import (
    SALT_COLUMN,
    count_salts,
    replicate_per_salt,
    with_salt,
)
from baudbook.session import BROADCAST_BYTES, get_size_limit

# Hash table overhead per value, on top of the size of the value itself.
_VALUE_OVERHEAD_BYTES = 16
# The size that the optimizer reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key; `how` is inner, left, semi or anti.

    The lookup's size is checked first, so materialize it if it is expensive to compute. A small
    lookup is broadcast. A large one uses a shuffle join in which the hot keys of `df` are salted.
    Join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    num_salts = None if df.isStreaming else count_salts(df, keys)
    if num_salts is None:
        return df.join(lookup, list(keys), how)
    joined = with_salt(df, num_salts).join(
        replicate_per_salt(lookup, num_salts), [*keys, SALT_COLUMN], how
    )
    return joined.drop(SALT_COLUMN)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast size limit.

    Tables whose estimated size is already too large are rejected without a scan. All others are
    measured, because their files may be compressed.
    """
    max_bytes = get_size_limit(df.sparkSession, BROADCAST_BYTES)
    return (
        _estimate_size_bytes(df) <= max_bytes and _measure_size_bytes(df) <= max_bytes
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the smaller of the total known source size and the optimizer's estimate."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    nodes = [plan, *map(leaves.apply, range(leaves.size()))]
    plan_size, *leaf_sizes = (int(str(node.stats().sizeInBytes())) for node in nodes)
    return min(plan_size, sum(size for size in leaf_sizes if size < _UNKNOWN_BYTES))


def _measure_size_bytes(df: DataFrame) -> int:
    value_sizes = [
        F.coalesce(F.octet_length(df[column].cast("string")), F.lit(0))
        + _VALUE_OVERHEAD_BYTES
        for column in df.columns
    ]
    return df.agg(F.sum(sum(value_sizes))).collect()[0][0] or 0
