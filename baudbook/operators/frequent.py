"""Find frequent values (heavy hitters) in high-cardinality columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this many buckets per frequent value, at most one rare value in 64 reaches the shuffle.
_BUCKETS_PER_RESULT = 64


def find_frequent_values(rows: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values that occur in at least 1 / `one_in` of the rows, each with its `count`.

    The first pass counts rows in a fixed number of hash buckets. A value can only be frequent if
    its bucket is, so the second pass counts only the values in frequent buckets. See Fang et al.,
    "Computing Iceberg Queries Efficiently", VLDB 1998.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(one_in * _BUCKETS_PER_RESULT))
    # Collect the grand total and every bucket that could meet the frequency threshold.
    top_buckets = (
        rows.groupBy(bucket.alias("bucket"))
        .count()
        .rollup("bucket")
        .agg(F.sum("count").alias("size"))
        .orderBy(F.desc("size"))
        .take(one_in + 1)
    )
    total_rows = max((row.size for row in top_buckets), default=0)
    frequent_buckets = [
        row.bucket for row in top_buckets if row.size * one_in >= total_rows
    ]
    counts = rows.filter(bucket.isin(frequent_buckets)).groupBy(column).count()
    return counts.filter(F.col("count") * one_in >= total_rows)
