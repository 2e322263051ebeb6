"""Select the top rows per group, reducing before the shuffle so that group size does not matter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row according to `order_by`."""
    value_cols = [column for column in df.columns if column not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, numbered from 1 in `rank_no`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark limits each group
    to `n` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= n)


def get_mode_per_key(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent value per key, breaking ties by the smallest value.

    `counts` has one `count` per key and value. In the result, `votes` is the count of the mode and
    `all_votes` is the total count for the key.
    """
    return counts.groupBy(*keys).agg(
        F.min_by(value_col, F.struct(-F.col("count"), value_col)).alias(value_col),
        F.max("count").alias("votes"),
        F.sum("count").alias("all_votes"),
    )
