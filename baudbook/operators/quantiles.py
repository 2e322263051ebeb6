"""Exact quantiles from histograms of low-cardinality values, and approximate range boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts that `percentile` needs.

    `histogram` has one `count` per key and value.
    """
    w = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "_up_to": F.sum("count").over(w.orderBy(value_col)),
            "_all": F.sum("count").over(w),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative count is at least `percent` of the total."""
    return F.min(
        F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value_col))
    )


def split_into_quantile_ranges(
    df: DataFrame, position: Column, num_ranges: int
) -> list[Column]:
    """Return predicates that split `df` into up to `num_ranges` contiguous ranges of similar size.

    `position` must be a non-null integer. Every row matches exactly one predicate.
    """
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = df.agg(F.percentile_approx(position, probabilities)).first()[0] or []
    boundaries = sorted(set(quantiles[:-1]))
    lower_predicates = [F.lit(True), *(position > boundary for boundary in boundaries)]
    upper_predicates = [*(position <= boundary for boundary in boundaries), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_predicates, upper_predicates)]
