"""Add group-level aggregates to every row of a group.

A groupBy followed by a join shuffles the rows once and the aggregates three times, which is
expensive when most groups have only one or two rows. A window shuffles the rows once, but sends an
entire group to one task. This module uses joins for hot groups and windows for all others.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.functions.logic import any_of
from baudbook.operators.joins import join_lookup
from baudbook.operators.skew import find_hot_groups, repartition_by_row_count
from baudbook.storage.scratch import materialize

Groupings = Mapping[tuple[str, ...], Mapping[str, Column]]


def with_group_aggregates(df: DataFrame, groupings: Groupings) -> DataFrame:
    """Add named per-group aggregate columns, which are null where any grouping key is null.

    `groupings` maps grouping keys to aggregates, which may reference those of earlier groupings.
    Every key tuple must be a prefix of the longest one, so that all can share one shuffle and one
    sort. `df` is scanned several times and should be cheap to read.
    """
    is_hot = find_hot_groups(df, min(groupings, key=len))
    if is_hot is None:
        return _through_windows(df, groupings)
    non_hot_df = _through_windows(df.filter(~is_hot), groupings)
    return non_hot_df.unionByName(_through_joins(df.filter(is_hot), groupings))


def _through_windows(df: DataFrame, groupings: Groupings) -> DataFrame:
    partition_keys = min(groupings, key=len)
    sort_keys = max(groupings, key=len)
    df = repartition_by_row_count(df, partition_keys).sortWithinPartitions(*sort_keys)
    for keys, aggregates in groupings.items():
        window, keys_not_null = Window.partitionBy(*keys), ~any_of(map(F.isnull, keys))
        df = df.withColumns(
            {
                name: F.when(keys_not_null, expr.over(window))
                for name, expr in aggregates.items()
            }
        )
    return df


def _through_joins(df: DataFrame, groupings: Groupings) -> DataFrame:
    for keys, aggregates in groupings.items():
        agg_df = df.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        df = join_lookup(df, materialize(agg_df), keys, "left")
    return df
