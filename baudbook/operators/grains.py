"""Compute subtotals at named grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_grains(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at each grain. `grain` holds the grain's name, and rolled-up columns are null."""
    grouping_cols = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    grouping_flags = F.array(*[F.grouping(column) == 1 for column in grouping_cols])
    grain_labels = [
        F.when(
            grouping_flags == F.lit([column not in grain for column in grouping_cols]),
            name,
        )
        for name, grain in grains.items()
    ]
    totals = rows.groupingSets(
        [list(grain) for grain in grains.values()], *grouping_cols
    ).agg(*aggregates, F.coalesce(*grain_labels).alias("grain"))
    return totals.select("grain", *totals.columns[:-1])
