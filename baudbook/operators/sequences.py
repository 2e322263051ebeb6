"""Skew-tolerant previous value, next value and sequence numbering within ordered groups.

A window function sends an entire group to one task, so hot groups are split into contiguous
slices. The window runs within each slice, and one summary row per slice carries its state over to
the following slices. The result is identical to that of a plain window, which is used directly
when there are no hot groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.operators.skew import find_hot_groups, get_shuffle_partitions
from baudbook.storage.scratch import materialize

# A fine slice spans 2**14 positions, and a coarse slice spans 2**14 fine slices.
_SLICE_BITS = (28, 14)


@dataclass(frozen=True)
class _Scan:
    """The sort direction and aggregation functions that define an exclusive prefix scan."""

    direction: Callable[[str], Column]
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _make_fill_scan(
    direction: Callable[[str], Column], agg_func: Callable[..., Column]
) -> _Scan:
    return _Scan(
        direction=direction,
        accumulate=lambda value: F.last(value, ignorenulls=True),
        summarise=lambda value, sort_key: agg_func(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


_PREVIOUS_VALUE_SCAN = _make_fill_scan(F.asc, F.max_by)
_NEXT_VALUE_SCAN = _make_fill_scan(F.desc, F.min_by)
_RUNNING_TOTAL_SCAN = _Scan(
    direction=F.asc,
    accumulate=F.sum,
    summarise=lambda value, sort_key: F.sum(value),
    combine=lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum, offset),
)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null `keys` and sorted by `order`, which must have no ties.

    `slices` lists the columns that split hot groups, coarsest first. They are null in other groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[str] = ()

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], position: str
    ) -> Sequences:
        """Order by an integer column, such as a line number; slice hot groups by its high bits."""
        is_hot = find_hot_groups(df, keys)
        if is_hot is None:
            return cls(df, keys, [position])
        slices = {
            f"_slice_{bits}": F.when(is_hot, F.shiftright(position, bits))
            for bits in _SLICE_BITS
        }
        return cls(df.withColumns(slices), keys, [position], list(slices))

    @classmethod
    def by_sort(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        aggregated_from: DataFrame | None = None,
    ) -> Sequences:
        """Order by arbitrary columns and range-partition hot groups into slices.

        If `df` was aggregated from another table, pass that table as `aggregated_from`, since hot
        groups are cheaper to detect there.
        """
        is_hot = find_hot_groups(
            df if aggregated_from is None else aggregated_from, keys
        )
        if is_hot is None:
            return cls(df, keys, order_by)
        hot_sequences = cls.by_range(df.filter(is_hot), keys, order_by)
        combined = df.filter(~is_hot).unionByName(
            hot_sequences.rows, allowMissingColumns=True
        )
        return replace(hot_sequences, rows=combined)

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Order by arbitrary columns and range-partition all groups. Intended for hot groups."""
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df), *keys, *order_by
        )
        # Range boundaries are resampled in every job, so materialize to keep the slices stable.
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        return cls(sliced, keys, order_by, ["_slice"])

    def with_previous(self, name: str, value: Column) -> Sequences:
        """Add a column with the nearest non-null value from the preceding rows."""
        return replace(self, rows=self._scan(name, value, _PREVIOUS_VALUE_SCAN))

    def with_next(self, name: str, value: Column) -> Sequences:
        """Add a column with the nearest non-null value from the following rows."""
        return replace(self, rows=self._scan(name, value, _NEXT_VALUE_SCAN))

    def with_number(self, name: str, step_after: Column | None = None) -> Sequences:
        """Add a counter that starts at 1 and increments after each row by `step_after` or 1."""
        step = F.lit(1) if step_after is None else step_after.cast("int")
        df = self._scan(name, step, _RUNNING_TOTAL_SCAN)
        return replace(self, rows=df.withColumn(name, F.coalesce(name, F.lit(0)) + 1))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal slice columns."""
        return self.rows.drop(*self.slices)

    def _scan(self, name: str, value: Column, scan: _Scan) -> DataFrame:
        partition_keys = [*self.keys, *self.slices]
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*map(scan.direction, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        within_slices = self.rows.withColumn(
            name, scan.accumulate(value).over(preceding_window)
        )
        if not self.slices:
            return within_slices
        *coarser_slices, finest_slice = self.slices
        # A numeric column, unlike a struct, can be aggregated without a sort.
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        summaries = (
            self.rows.filter(F.col(finest_slice).isNotNull())
            .groupBy(*partition_keys)
            .agg(scan.summarise(value, sort_key).alias("_summary"))
        )
        carry_col = f"_carry{finest_slice}"
        carry_df = (
            Sequences(summaries, self.keys, [finest_slice], coarser_slices)
            ._scan(carry_col, F.col("_summary"), scan)
            .filter(F.col(carry_col).isNotNull())
            .select(*partition_keys, carry_col)
        )
        joined = within_slices.join(carry_df, partition_keys, "left")
        return joined.withColumn(
            name, scan.combine(F.col(name), F.col(carry_col))
        ).drop(carry_col)
