"""Reduce blocks of ordered rows to the last non-null value of each field.

Each group is partitioned into slices of consecutive positions, and one window per slice resolves
the blocks fully contained in it. This leaves at most two partial blocks per slice: the rows up to
its first closing row, and those after its last. Partial blocks become the input rows of the next
pass, which uses much wider slices. The original rows are therefore shuffled only once, and no task
has to hold an entire group or block.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.storage.scratch import materialize_and_check_any

# A slice spans 2**bits positions. The last width covers every possible position.
_SLICE_BITS = (14, 28, 42, 56, 63)

# Resets the forward fill after a closing row. A space cannot collide with a stripped string.
_CLEARED_SENTINEL = " "


def resolve_block_fields(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    is_block_end: Column,
    field_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return one row per block: `keys`, its last `position_col`, `closed` and the resolved fields.

    Rows are grouped by `keys` and ordered by `position_col`, a bigint that is unique within a
    group. A block ends at a row where `is_block_end` is true, or at the end of its group. Each of
    `field_exprs` must evaluate to a stripped string, or to null to leave the field unchanged.
    """
    resolved_blocks = []
    for bits in _SLICE_BITS:
        sliced = rows.withColumn(
            "_slice", F.shiftright(F.greatest(position_col, F.lit(0)), bits)
        )
        segments, has_later_slices = materialize_and_check_any(
            _forward_fill_slices(
                sliced, [*keys, "_slice"], position_col, is_block_end, field_exprs
            ),
            F.col("_slice") > 0,
        )
        if not has_later_slices:
            break
        resolved_blocks.append(segments.filter("_whole"))
        rows = segments.filter("NOT _whole")
        is_block_end, field_exprs = F.col("closed"), {
            field: F.col(field) for field in field_exprs
        }
    return functools.reduce(DataFrame.union, resolved_blocks, segments).drop(
        "_slice", "_whole"
    )


def _forward_fill_slices(
    rows: DataFrame,
    slice_keys: Sequence[str],
    position_col: str,
    is_block_end: Column,
    field_exprs: Mapping[str, Column],
) -> DataFrame:
    """Forward-fill each field and keep only the rows that end a block or a slice."""
    slice_window = Window.partitionBy(*slice_keys).orderBy(position_col)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    closed = F.col("closed")
    sentinel = F.lit(_CLEARED_SENTINEL)

    def forward_fill(field: str) -> Column:
        fill_value = F.when(closed, sentinel).otherwise(F.col(field))
        previous_value = F.last(fill_value, ignorenulls=True).over(preceding_window)
        return F.coalesce(field, previous_value).alias(field)

    return (
        # Evaluate the field expressions after the shuffle and sort so both handle fewer columns.
        rows.repartition(*slice_keys)
        .sortWithinPartitions(*slice_keys, position_col)
        .withColumns({"closed": is_block_end, **field_exprs})
        .select(
            *slice_keys,
            position_col,
            closed,
            *map(forward_fill, field_exprs),
            (closed & F.bool_or(closed).over(preceding_window).eqNullSafe(True)).alias(
                "_whole"
            ),
            F.lead(position_col).over(slice_window).alias("_next"),
        )
        .filter("closed OR _next IS NULL")
        .withColumns({field: F.nullif(field, sentinel) for field in field_exprs})
        .drop("_next")
    )
