"""Order-dependent aggregates that still support partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_non_null(col_name: str, order_col: Column) -> Column:
    """Return the group's last non-null value ordered by `order_col`, aliased as `col_name`."""
    return F.max_by(col_name, F.when(F.col(col_name).isNotNull(), order_col)).alias(
        col_name
    )


def collect_ordered_list(
    value_col: str, order_col: str, ascending: bool = True
) -> Column:
    """Collect a group's values sorted by `order_col`. Use only when the list is the final output."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)), ascending)[
        value_col
    ]
