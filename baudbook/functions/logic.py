"""Helpers for composing column expressions."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def evaluate_once(expr: Column) -> Column:
    """Prevent Catalyst from re-evaluating an expensive expression in each filter and projection.

    Returns a single-row generator, which must be a top-level expression in `select` or
    `withColumn`.
    """
    return F.explode(F.array(expr))
