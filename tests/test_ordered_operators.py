"""Compare operators on ordered groups with pure-Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from baudbook.operators.blocks import resolve_block_fields
from baudbook.operators.quantiles import split_into_quantile_ranges
from baudbook.operators.sequences import Sequences
from baudbook.operators.spans import count_per_year, merge_spans
from tests.builders import make_df
from tests.comparison import assert_rows

SCHEMA = "key string, position bigint, flag boolean, value string"


def make_ordered_rows(gaps, flag_probability=0.2):
    """Return rows for a hot key, a small group and a singleton, starting at a negative position."""
    rng = random.Random(1)
    return [
        (
            key,
            position,
            rng.random() < flag_probability,
            rng.choice([None] * 6 + ["", "a", "b"]),
        )
        for key, size in (("hot", 300), ("small", 6), ("single", 0))
        for position in itertools.accumulate(rng.choices(gaps, k=size), initial=-5)
    ]


def group_rows_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, lambda row: row[0])]


def last_non_null_value(rows):
    return next((row[3] for row in reversed(rows) if row[3] is not None), None)


@pytest.mark.parametrize("slicing", ["by_position", "by_sort"])
def test_sequences_match_window_semantics(spark, at_any_scale, slicing):
    rows = make_ordered_rows([1, 1, 1, 5_000, 2**27])
    order_by = "position" if slicing == "by_position" else ["position"]
    result = (
        getattr(Sequences, slicing)(
            make_df(spark, SCHEMA, rows[::-1]), ["key"], order_by
        )
        .with_previous("previous", F.col("value"))
        .with_next("next", F.col("value"))
        .with_number("number", step_after=F.col("flag"))
    )
    expected = [
        (
            *row,
            last_non_null_value(group[:n]),
            last_non_null_value(group[:n:-1]),
            1 + sum(r[2] for r in group[:n]),
        )
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    assert_rows(result.to_frame(), expected)


def test_only_hot_keys_are_sliced(spark, at_scale):
    sequences = Sequences.by_sort(
        make_df(spark, SCHEMA, make_ordered_rows([1])), ["key"], ["position"]
    )
    slice_counts = Counter(
        row.key for row in sequences.rows.select("key", "_slice").distinct().collect()
    )
    assert slice_counts == {"hot": 8, "small": 1, "single": 1}


@pytest.mark.parametrize(
    ("gaps", "closing_share"),
    [
        ([1], 0.2),
        ([1, 5_000], 0.2),
        ([20_000], 0.5),
        ([1, 9_000, 2**27, 2**52], 0.02),
        ([900], 0),
    ],
    ids=["one slice", "many slices", "a slice per row", "all widths", "never closed"],
)
def test_resolve_block_fields_matches_reference(spark, gaps, closing_share):
    rows = make_ordered_rows(gaps, closing_share)
    expected = []
    for group in group_rows_by_key(rows):
        block = []
        for row in group:
            block.append(row)
            if row[2] or row is group[-1]:
                expected.append((*row[:3], last_non_null_value(block)))
                block = []
    input_df = make_df(spark, SCHEMA, rows[::-1])
    blocks_df = resolve_block_fields(
        input_df, ["key"], "position", F.col("flag"), {"last": F.col("value")}
    )
    assert_rows(blocks_df, expected)


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [
        (1990, 1999),
        (1991, 1992),
        (1995, 1996),
        (2000, 2000),
        (2002, 2003),
        (2002, 2002),
    ]
    spans_df = make_df(spark, "first_year int, last_year int", spans)
    assert_rows(merge_spans(spans_df, []), [(1990, 2000), (2002, 2003)])
    expected = [
        (
            year,
            sum(first == year for first, _ in spans),
            sum(last == year for _, last in spans),
            sum(first <= year <= last for first, last in spans),
        )
        for year in range(1990, 2004)
    ]
    assert_rows(count_per_year(spans_df, []), expected)


def test_quantile_ranges_partition_rows_evenly(spark):
    df = spark.range(-50, 250)
    sizes = [
        df.filter(predicate).count()
        for predicate in split_into_quantile_ranges(df, F.col("id"), 3)
    ]
    assert sum(sizes) == 300 and max(sizes) - min(sizes) <= 2
