"""Joins and aggregations that must stay parallel under key skew."""

import pytest
from pyspark.sql import functions as F

from baudbook.operators.frequent import find_frequent_values
from baudbook.operators.groups import with_group_aggregates
from baudbook.operators.joins import fits_broadcast, join_lookup
from baudbook.operators.skew import (
    SALT_COLUMN,
    count_salts,
    find_hot_groups,
    ensure_min_parallelism,
    with_salt,
)
from baudbook.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from baudbook.storage.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_rows, get_physical_plan


def make_skewed_keys(spark, num_rows):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, num_rows, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    df = make_skewed_keys(spark, 90).union(make_df(spark, "key bigint", [(None,)] * 20))
    lookup_df = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    assert_rows(
        join_lookup(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_adds_nested_group_aggregates_for_any_group_size(spark, at_any_scale):
    keys = [(0, 1)] * 20 + [(0, 2), (0, None), (1, 1), (1, 1), (2, None), (None, 1)]
    df = make_df(
        spark, "id int, key int, part int", [(n, *key) for n, key in enumerate(keys)]
    )
    groupings = {
        ("key", "part"): {"first_id": F.min("id")},
        ("key",): {"parts": F.count(F.when(F.col("id") == F.col("first_id"), 1))},
    }
    aggregates = [(0, 2)] * 20 + [
        (20, 2),
        (None, 2),
        (22, 1),
        (22, 1),
        (None, 0),
        (None, None),
    ]
    expected = [
        (n, *key, *values) for n, (key, values) in enumerate(zip(keys, aggregates))
    ]
    assert_rows(with_group_aggregates(df, groupings), expected)


def test_lookup_is_broadcast_only_below_threshold(spark, configure):
    configure({BROADCAST_BYTES: 100_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    small_df, large_df = (
        materialize(spark.range(size).toDF("key")) for size in (10, 10_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(make_skewed_keys(spark, 90), small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(make_skewed_keys(spark, 90), large_df, ["key"])
    )


def test_large_highly_compressed_table_is_not_broadcast(spark):
    compressed_df = materialize(
        spark.range(5_000).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    )
    assert not fits_broadcast(compressed_df)


def test_broadcast_check_rejects_large_files_without_scanning(spark, configure):
    configure({BROADCAST_BYTES: 1_000})
    large_df = materialize(spark.range(10_000))
    assert not fits_broadcast(
        large_df.filter(F.raise_error(F.col("id").cast("string")).isNull())
    )


def test_detects_and_salts_any_number_of_hot_groups(spark, configure):
    configure({HOT_GROUP_ROWS: 2})
    df = spark.range(3 * 12_000).select((F.col("id") % 12_000).alias("key"))
    assert df.filter(
        ~find_hot_groups(df, ["key"]) | (count_salts(df, ["key"]) < 2)
    ).isEmpty()


def test_salt_count_scales_with_group_size(spark, configure):
    configure({HOT_GROUP_ROWS: 100, "spark.sql.shuffle.partitions": 512})
    df = make_df(spark, "key bigint", [(0,)] * 20_000 + [(1,)] * 101 + [(2,)] * 100)
    salt_counts_df = df.select("key", count_salts(df, ["key"])).distinct()
    assert_rows(salt_counts_df, [(0, 512), (1, 4), (2, 1)])


def test_hot_key_rows_are_distributed_evenly_across_salts(spark):
    df = make_skewed_keys(spark, 300_000)
    salted_df = with_salt(df, count_salts(df, ["key"]))
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        == 100_000 / 8
    )


def test_finds_no_hot_groups_below_threshold(spark):
    assert find_hot_groups(make_skewed_keys(spark, 90_000), ["key"]) is None


def test_repartitions_only_below_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_parallelism(
            spark.range(0, 99, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        ensure_min_parallelism(spark.range(0, 99, numPartitions=cores))
    )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = ["often"] * 10 + ["nearly"] * 9 + [f"rare {n}" for n in range(181)]
    df = make_df(spark, "name string", [(value,) for value in values])
    assert_rows(find_frequent_values(df, "name", one_in=20), [("often", 10)])
