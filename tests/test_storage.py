"""Folders, keyed tables and scratch storage, including their state after a failed write."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from baudbook.storage.drills import InjectedFailure, fail_on_call
from baudbook.storage.folders import Folder, read_folders
from baudbook.storage.keyed_table import KeyedTable
from baudbook.storage.scratch import CHECKPOINT_DIR, scratch_path
from tests.builders import make_df, list_part_files
from tests.comparison import assert_rows, get_physical_plan

SCHEMA = "key string, total bigint"


def test_incomplete_folder_is_quarantined_and_rewritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "run [1]"))
    with pytest.raises(InjectedFailure):
        folder.write(spark.range(1).write, fail_on_call(1))
    assert not folder.is_complete()
    folder.write_once(spark.range(1, 2).write)
    folder.write_once(spark.range(2, 3).write)
    assert_rows(read_folders(spark, [folder], "id bigint"), [(1,)])
    assert list_part_files(tmp_path / "_set_aside")


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2),
        {},
    )
    steps = [
        ({"a": 1, "b": 1, None: 1}, ""),
        ({"a": 2}, "ab"),
        ({None: 3}, ""),
        ({"b": 4}, "a"),
    ]
    for step, (rows, replaced_keys) in enumerate(steps):
        replaced_keys_df = make_df(spark, "key string", zip(replaced_keys))
        table.upsert(
            f"step-{step}", make_df(spark, SCHEMA, rows.items()), replaced_keys_df
        )
        expected = {
            key: expected[key] for key in expected.keys() - set(replaced_keys)
        } | rows
        assert_rows(table.read(), expected.items())


def test_lookup_reads_only_matching_bucket(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=4)
    table.upsert("all", make_df(spark, SCHEMA, [(str(n), n) for n in range(100)]))
    matching_df = table.read_matching(make_df(spark, "key string", [("7",)]))
    assert (len(table.read().inputFiles()), len(matching_df.inputFiles())) == (4, 1)
    assert "LessThanOrEqual(key,7)" in get_physical_plan(matching_df)
    assert_rows(matching_df, [("7", 7)])


@pytest.mark.parametrize(
    "keys", [[], [None], ["a", "a", "b", "c", "unknown", "", None]]
)
def test_eager_lookup_is_materialized_and_matches_lazy_lookup(spark, tmp_path, keys):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        "all",
        make_df(spark, SCHEMA, [(key, 1) for key in ("a", "b", "c", "d", "", None)]),
    )
    table.upsert(
        "changed",
        make_df(spark, SCHEMA, [("b", 2)]),
        make_df(spark, "key string", zip("c")),
    )
    keys_df = make_df(spark, "key string", zip(keys))
    matching_df = table.read_matching(keys_df, eager=True)
    assert_rows(matching_df, table.read_matching(keys_df).collect())
    assert set(matching_df.inputFiles()).isdisjoint(table.read().inputFiles())


@pytest.mark.parametrize(("size", "rewritten"), [(100, 1), (100_000, 0)])
def test_compaction_rewrites_only_buckets_with_large_changes(
    spark, tmp_path, size, rewritten
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_after=2, buckets=4
    )
    table.upsert(
        "all", spark.range(size).selectExpr("string(id) AS key", "id AS total")
    )
    files_before = set(table.read().inputFiles())
    table.upsert("changed", make_df(spark, SCHEMA, [("7", 0)]))
    table.upsert(
        "dropped", make_df(spark, SCHEMA, []), make_df(spark, "key string", [("7",)])
    )
    files_after = set(table.read().inputFiles())
    assert (len(files_before - files_after), len(files_after - files_before)) == (
        rewritten,
        1,
    )
    assert table.read().count() == size - 1


def test_add_counts_is_idempotent_and_drops_zero_totals(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.add_counts("first", make_df(spark, SCHEMA, [("a", 1), (None, 1)]))
    for _ in range(2):
        table.add_counts("second", make_df(spark, SCHEMA, [("a", -1), (None, 1)]))
    assert_rows(table.read(), [(None, 2)])


def test_superseded_batch_is_unlisted_but_still_skipped_on_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in ("first", "second", "third", "first"):
        table.add_counts(batch, make_df(spark, SCHEMA, [("a", 1)]))
    assert [path.name for path in tmp_path.glob("current/*")] == [
        "000000002.full.third"
    ]
    assert_rows(table.read(), [("a", 3)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert("first", make_df(spark, SCHEMA, [("0", 7)]))
    updates_df = spark.range(3).selectExpr("string(id) AS key", "id AS total")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            "second",
            updates_df.filter(
                F.assert_true(updates_df.total < 2, "disk full").isNull()
            ),
        )
    assert_rows(table.read(), [("0", 7)])
    table.upsert("second", updates_df)
    assert_rows(table.read(), updates_df.collect())


def test_upsert_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
            "../x", make_df(spark, SCHEMA, [])
        )


def make_stub_session(master, settings):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir():
    path = scratch_path(
        make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"}), "table"
    )
    assert path.startswith("hdfs:///shared/baudbook-app-1/table-")


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    assert scratch_path(make_stub_session("local[8]", {}), "table").startswith(
        "file:///"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(make_stub_session("yarn", {}), "table")
