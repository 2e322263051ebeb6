"""Tests for the directory tables with late, same-timestamp and duplicate deliveries."""

import pytest
from pyspark.sql import functions as F

from baudbook.plans.directory.current import CurrentBoards, CurrentStarts
from baudbook.plans.directory.history import BoardHistory
from baudbook.plans.directory.history import build_versions as derive_versions
from baudbook.plans.directory.observations import from_feed, from_records
from baudbook.session import TASK_ROWS
from baudbook.storage.drills import InjectedFailure, fail_on_call
from baudbook.storage.keyed_table import KeyedTable
from tests.builders import at, make_delivery, lookup, list_part_files, records, table
from tests.comparison import assert_rows


def feed(spark, *deliveries):
    return from_feed(table(spark, "record_feed", deliveries))


def test_merge_keeps_latest_record_and_is_idempotent(spark, tmp_path):
    boards = CurrentBoards(spark, str(tmp_path))
    initial_df = records(
        spark, {"phone": "a", "name": "old"}, {"phone": "b", "name": "old"}
    )
    boards.merge("collection", from_records(initial_df))
    batch_df = feed(
        spark,
        make_delivery(1, phone="a", name="late", collected_at=at(days=-1)),
        make_delivery(0, phone="b"),
        make_delivery(3, phone="c", name="new"),
        make_delivery(4, phone=""),
    )
    boards.merge("first", batch_df)
    files_before = list_part_files(tmp_path)
    boards.merge("first", batch_df)
    assert list_part_files(tmp_path) == files_before
    boards.merge("redelivered", batch_df)
    assert_rows(
        boards.read().select("phone", "name", "outcome"),
        [("a", "old", "kept"), ("b", None, "updated"), ("c", "new", "inserted")],
    )


def test_correction_updates_start_counts_on_retry_after_failure(
    spark, tmp_path, monkeypatch
):
    report = CurrentStarts(spark, str(tmp_path), lookup(spark))
    initial_rows = [{"phone": phone, "start_year": "1990"} for phone in ("512", "515")]
    report.merge("collection", from_records(records(spark, *initial_rows)))
    batch_df = feed(
        spark,
        make_delivery(1, phone="512", start_year="1991"),
        make_delivery(2, phone="515"),
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(KeyedTable, "add_counts", lambda *_: fail_on_call(1)())
        report.merge("first", batch_df)
    assert_rows(report.read(), [("1990", "TX", 1), ("1990", "IA", 1)])
    for _ in range(2):
        report.merge("first", batch_df)
        assert_rows(report.read(), [("1991", "TX", 1)])


def test_late_observations_split_and_merge_versions(spark, tmp_path):
    def make_observation(day, name):
        return {"phone": "a", "name": name, "collected_at": at(days=day)}

    def read_versions():
        return history.read().select(
            "version_no", "name", "valid_from", "valid_to", "observations"
        )

    history = BoardHistory(spark, str(tmp_path))
    history.merge(
        "collection",
        from_records(
            records(spark, make_observation(0, "x"), make_observation(2, "x"))
        ),
    )
    history.merge("between", feed(spark, make_delivery(1, **make_observation(1, None))))
    days = [at(days=day) for day in range(3)]
    assert_rows(
        read_versions(),
        [
            (1, "x", days[0], days[1], 1),
            (2, None, days[1], days[2], 1),
            (3, "x", days[2], None, 1),
        ],
    )
    history.merge(
        "corrected", feed(spark, make_delivery(2, **make_observation(1, "x")))
    )
    assert_rows(read_versions(), [(1, "x", days[0], None, 3)])


@pytest.mark.parametrize("phones_per_core", [500, 2_000])
def test_partition_size_stays_bounded_as_input_grows(spark, configure, phones_per_core):
    configure({TASK_ROWS: 250})
    num_phones = phones_per_core * spark.sparkContext.defaultParallelism
    observations_df = from_records(
        records(spark, *[{"phone": str(n)} for n in range(num_phones)])
    )
    partition_counts = (
        derive_versions(observations_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == num_phones
    assert max(row["count"] for row in partition_counts) < 1.5 * 250
