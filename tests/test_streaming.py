"""Streaming jobs across restarts, redeliveries, late data and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from baudbook.catalog import load_sql_statements
from baudbook.sources.tables import read_table, stream_table
from baudbook.storage.drills import fail_on_call
from baudbook.streaming.crawl import CrawlSessions, DownloadMatcher
from baudbook.streaming.job import batch_name
from baudbook.streaming.listings import ListingParser
from baudbook.streaming.records import (
    DailyDeliveryCounter,
    PhoneDirectoryUpdater,
    StartsAggregator,
    RecordDeduplicator,
)
from baudbook.streaming.repeats import deduplicate_within_batches
from tests.builders import SEPARATOR_LINE, at, make_delivery, lookup, table
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one batch per input stream and runs a job to completion."""

    def append_and_run(job, *batches):
        for name, batch in zip(job.streamed_tables, batches):
            batch = table(spark, name, batch) if isinstance(batch, list) else batch
            batch.write.mode("append").parquet(f"{tmp_path}/inbox/{name}.parquet")
        streams = [
            stream_table(spark, f"{tmp_path}/inbox", name)
            for name in job.streamed_tables
        ]
        query = job.start(*streams)
        query.awaitTermination()
        return query.lastProgress

    return append_and_run


@pytest.mark.parametrize(
    ("kind", "statement", "comes_first"),
    [
        (ListingParser, "stream_parse_listings", "line_no < 16400"),
        (StartsAggregator, "stream_starts_per_year_per_state", "delivery_id % 2 = 0"),
        (RecordDeduplicator, "stream_new_records", "delivery_id % 2 = 0"),
        (PhoneDirectoryUpdater, "stream_current_boards", "delivery_id % 2 = 0"),
        (DailyDeliveryCounter, "stream_daily_intake", "delivery_id % 2 = 0"),
        (CrawlSessions, "stream_crawl_sessions", "file_id % 2 = 0"),
    ],
)
def test_batch_failing_after_write_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, deliver, kind, statement, comes_first
):
    inject_failure = fail_on_call(2)

    class FailOnceJob(kind):
        def _store(self, rows, batch_id):
            super()._store(rows, batch_id)
            inject_failure()

    input_df = read_table(spark, awkward_dir, *kind.streamed_tables)
    job = FailOnceJob.on_collection(spark, awkward_dir, f"{tmp_path}/job")
    deliver(job, input_df.filter(comes_first))
    # The delivery feed also redelivers the rows of its first batch.
    second_batch_df = (
        input_df
        if "delivery_id" in input_df.columns
        else input_df.filter(~F.expr(comes_first))
    )
    with pytest.raises(StreamingQueryException, match="stopped after write"):
        deliver(job, second_batch_df)
    restarted_job = kind.on_collection(spark, awkward_dir, f"{tmp_path}/job")
    deliver(restarted_job)
    assert_matches_sql(
        restarted_job.read(), load_sql_statements()[statement], awkward_dir
    )


def test_hot_key_is_deduplicated_locally_before_shuffle(spark):
    feed_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "IF(id % 1000 = 0, id, -1) AS key"
    )
    assert_rows(
        deduplicate_within_batches(feed_df, "key"),
        zip([-1, -1, -1, *range(0, 30_000, 1_000)]),
    )


def test_open_block_persists_across_batches_without_its_file(spark, tmp_path, deliver):
    job = ListingParser(spark, f"{tmp_path}/job")
    deliver(
        job,
        [(1, 1, " 512-555-0001 | Ferry"), (1, 2, "SYSOP | Ann"), (1, 3, "SOFTWARE | ")],
    )
    deliver(job, [(2, 1, SEPARATOR_LINE)])
    assert job.read().isEmpty()
    deliver(
        job,
        [
            (1, 50_000, "SYSOP | Bo"),
            (1, 50_001, SEPARATOR_LINE),
            (1, 50_002, SEPARATOR_LINE),
        ],
    )
    parsed_df = job.read().select("close_line", "name", "software", "sysop")
    assert_rows(parsed_df, [(50_001, "Ferry", "", "Bo")])


def test_writes_only_complete_records_and_does_not_rewrite_other_open_blocks(
    spark, tmp_path, deliver
):
    job = ListingParser(spark, f"{tmp_path}/job")
    deliver(
        job,
        [
            (1, 1, "SYSOP | Nobody"),
            (1, 2, SEPARATOR_LINE),
            (1, 3, " 512-555-0001 | Open"),
        ],
    )
    deliver(
        job,
        [
            (2, 1, " 515-555-0002 | Closed"),
            (2, 2, SEPARATOR_LINE),
            (2, 3, "SYSOP | Bo"),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/job/records").select("name"), [("Closed",)]
    )
    rewritten_df = spark.read.parquet(
        f"{tmp_path}/job/open_blocks/batches/{batch_name(1)}"
    )
    assert_rows(rewritten_df.select("file_id"), [(2,)])


@pytest.mark.usefixtures("at_any_scale")
def test_batch_is_scanned_once_for_file_ids_and_once_for_lines(
    spark, tmp_path, deliver
):
    job = ListingParser(spark, f"{tmp_path}/job")
    file_ids = range(20)
    first_progress = deliver(
        job, [(file_id, 1, " 512-555-0001 | Ferry") for file_id in file_ids]
    )
    second_progress = deliver(
        job, [(file_id, 2, SEPARATOR_LINE) for file_id in file_ids]
    )
    assert (first_progress.numInputRows, second_progress.numInputRows) == (
        len(file_ids),
        2 * len(file_ids),
    )
    assert_rows(
        job.read().select("file_id", "name"),
        [(file_id, "Ferry") for file_id in file_ids],
    )


@pytest.mark.usefixtures("at_any_scale")
def test_open_blocks_handle_null_duplicate_and_late_lines(spark, tmp_path, deliver):
    # Synthetic lines with defects that do not occur in a valid feed.
    opening_lines = [
        (file_id, 5, f" 512-555-0001 | Board {file_id}")
        for file_id in (1, 1, 2, 3, 4, None)
    ]
    closing_lines = [(file_id, 9, SEPARATOR_LINE) for file_id in (1, 1, 2, 3, 4, None)]
    edge_case_lines = [
        (1, 6, ""),
        (2, 6, None),
        (3, 1, " 515-555-0002 | Late"),
        (3, 2, SEPARATOR_LINE),
    ]
    job = ListingParser(spark, f"{tmp_path}/job")
    for batch in (
        opening_lines,
        [],
        [(None, 6, "SYSOP | Ann")],
        [(4, 6, None)],
        edge_case_lines + closing_lines,
    ):
        deliver(job, batch)
    deliver(job, closing_lines)
    assert_rows(
        job.read().select("file_id", "close_line", "name"),
        [(1, 9, "Board 1"), (2, 9, "Board 2"), (3, 2, "Late"), (3, 9, "Board 3")],
    )


def test_late_delivery_is_quarantined_once(spark, tmp_path, deliver):
    job = DailyDeliveryCounter(spark, f"{tmp_path}/job", lookup(spark))
    deliveries = [
        make_delivery(1, arrived_at=at(days=1)),
        make_delivery(2, arrived_at=at(days=1, microseconds=1)),
    ]
    deliver(job, deliveries * 2)
    deliver(job, deliveries)
    assert_rows(job.late_deliveries().select("delivery_id"), [(2,)])
    assert_rows(job.read(), [(at().date(), None, 1, 1)])


def test_late_download_merges_two_sessions(spark, tmp_path, deliver):
    def make_download(minutes, status):
        return (minutes, None, "http://a.example/1/1.txt", at(minutes=minutes), status)

    job = CrawlSessions(spark, f"{tmp_path}/job")
    deliver(job, [make_download(0, 200), make_download(60, None)])
    assert job.read().count() == 2
    deliver(job, [make_download(30, 404)])
    assert_rows(job.read(), [("a.example", at(), at(hours=1), 3, 2)])


def test_request_matches_download_regardless_of_arrival_order(spark, tmp_path, deliver):
    def make_download(file_id, key, **delay):
        return (file_id, 1, f"/{key}/{key}.txt", at(**delay), 200)

    job = DownloadMatcher(spark, f"{tmp_path}/job")
    deliver(job, [], [make_download(10, 1, seconds=1.9)])
    deliver(job, [(1, "/index.html", at(), "1.txt 2.txt 3.txt 1.txt")], [])
    assert job.read().filter("file_id IS NULL").count() == 2
    deliver(
        job,
        [],
        [make_download(20, 2, hours=1), make_download(30, 3, hours=1, microseconds=1)],
    )
    expected = [
        (1, "/1/1.txt", 10, 1),
        (1, "/2/2.txt", 20, 3600),
        (1, "/3/3.txt", None, None),
    ]
    assert_rows(job.read(), expected)


def test_pages_and_downloads_arriving_a_month_late_are_matched_once(
    spark, tmp_path, deliver
):
    def make_page(page_id, day):
        return (page_id, "/index.html", at(days=day), "1.txt")

    def make_download(page_id, day):
        return (page_id, page_id, "/1/1.txt", at(days=day, minutes=5), 200)

    job = DownloadMatcher(spark, f"{tmp_path}/job")
    deliver(
        job,
        [make_page(1, 0), make_page(3, 30)],
        [make_download(2, 0), make_download(3, 30)],
    )
    deliver(job, [make_page(4, 31)], [make_download(4, 31)])
    deliver(job, [make_page(2, 0)], [make_download(1, 0)])
    # Delete the last batch's checkpoint commit to simulate a failure after its write.
    for name in ("2", ".2.crc"):
        (tmp_path / "job/checkpoint/commits" / name).unlink()
    deliver(job)
    assert_rows(job.read(), [(n, "/1/1.txt", n, 300) for n in (1, 2, 3, 4)])


def test_expired_requests_are_evicted_from_state_but_kept_in_result(
    spark, tmp_path, deliver
):
    job = DownloadMatcher(spark, f"{tmp_path}/job", lateness="1 day", salts=1)
    for day in (0, 10, 20):
        page = (day, "/index.html", at(days=day), "1.txt")
        progress = deliver(job, [page], [(day, day, "/2/2.txt", at(days=day), 200)])
    assert progress.stateOperators[0].numRowsRemoved == 2
    assert job.read().filter("file_id IS NULL").count() == 3
