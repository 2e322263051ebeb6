"""Entry points for the directory jobs: load the collection from `data_dir`, then merge the feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.quantiles import split_into_quantile_ranges
from baudbook.plans.directory.current import CurrentBoards, CurrentStarts
from baudbook.plans.directory.history import BoardHistory
from baudbook.plans.directory.observations import from_feed, from_records
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.scratch import scratch_path


def upsert_current_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per phone, handling new, late and duplicate deliveries."""
    boards = CurrentBoards(spark, scratch_path(spark, "current-boards"))
    for batch_id, observations in _iter_batches(spark, data_dir, feed_batches=2):
        boards.merge(batch_id, observations)
    return boards.read()


def incremental_starts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update start counts per year and state as records are added and corrected."""
    lookup = read_table(spark, data_dir, "area_codes")
    report = CurrentStarts(spark, scratch_path(spark, "current-starts"), lookup)
    for batch_id, observations in _iter_batches(spark, data_dir, feed_batches=2):
        report.merge(batch_id, observations)
    return report.read()


def board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each phone's version history, ordering late-arriving records by event time."""
    history = BoardHistory(spark, scratch_path(spark, "board-history"))
    for batch_id, observations in _iter_batches(spark, data_dir, feed_batches=1):
        history.merge(batch_id, observations)
    return history.read()


def _iter_batches(
    spark: SparkSession, data_dir: str, feed_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    records, feed = read_tables(spark, data_dir, "board_records", "record_feed")
    yield "collection", from_records(records)
    for index, in_batch in enumerate(
        split_into_quantile_ranges(feed, F.unix_micros("arrived_at"), feed_batches)
    ):
        yield f"feed-{index}", from_feed(feed.filter(in_batch))
