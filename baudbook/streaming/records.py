"""Streaming jobs that process incoming records.

The feed may redeliver a record at any time, and records may arrive months late. No watermark
would be safe, so these jobs keep every delivery id or content digest in the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from baudbook.functions.boards import has_phone
from baudbook.functions.text import digest
from baudbook.functions.times import seconds_between, utc_day
from baudbook.plans.reports.counts import count_starts, open_starts_table
from baudbook.plans.reports.enrichment import enrich, with_state
from baudbook.schema import (
    DETAIL_FIELDS,
    RECORD_FIELDS,
    from_json_keys,
    string_columns,
    to_json_keys,
)
from baudbook.sinks.records import build_records_writer
from baudbook.sinks.reports import STARTS_PER_STATE
from baudbook.sources.records import (
    RECORD_KEYS,
    parse_record_lines,
    read_written_records,
)
from baudbook.sources.tables import SCHEMAS
from baudbook.storage.folders import read_folders
from baudbook.storage.keyed_table import KeyedTable
from baudbook.streaming.job import StatefulJob, StreamJob, batch_name
from baudbook.streaming.repeats import deduplicate_stream

LATE_AFTER_SECONDS = 24 * 60 * 60


class RecordEnricher(StreamJob):
    """Enriches incoming JSON record lines (`line_id`, `line`) and appends them to the report."""

    streamed_tables = ("record_lines",)
    static_tables = ("area_codes",)

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame) -> None:
        super().__init__(spark, path)
        self._lookup = lookup
        self._report = self.folder / "enriched"

    def read(self) -> DataFrame:
        """Return the enriched records."""
        schema = (
            f"line_id bigint, area_code string, {string_columns(RECORD_KEYS)}, "
            "duration int, state_code string"
        )
        return from_json_keys(read_folders(self.spark, [self._report], schema, "json"))

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        enriched = to_json_keys(enrich(parse_record_lines(lines), self._lookup))
        return enriched.writeStream.format("json").option("path", self._report.path)


class StartsAggregator(StatefulJob):
    """Maintains a persisted report of starts per year and state, deduplicated by delivery id."""

    streamed_tables = ("record_feed",)
    static_tables = ("area_codes",)

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame) -> None:
        super().__init__(spark, path)
        self._lookup = lookup
        self._report = open_starts_table(spark, f"{path}/report")

    def read(self) -> DataFrame:
        """Return the report."""
        return self._report.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        valid_deliveries = stream.select("delivery_id", "phone", "start_year").dropna()
        return deduplicate_stream(valid_deliveries, "delivery_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        start_counts = count_starts(
            with_state(batch_df, self._lookup), STARTS_PER_STATE
        )
        self._report.add_counts(batch_name(batch_id), start_counts)


class RecordDeduplicator(StatefulJob):
    """Appends records as JSON lines, deduplicated against the collection and earlier deliveries.

    Records are compared by content digest. The collection's digests are written once to a
    bucketed table, and each micro-batch reads only the buckets its digests map to.
    """

    streamed_tables = ("record_feed",)
    static_tables = ("board_records",)

    def __init__(self, spark: SparkSession, path: str, collection: DataFrame) -> None:
        super().__init__(spark, path)
        self._collection = collection
        self._known = KeyedTable(
            spark, f"{path}/collection_digests", "digest binary", ["digest"]
        )
        self._records = self.folder / "records"

    def read(self) -> DataFrame:
        """Return the new records."""
        return read_written_records(self.spark, self._records.complete_children())

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(_with_digest(stream), "digest")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._known.is_empty():
            digests = _with_digest(self._collection).select("digest").distinct()
            self._known.replace("collection", digests)
        existing_digests = self._known.read_matching(batch_df.select("digest"))
        new_records = batch_df.join(existing_digests, "digest", "left_anti")
        (self._records / batch_name(batch_id)).write_once(
            build_records_writer(new_records)
        )


class PhoneDirectoryUpdater(StatefulJob):
    """Upserts the latest delivery and the delivery count per phone number into a keyed table."""

    streamed_tables = ("record_feed",)
    static_tables = ("area_codes",)

    _NEWEST = ("delivery_id", *DETAIL_FIELDS, "collected_at")

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame) -> None:
        super().__init__(spark, path)
        self._lookup = lookup
        schema = (
            f"phone string, delivery_id bigint, {string_columns(DETAIL_FIELDS)}, "
            "collected_at timestamp, deliveries bigint"
        )
        self._table = KeyedTable(spark, f"{path}/boards", schema, ["phone"])

    def read(self) -> DataFrame:
        """Return the directory, joining each phone's state code from the lookup at read time."""
        boards = with_state(self._table.read(), self._lookup, "left")
        return boards.select("phone", *self._NEWEST, "state_code", "deliveries")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        with_phone = stream.filter(has_phone()).select("phone", *self._NEWEST)
        return deduplicate_stream(with_phone, "delivery_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = F.max_by(
            F.struct(*self._NEWEST), F.struct("collected_at", "delivery_id")
        )
        updates = (
            self._table.read_matching(batch_df.select("phone"))
            .unionByName(batch_df.withColumn("deliveries", F.lit(1)))
            .groupBy("phone")
            .agg(latest.alias("newest"), F.sum("deliveries").alias("deliveries"))
            .select("phone", "newest.*", "deliveries")
        )
        self._table.upsert(batch_name(batch_id), updates)


class DailyDeliveryCounter(StatefulJob):
    """Counts deliveries per collection day and state, and writes late ones to a side output."""

    streamed_tables = ("record_feed",)
    static_tables = ("area_codes",)

    def __init__(self, spark: SparkSession, path: str, lookup: DataFrame) -> None:
        super().__init__(spark, path)
        self._lookup = lookup
        self._late = self.folder / "late"
        schema = "collected_day date, state_code string, on_time_count bigint, late_count bigint"
        self._counts = KeyedTable(
            spark, f"{path}/counts", schema, ["collected_day", "state_code"], buckets=1
        )

    def read(self) -> DataFrame:
        """Return the counts."""
        return self._counts.read()

    def late_deliveries(self) -> DataFrame:
        """Return the deliveries that arrived more than a day after they were collected."""
        return read_folders(
            self.spark, self._late.complete_children(), SCHEMAS["record_feed"]
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "delivery_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = seconds_between("collected_at", "arrived_at") > LATE_AFTER_SECONDS
        (self._late / batch_name(batch_id)).write_once(
            batch_df.filter(is_late).write.format("parquet")
        )
        counts = (
            with_state(batch_df, self._lookup, "left")
            .groupBy(utc_day("collected_at").alias("collected_day"), "state_code")
            .agg(
                F.count_if(~is_late).alias("on_time_count"),
                F.count_if(is_late).alias("late_count"),
            )
        )
        self._counts.add_counts(batch_name(batch_id), counts)


def _with_digest(records: DataFrame) -> DataFrame:
    contents = records.filter(has_phone()).select(*RECORD_FIELDS)
    return contents.withColumn("digest", digest(*RECORD_FIELDS))
