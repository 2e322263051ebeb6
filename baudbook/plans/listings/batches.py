"""Parse a large crawl in batches of files, so that an interrupted run can resume."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.operators.quantiles import split_into_quantile_ranges
from baudbook.plans.listings.parser import PARSED_SCHEMA, parse_lines
from baudbook.storage.folders import Folder, read_folders
from baudbook.storage.scratch import materialize_and_check_any

_MANIFEST_SCHEMA = "file_id bigint, line_count bigint"


class RecordStore:
    """A store of parsed records, with persistent manifests of their source files.

    Each batch goes through three idempotent steps: its manifest is written to `planned/BATCH`,
    its records are written to `records/BATCH`, and it is committed by moving the manifest to
    `finished/BATCH`. A restart completes pending batches from their original manifests, so no
    records are duplicated regardless of where the run was interrupted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = Folder(spark, path)
        self._spark = spark
        self._planned = root / "planned"
        self._records = root / "records"
        self._finished = root / "finished"

    def add(
        self,
        lines: DataFrame,
        batches: int = 2,
        on_written: Callable[[], None] | None = None,
    ) -> None:
        """Parse all unfinished files, splitting new ones into the given number of `batches`.

        `on_written` is called after a batch's records are written and before it is committed.
        """
        self._plan(lines, batches)
        for batch in self._planned.complete_children():
            output = self._records / batch.name
            if not output.is_complete():
                records = parse_lines(self._lines_of(batch, lines))
                output.write_once(records.write.format("parquet"))
            if on_written:
                on_written()
            batch.move_to(self._finished / batch.name)

    def records(self) -> DataFrame:
        """Return the records of all finished files."""
        folders = [
            self._records / batch.name for batch in self._finished.complete_children()
        ]
        return read_folders(self._spark, folders, PARSED_SCHEMA)

    def summary(self) -> DataFrame:
        """Count the lines, stored records and distinct phones of each finished file."""
        counts = (
            self.records()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct("phone").alias("phone_count"),
            )
        )
        files = read_folders(
            self._spark, self._finished.complete_children(), _MANIFEST_SCHEMA
        )
        return files.join(counts, "file_id", "left").fillna(0)

    def _plan(self, lines: DataFrame, batches: int) -> None:
        manifests = (
            self._planned.complete_children() + self._finished.complete_children()
        )
        new_files, has_new_files = materialize_and_check_any(
            lines.groupBy("file_id")
            .agg(F.count("*").alias("line_count"))
            .join(
                read_folders(self._spark, manifests, _MANIFEST_SCHEMA),
                "file_id",
                "left_anti",
            )
        )
        if has_new_files:
            for in_batch in split_into_quantile_ranges(
                new_files, F.col("file_id"), batches
            ):
                writer = new_files.filter(in_batch).write.format("parquet")
                (self._planned / uuid.uuid4().hex).write(writer)

    def _lines_of(self, batch: Folder, lines: DataFrame) -> DataFrame:
        files = read_folders(self._spark, [batch], _MANIFEST_SCHEMA).select("file_id")
        # The range filter is pushed down to the scan, skipping most lines of the other batches.
        min_file_id, max_file_id = files.agg(F.min("file_id"), F.max("file_id")).first()
        lines_in_range = lines.filter(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        return join_lookup(lines_in_range, files, ["file_id"], "left_semi")
