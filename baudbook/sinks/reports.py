"""Read and write a run's reports as JSON Lines under `ROOT/RUN_ID/REPORT`."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from baudbook.schema import from_json_keys, to_json_keys
from baudbook.storage.folders import Folder, read_folders


@dataclass(frozen=True)
class Report:
    """A report definition. A report with an `order` is one small sorted file with a preview."""

    name: str
    order: tuple[str, ...] = ()
    preview_rows: int = 0

    def preview(self, df: DataFrame) -> DataFrame:
        """Return the first `preview_rows` rows in the report's sort order."""
        return df.orderBy(*self.order).limit(self.preview_rows)


ENRICHED = Report("enriched")
STARTS_PER_YEAR = Report("starts_per_year", ("start_year",), 50)
STARTS_PER_STATE = Report("starts_per_year_per_state", ("start_year", "state_code"), 20)

COUNT_REPORTS = (STARTS_PER_YEAR, STARTS_PER_STATE)


class ReportRun:
    """A run's output directory. The run ID defaults to the current time in epoch milliseconds.

    Writing fails if the report directory already exists. With `resume`, a complete report is kept
    instead, and an incomplete one is moved aside and rewritten. `on_written` is called for each
    report after its files are written and before it is marked complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: int | None = None,
        resume: bool = False,
        on_written: Callable[[], None] | None = None,
    ) -> None:
        self.run_id = time.time_ns() // 1_000_000 if run_id is None else run_id
        self.folder = Folder(spark, root) / str(self.run_id)
        self._resume = resume
        self._on_written = on_written

    def check_free(self, *reports: Report) -> None:
        """Fail fast if any of the report directories already exists, unless resuming."""
        if not self._resume:
            for report in reports:
                (self.folder / report.name).require_absent()

    def write(self, report: Report, df: DataFrame) -> DataFrame:
        """Write a report without null fields, show its preview and return the stored rows."""
        if report.order:
            # Unlike coalesce(1), repartition(1) preserves upstream parallelism.
            df = df.repartition(1).sortWithinPartitions(*report.order)
        json_df = to_json_keys(df)
        folder = self.folder / report.name
        save = folder.write_once if self._resume else folder.write
        save(
            json_df.write.format("json").option("ignoreNullFields", True),
            self._on_written,
        )
        stored_df = self.read(report, json_df.schema)
        if report.preview_rows:
            to_json_keys(report.preview(stored_df)).show(
                report.preview_rows, truncate=False
            )
        return stored_df

    def read(self, report: Report, schema: StructType | str) -> DataFrame:
        """Read a report using a schema of JSON keys. An incomplete report is treated as missing."""
        folder = self.folder / report.name
        folder.require_complete()
        return from_json_keys(read_folders(folder.spark, [folder], schema, "json"))
