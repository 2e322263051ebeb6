"""Pipeline from downloaded listings to chart files. Stages share data via a working directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.plans.crawl.downloads import get_latest_downloads
from baudbook.plans.listings.parser import parse_lines
from baudbook.plans.reports.analysis import write_reports
from baudbook.plans.reports.counts import aggregate_durations
from baudbook.plans.reports.enrichment import enrich
from baudbook.plans.reports.exports import export_runs
from baudbook.sinks.records import build_records_writer
from baudbook.sinks.reports import COUNT_REPORTS, ENRICHED, ReportRun
from baudbook.sources.records import read_written_records
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import materialize

STAGES = ("parse", "report", "export")


class ChartPipeline:
    """A run over a directory of tables that writes `records`, `reports` and `charts` by run ID."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str,
        run_id: int | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._reports_root = f"{work_dir}/reports"
        self.reports = ReportRun(spark, self._reports_root, run_id)
        self.records = Folder(spark, f"{work_dir}/records/{self.reports.run_id}")
        self.charts = Folder(spark, f"{work_dir}/charts/{self.reports.run_id}")
        self._totals: DataFrame | None = None

    def run(self, stage: str = "all") -> None:
        """Run all stages, or one stage whose upstream stage has completed under the same run ID."""
        steps = dict(zip(STAGES, (self._parse, self._report, self._export)))
        if stage != "all" and stage not in steps:
            raise ValueError(
                f"unknown stage {stage!r}; choose all, {', '.join(STAGES)}"
            )
        for name, step in steps.items():
            if stage in ("all", name):
                step()

    def starts_with_durations(self) -> DataFrame:
        """Return the reported start count and mean duration per year and state."""
        if self._totals is None:
            enriched_df = self.reports.read(
                ENRICHED, "start string, state_code string, duration int"
            )
            self._totals = aggregate_durations(enriched_df)
        return self._totals.filter(F.col("start_year").isNotNull()).select(
            "start_year", "state_code", F.col("boards").alias("starts"), "mean_duration"
        )

    def _parse(self) -> None:
        """Parse the latest saved download of each URL, which supersedes earlier downloads."""
        downloads_df, lines_df = read_tables(
            self._spark, self._data_dir, "downloads", "listing_lines"
        )
        latest_files_df = materialize(
            get_latest_downloads(downloads_df).select("file_id")
        )
        records_df = parse_lines(
            join_lookup(lines_df, latest_files_df, ["file_id"], "left_semi")
        )
        self.records.write(build_records_writer(records_df))

    def _report(self) -> None:
        self.records.require_complete()
        records_df = read_written_records(self._spark, [self.records])
        lookup_df = read_table(self._spark, self._data_dir, "area_codes")
        self._totals = write_reports(enrich(records_df, lookup_df), self.reports).totals

    def _export(self) -> None:
        for report in COUNT_REPORTS:
            (self.reports.folder / report.name).require_complete()
        name_pattern = "|".join(report.name for report in COUNT_REPORTS)
        export_runs(
            self._spark,
            self._reports_root,
            self.charts.path,
            self.reports.run_id,
            name_pattern,
        )
