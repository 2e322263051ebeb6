"""Report jobs that run against a directory of tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from baudbook.operators.skew import get_shuffle_partitions
from baudbook.plans.reports import analysis, charts, counts, drift, exports, views
from baudbook.plans.reports.enrichment import enrich
from baudbook.plans.reports.stages import ChartPipeline
from baudbook.schema import from_json_keys, to_json_keys
from baudbook.sinks.reports import (
    ENRICHED,
    STARTS_PER_STATE,
    STARTS_PER_YEAR,
    ReportRun,
)
from baudbook.sinks.tables import write_lines
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.drills import InjectedFailure, fail_on_call
from baudbook.storage.scratch import output_path, scratch_path


def enriched_records_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every record with its area code, years of operation and derived state."""
    return _create_run(spark, output_dir).write(
        ENRICHED, _read_enriched(spark, data_dir)
    )


def starts_per_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many boards started in each year."""
    starts_df = counts.count_starts(_read_enriched(spark, data_dir), STARTS_PER_YEAR)
    return _create_run(spark, output_dir).write(STARTS_PER_YEAR, starts_df)


def starts_per_year_per_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many boards started in each year and state."""
    starts_df = counts.count_starts(_read_enriched(spark, data_dir), STARTS_PER_STATE)
    return _create_run(spark, output_dir).write(STARTS_PER_STATE, starts_df)


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of both sorted count reports."""
    return counts.preview_count_reports(_read_enriched(spark, data_dir))


def enriched_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the enriched records as a SQL view and query a duration histogram per state."""
    views.publish_views(*read_tables(spark, data_dir, "board_records", "area_codes"))
    return views.query_duration_histogram(spark)


def analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all three reports from a records file and a CSV lookup, and return their summary."""
    records_path = scratch_path(spark, "record-files")
    lookup_path = scratch_path(spark, "lookup")
    write_lines(read_table(spark, data_dir, "record_lines"), records_path)
    write_lines(read_table(spark, data_dir, "area_code_lines"), lookup_path)
    run = _create_run(spark, output_dir)
    return analysis.analyse_files(spark, records_path, lookup_path, run).summary()


def analysis_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure in a run's second report, resume the run and count its lines per year."""
    enriched_df = _read_enriched(spark, data_dir)
    root = scratch_path(spark, "reports")
    failed_run = ReportRun(spark, root, on_written=fail_on_call(2))
    with suppress(InjectedFailure):
        analysis.write_reports(enriched_df, failed_run)
    resumed_run = ReportRun(spark, root, failed_run.run_id, resume=True)
    return analysis.write_reports(enriched_df, resumed_run).lines_per_year()


def report_chart_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each stored report file as a JSON array for charting."""
    lines_df = read_table(spark, data_dir, "report_lines")
    return charts.export_charts(lines_df, output_path(spark, output_dir, "charts"))


def export_report_by_path(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted enriched report, export it by path as a JSON array and read it back."""
    enriched_df = _read_enriched(spark, data_dir)
    run = _create_run(spark, output_dir)
    partitioned_df = enriched_df.repartitionByRange(
        max(2, get_shuffle_partitions(enriched_df)), "record_id"
    )
    report_df = run.write(ENRICHED, partitioned_df.sortWithinPartitions("record_id"))
    export_dir = output_path(spark, output_dir, "array")
    exports.export_report(spark, (run.folder / ENRICHED.name).path, export_dir)
    return from_json_keys(
        exports.read_array(spark, export_dir, to_json_keys(report_df).schema)
    )


def report_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in yearly counts between consecutive report runs."""
    return drift.compute_yearly_drift(read_table(spark, data_dir, "report_lines"))


def listings_to_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from downloaded listings to chart files."""
    pipeline = ChartPipeline(
        spark, data_dir, output_path(spark, output_dir, "chart_build")
    )
    pipeline.run()
    return pipeline.starts_with_durations()


def _read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(*read_tables(spark, data_dir, "board_records", "area_codes"))


def _create_run(spark: SparkSession, output_dir: str | None) -> ReportRun:
    return ReportRun(spark, output_path(spark, output_dir, "reports"))
