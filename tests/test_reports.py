"""Output files, views and console previews produced by report runs."""

import json

import pytest

from baudbook.plans.reports import views
from baudbook.plans.reports.analysis import write_reports
from baudbook.plans.reports.charts import export_charts
from baudbook.plans.reports.enrichment import enrich
from baudbook.plans.reports.stages import ChartPipeline
from baudbook.plans.trends.queries import starts_chart_series
from baudbook.sinks.reports import STARTS_PER_YEAR, ReportRun
from baudbook.storage.drills import InjectedFailure, fail_on_call
from tests.builders import lookup, list_part_files, records, table, read_output_objects
from tests.comparison import assert_rows

YEARS = [str(year) for year in range(1940, 2000)]


@pytest.fixture(scope="module")
def boards(spark):
    return records(
        spark,
        {"phone": "515-555-0001", "state": "TX", "start_year": "94", "end_year": "96"},
        {"phone": "515-555-0002"},
        {"phone": "999-555-0003", "start_year": "1990"},
        *[{"phone": "512-555-0004", "start_year": year} for year in reversed(YEARS)],
    )


def test_run_writes_three_reports_and_previews_two(spark, boards, tmp_path, capsys):
    write_reports(
        enrich(boards, lookup(spark)), ReportRun(spark, str(tmp_path), run_id=7)
    )

    enriched = {
        row.pop("record_id"): row
        for row in read_output_objects(tmp_path / "7/enriched")
    }
    iowa_fields = {"area_code": "515", "state_code": "IA"}
    year_fields = {"start": "94", "end": "96", "duration": 2}
    assert enriched[1] == iowa_fields | year_fields | {
        "phone": "515-555-0001",
        "state": "TX",
    }
    assert enriched[2] == iowa_fields | {"phone": "515-555-0002", "duration": 1}
    assert 3 not in enriched

    starts = [*[(year, "TX") for year in YEARS], ("94", "IA")]
    per_year_dir = tmp_path / "7/starts_per_year"
    per_state_dir = tmp_path / "7/starts_per_year_per_state"
    assert read_output_objects(per_year_dir) == [
        {"start": year, "count": 1} for year, _ in starts
    ]
    assert read_output_objects(per_state_dir) == [
        {"start": year, "state_code": state, "count": 1} for year, state in starts
    ]
    assert (
        len(list_part_files(per_year_dir)) == len(list_part_files(per_state_dir)) == 1
    )

    previewed_years = [
        line[1:5]
        for line in capsys.readouterr().out.split("\n")
        if line.startswith("|19")
    ]
    assert previewed_years == YEARS[:50] + YEARS[:20]


def test_run_fails_fast_if_report_folder_exists(spark, boards, tmp_path):
    (tmp_path / "7/starts_per_year_per_state").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        write_reports(
            enrich(boards, lookup(spark)), ReportRun(spark, str(tmp_path), run_id=7)
        )
    assert not list_part_files(tmp_path)


def test_resumed_run_reuses_completed_output_for_remaining_reports(
    spark, boards, tmp_path
):
    failing_run = ReportRun(spark, str(tmp_path), run_id=7, on_written=fail_on_call(2))
    with pytest.raises(InjectedFailure):
        write_reports(enrich(boards, lookup(spark)), failing_run)
    with pytest.raises(FileNotFoundError):
        failing_run.read(STARTS_PER_YEAR, "start string")
    completed_files = list_part_files(tmp_path / "7/enriched")

    doubled_df = enrich(boards.union(boards), lookup(spark))
    reports = write_reports(
        doubled_df, ReportRun(spark, str(tmp_path), run_id=7, resume=True)
    )
    assert list_part_files(tmp_path / "7/enriched") == completed_files
    assert_rows(reports.per_year, [(year, 1) for year in [*YEARS, "94"]])


def test_other_sessions_can_read_the_views(spark, boards):
    views.publish_views(boards, lookup(spark))
    other_session = spark.newSession()
    assert_rows(
        other_session.table("global_temp.area_states"), [("512", "TX"), ("515", "IA")]
    )
    views.register_duration_function(other_session)
    durations_df = other_session.sql(
        "SELECT duration, board_duration(start_year, end_year) FROM global_temp.boards "
        "WHERE state_code = 'IA'"
    )
    assert_rows(durations_df, [(1, 1), (2, 2)])


def test_chart_export_skips_malformed_reports(spark, tmp_path):
    lines = [
        (1, "long", line_no, f'{{"count":{line_no}}}') for line_no in range(10_000)
    ]
    # The truncated line is synthetic.
    lines += [(1, "cut", 1, "{}"), (1, "cut", 9_000, '{"cou')]
    export_charts(table(spark, "report_lines", lines), str(tmp_path / "charts"))
    charts = {
        path.name: json.loads(path.read_text())
        for path in tmp_path.glob("charts/*.json")
    }
    assert charts == {
        "1-long.json": [{"count": line_no} for line_no in reversed(range(10_000))]
    }


def test_chart_series_are_written_as_single_json_array(spark, awkward_dir, tmp_path):
    series_df = starts_chart_series(spark, awkward_dir, str(tmp_path))
    written_series = json.loads((tmp_path / "chart_series/series.json").read_text())
    assert_rows(series_df, [state_series.values() for state_series in written_series])


def test_pipeline_rejects_unknown_stage_and_missing_upstream_output(
    spark, awkward_dir, tmp_path
):
    pipeline = ChartPipeline(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError):
        pipeline.run("publish")
    for stage in ("report", "export"):
        with pytest.raises(FileNotFoundError):
            pipeline.run(stage)
    assert not list(tmp_path.iterdir())


def test_enriched_report_has_one_line_per_record(spark, tmp_path):
    boards_df = records(spark, *[{"phone": "512-555-0001", "start_year": "1990"}] * 3)
    reports = write_reports(
        enrich(boards_df, lookup(spark)), ReportRun(spark, str(tmp_path))
    )
    line_counts = {"enriched": 3, "starts_per_year": 1, "starts_per_year_per_state": 1}
    assert_rows(
        reports.lines_per_year(),
        [(name, "1990", n, 3) for name, n in line_counts.items()],
    )
