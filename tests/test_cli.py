"""Test the CLI end to end, from raw files to charts."""

import json

import pytest

from baudbook.cli import main
from baudbook.plans.directory.current import CurrentBoards
from baudbook.plans.directory.history import BoardHistory
from baudbook.plans.reports.counts import open_starts_table
from tests.builders import (
    SEPARATOR_LINE,
    make_delivery,
    write_rows,
    read_output_objects,
)

LISTING = [
    " 512-555-0001 | Café Ferry",
    "              | Austin, TX (1990-1994)",
    SEPARATOR_LINE,
    " 515-555-0002 | Anchor",
    "              | (1992)",
    SEPARATOR_LINE,
]


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def lookup_file(tmp_path):
    (tmp_path / "lookup.csv").write_text("512,TX\n515,IA")
    return tmp_path / "lookup.csv"


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "crawl",
        "parse",
        "parse a b",
        "analyse a b",
        "analyse a b c --resume",
        "build x a b",
    ],
)
def test_invalid_arguments_print_usage_and_write_nothing(
    arguments, tmp_path, monkeypatch, capsys
):
    monkeypatch.chdir(tmp_path)
    with pytest.raises(SystemExit, match="2"):
        run(*arguments.split())
    assert capsys.readouterr().err.startswith("usage: baudbook")
    assert not list(tmp_path.iterdir())


def test_parse_analyse_export_end_to_end(spark, tmp_path, lookup_file, capsys):
    downloads, reports, charts = (
        tmp_path / name for name in ("downloads", "reports", "charts")
    )
    downloads.mkdir()
    (downloads / "_512.txt").write_bytes("\r\n".join(LISTING).encode("latin-1"))
    (downloads / "index.html").write_text('<a href="512/512.txt">')
    assert run("parse", downloads) == run("parse", downloads) == 0
    names = sorted(record["name"] for record in read_output_objects(downloads))
    assert names == ["Anchor", "Anchor", "Café Ferry", "Café Ferry"]

    analyse_args = [
        "analyse",
        downloads / "output.json",
        lookup_file,
        reports,
        "--run-id",
        7,
    ]
    assert [run(*analyse_args), run(*analyse_args), run(*analyse_args, "--resume")] == [
        0,
        1,
        0,
    ]
    assert "exists already" in capsys.readouterr().err

    assert run("export", reports, charts) == 0
    chart = json.loads((charts / "7-starts_per_year.json").read_text())
    assert chart == [{"start": "1992", "count": 2}, {"start": "1990", "count": 2}]


def test_saved_crawl_supports_full_ingest_and_standalone_manifest(
    spark, tmp_path, capsys
):
    crawl = tmp_path / "crawl"
    (crawl / "mine").mkdir(parents=True)
    (crawl / "index.html").write_text('<a href="512/512.txt">512.txt</a> 515.txt')
    for name in ("512.txt", ".512.txt", "mine/plain.gz"):
        (crawl / name).write_bytes("\n".join(LISTING).encode())
    for manifest in ("first", "second"):
        assert (
            run(
                "ingest",
                crawl,
                "http://x/",
                tmp_path / manifest,
                "--output-name",
                "mine",
            )
            == 0
        )
        assert (
            capsys.readouterr().out
            == "Files: 1 index, 1 missing, 1 parsed, 2 unlisted\n"
        )
    assert len(read_output_objects(crawl / "mine")) == 2 * 3 * 2
    assert run("manifest", crawl, tmp_path / "alone", "--base-url", "http://x/") == 0
    targets = {
        row["target_url"]: row["mentions"]
        for row in read_output_objects(tmp_path / "alone")
    }
    assert targets == {"http://x/512/512.txt": 2, "http://x/515/515.txt": 1}


def test_reports_missing_input(spark, tmp_path, capsys):
    assert run("parse", tmp_path / "nowhere") == 1
    assert "nowhere" in capsys.readouterr().err


def test_build_stages_can_run_individually(spark, awkward_dir, tmp_path):
    for stage, output_dir in (
        ("parse", "records"),
        ("report", "reports"),
        ("export", "charts"),
    ):
        assert not (tmp_path / output_dir).exists()
        assert run("build", stage, awkward_dir, tmp_path, "--run-id", 7) == 0
    for report in ("starts_per_year", "starts_per_year_per_state"):
        chart = json.loads((tmp_path / f"charts/7/7-{report}.json").read_text())
        assert (
            chart
            and chart == read_output_objects(tmp_path / "reports/7" / report)[::-1]
        )


def test_manifest_accepts_custom_link_pattern(spark, awkward_dir, tmp_path):
    pages_path = f"{awkward_dir}/pages.parquet"
    assert (
        run("manifest", pages_path, tmp_path / "links", "--links", 'HREF="(.*?)"') == 0
    )
    assert [link["target_url"] for link in read_output_objects(tmp_path)] == [
        "HTTP://a.example/no"
    ]


def test_store_stream_and_merge_populate_tables(spark, tmp_path, lookup_file, capsys):
    lines = tmp_path / "lines.parquet"
    feed = tmp_path / "record_feed.parquet/1.parquet"
    write_rows(lines, "listing_lines", [(1, *line) for line in enumerate(LISTING)])
    write_rows(
        feed, "record_feed", [make_delivery(1, phone="512-555-0001", start_year="1990")]
    )
    write_rows(tmp_path / "area_codes.parquet", "area_codes", [("512", "TX")])

    assert run("store", lines, tmp_path / "store", "--batches", 1) == 0
    assert capsys.readouterr().out.startswith("2 records")
    assert run("stream", "starts", tmp_path, tmp_path / "live") == 0
    assert capsys.readouterr().out.startswith("1 rows")
    assert run("merge", "monday", feed, lookup_file, tmp_path / "directory") == 0
    assert CurrentBoards(spark, f"{tmp_path}/directory/boards").read().count() == 1
    assert (
        open_starts_table(spark, f"{tmp_path}/directory/starts/report").read().count()
        == 1
    )
    assert BoardHistory(spark, f"{tmp_path}/directory/history").read().count() == 1


def test_query_writes_report_files_alongside_result(spark, awkward_dir, tmp_path):
    assert run("query", "starts_per_year", awkward_dir, "--output", tmp_path) == 0
    result = spark.read.parquet(str(tmp_path / "starts_per_year.parquet"))
    assert result.count() == len(read_output_objects(tmp_path / "reports")) > 0
