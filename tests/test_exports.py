"""Tests for exporting stored reports as JSON arrays. The corrupt reports are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from baudbook.cli import main
from baudbook.plans.reports.exports import (
    CorruptReportError,
    export_report,
    export_runs,
    read_array,
)
from tests.comparison import assert_rows


def write_report(report_dir, *parts, finished=True):
    report_dir.mkdir(parents=True)
    for part_no, lines in enumerate(parts):
        (report_dir / f"part-{part_no:05d}.json").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    if finished:
        (report_dir / "_SUCCESS").touch()
    return str(report_dir)


def make_count_lines(*counts):
    return [json.dumps({"count": count}) for count in counts]


@pytest.mark.parametrize(("document_bytes", "files"), [(10**9, 1), (0, 3)])
def test_row_order_is_consistent_in_single_and_multipart_exports(
    spark, tmp_path, document_bytes, files
):
    report_dir = write_report(
        tmp_path / "any name",
        make_count_lines(0, 1),
        [],
        make_count_lines(*range(2, 40_000)),
    )
    export_report(spark, report_dir, str(tmp_path / "out"), document_bytes)
    chunks = [path.read_text() for path in sorted(tmp_path.glob("out/array.json*"))]
    assert len(chunks) == files
    assert json.loads("".join(chunks)) == [
        {"count": n} for n in reversed(range(40_000))
    ]
    exported_df = read_array(
        spark, str(tmp_path / "out"), StructType.fromDDL("count int")
    )
    assert sorted(exported_df.collect()) == list(enumerate(reversed(range(40_000)), 1))


def test_exports_single_file_regardless_of_name(spark, tmp_path):
    (tmp_path / "_mine.txt").write_text('{"a": [1]}\r\n{"b":null}')
    assert (
        main(["export-report", str(tmp_path / "_mine.txt"), str(tmp_path / "out")]) == 0
    )
    assert (tmp_path / "out/array.json").read_text() == '[{"b":null},{"a": [1]}]'


def test_corrupt_or_incomplete_report_raises_without_writing_output(spark, tmp_path):
    with pytest.raises(CorruptReportError):
        export_report(
            spark, write_report(tmp_path / "a", ["{}", '{"cou']), str(tmp_path / "out")
        )
    incomplete_dir = write_report(tmp_path / "b", ["{}"], finished=False)
    with pytest.raises(FileNotFoundError):
        export_report(spark, incomplete_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_export_runs_writes_valid_reports_and_flags_failures(spark, tmp_path):
    write_report(tmp_path / "runs/1/custom", make_count_lines(1), make_count_lines(2))
    write_report(tmp_path / "runs/1/empty", [])
    write_report(tmp_path / "runs/1/_set_aside/0/custom", make_count_lines(9))
    write_report(tmp_path / "runs/2/unfinished", make_count_lines(3), finished=False)
    write_report(tmp_path / "runs/2/damaged", ["{}", ""])
    status_df = export_runs(spark, str(tmp_path / "runs"), str(tmp_path / "out"))
    assert_rows(
        status_df.filter("failed"),
        [("2-unfinished", 1, 0, True), ("2-damaged", 2, 1, True)],
    )
    exports = {
        path.name: json.loads(path.read_text()) for path in tmp_path.glob("out/*.json")
    }
    assert exports == {
        "1-custom.json": [{"count": 2}, {"count": 1}],
        "1-empty.json": [],
    }
