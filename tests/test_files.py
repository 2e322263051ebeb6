"""Tests for readers and writers using files on disk."""

import pytest
from pyspark.errors import PythonException

from baudbook.plans.crawl import queries as crawl
from baudbook.plans.records import queries as record_queries
from baudbook.schema import RECORD_FIELDS
from baudbook.sinks.files import write_files
from baudbook.sinks.records import append_records
from baudbook.sinks.tables import write_lookup
from baudbook.sources.lookup import read_lookup
from baudbook.sources.records import read_records
from baudbook.sources.tables import read_table
from baudbook.sources.text_files import read_lines
from tests.builders import (
    make_df,
    lookup,
    records,
    read_output_lines,
    read_output_objects,
)
from tests.comparison import assert_rows


@pytest.mark.parametrize("split_bytes", [1, 701, 10**6])
def test_read_lines_is_independent_of_file_name_and_split_size(
    spark, tmp_path, split_bytes
):
    lines = [
        f"line {number} \x85\x0c" if number % 9 else "" for number in range(1, 400)
    ] + ["é"]
    files = {
        "unix.txt": ("UTF-8", b"\xef\xbb\xbf" + "\n".join(lines).encode() + b"\n"),
        "old [1]/dos 1%.txt": ("ISO-8859-1", "\r\n".join(lines).encode("latin-1")),
        "mac.txt": ("UTF-8", "\r".join(lines).encode()),
    }
    for name in ("_a.txt", ".a.txt", "plain.gz", "é" * 100, "a:b"):
        files[name] = files["unix.txt"]
    (tmp_path / "old [1]").mkdir()
    (tmp_path / "empty.txt").touch()
    for name, (_, content) in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (name, line_no, line, charset)
        for name, (charset, _) in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    (tmp_path / "marked.txt").write_bytes(b"\xef\xbb\xbfa\n\xe9")
    (tmp_path / "twice.txt").write_text("\ufeffa\n\ufeff", encoding="utf-8")
    expected += [
        ("marked.txt", 1, "ï»¿a", "ISO-8859-1"),
        ("marked.txt", 2, "é", "ISO-8859-1"),
    ]
    expected += [("twice.txt", 1, "a", "UTF-8"), ("twice.txt", 2, "\ufeff", "UTF-8")]
    assert_rows(read_lines(spark, str(tmp_path), split_bytes), expected)


def test_reads_line_spanning_multiple_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_bytes(b"a\r\n" + b"x" * 300_000 + b"\r\nz")
    lines_df = read_lines(spark, str(tmp_path / "long.txt"), split_bytes=70_000)
    assert_rows(
        lines_df.selectExpr("line_no", "length(line)"), [(1, 1), (2, 300_000), (3, 1)]
    )


def test_read_records_applies_fixed_schema(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        '{"start":1994,"other":1,"duration":2}',
        '{"start":"","duration":1.5}',
        " ",
        '{"sta',
    ]
    (tmp_path / "records.json").write_text("\n".join(lines))
    records_df = read_records(spark, str(tmp_path / "records.json"))
    assert records_df.columns == [*RECORD_FIELDS, "duration"]
    assert_rows(
        records_df.select("start_year", "duration"),
        [("1994", 2), ("", None), (None, None)],
    )


def test_records_round_trip(spark, tmp_path):
    values = [None, "", " 007 ", 'quote " and \\', "\x00\r\n\u2028", "𝔸é"]
    input_df = records(
        spark, *[dict.fromkeys(RECORD_FIELDS, value) for value in values]
    )
    append_records(input_df, str(tmp_path))
    result_df = read_records(spark, str(tmp_path)).select(*RECORD_FIELDS)
    assert_rows(result_df, [(value,) * 8 for value in values])


def test_lookup_round_trip(spark, tmp_path):
    states = {"007": " tx ", "042": 'St. "Kitts", Upper', "800": "A & B\\"}
    write_lookup(lookup(spark, states), str(tmp_path / "lookup"))
    assert_rows(read_lookup(spark, str(tmp_path / "lookup")), states.items())


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, "file_path string, file_bytes binary", [("../outside", b"x")]
    )
    with pytest.raises(PythonException, match="does not lie inside"):
        write_files(files_df, str(tmp_path / "files"))
    assert [path.name for path in tmp_path.rglob("*")] == ["files"]


def test_each_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    validated_df = record_queries.quarantine_record_lines(
        spark, awkward_dir, str(tmp_path)
    )
    lines = (
        read_table(spark, awkward_dir, "record_lines")
        .join(validated_df, "line_id")
        .collect()
    )
    accepted = sorted(row.line for row in lines if row.verdict == "ok")
    assert accepted and sorted(read_output_lines(tmp_path / "accepted")) == accepted
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(quarantined_df, [row for row in lines if row.verdict != "ok"])


def test_writes_download_manifest_and_retry_list(spark, awkward_dir, tmp_path):
    manifest_df = crawl.download_manifest(spark, awkward_dir, str(tmp_path))
    assert_rows(
        manifest_df,
        [row.values() for row in read_output_objects(tmp_path / "manifest")],
    )
    reconciled_df = crawl.download_reconciliation(spark, awkward_dir, str(tmp_path))
    retries = [row.values() for row in read_output_objects(tmp_path / "retry_list")]
    assert_rows(reconciled_df.filter("outcome IN ('missing', 'failed')"), retries)
