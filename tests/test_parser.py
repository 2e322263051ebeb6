"""Tests for parsing listings into records: format rules, round trips and the record store."""

import random
import re

import pytest
from pyspark.sql import functions as F

from baudbook.plans.listings import queries
from baudbook.plans.listings.batches import RecordStore
from baudbook.plans.listings.parser import (
    extract_field_assignments,
    index_blocks,
    parse_lines,
)
from baudbook.plans.listings.patterns import LISTING_PATTERNS, FieldPattern
from baudbook.plans.listings.salvage import salvage_records
from baudbook.schema import RECORD_FIELDS
from baudbook.sources.tables import read_table
from baudbook.storage.drills import InjectedFailure, fail_on_call
from tests.builders import (
    SEPARATOR_LINE,
    make_listing_df,
    list_part_files,
    table,
    read_output_objects,
)
from tests.comparison import assert_rows

HEADER_LINE = " 512-555-0001 | Ferry"
BOARD = {"phone": "512-555-0001", "name": "Ferry"}

CASES = {
    "several patterns match one line": (
        [" 512-555-0001 | Old (1991)", SEPARATOR_LINE],
        [BOARD | {"name": "Old (1991)", "start_year": "1991"}],
    ),
    "a phone in column 0 is not seen": ([HEADER_LINE.lstrip(), SEPARATOR_LINE], []),
    "a name begins after the last bar": (
        [" 512-555-0001 | A | Ferry", SEPARATOR_LINE],
        [BOARD],
    ),
    "a city may hold commas": (
        [HEADER_LINE, " | St. Louis, Mo, MO (1990)", SEPARATOR_LINE],
        [BOARD | {"city": "St. Louis, Mo", "state": "MO", "start_year": "1990"}],
    ),
    "a blank after the years hides the line": (
        [HEADER_LINE, " | Ames, IA (1990) ", SEPARATOR_LINE],
        [BOARD],
    ),
    "a blank value is empty": (
        [HEADER_LINE, "SYSOP | \t", "SOFTWARE |", SEPARATOR_LINE],
        [BOARD | {"sysop": ""}],
    ),
    "a later start leaves an earlier end": (
        [HEADER_LINE, "(1990-1992)", "(1995)", SEPARATOR_LINE],
        [BOARD | {"start_year": "1995", "end_year": "1992"}],
    ),
    "the last phone wins": (
        [" 512-555-0009 | Lost", HEADER_LINE, SEPARATOR_LINE],
        [BOARD],
    ),
    "a separator must be exact": (
        [HEADER_LINE, SEPARATOR_LINE + "-", SEPARATOR_LINE + " ", SEPARATOR_LINE[1:]],
        [],
    ),
    "nothing passes a separator": (
        ["SYSOP | Ann", SEPARATOR_LINE, SEPARATOR_LINE, HEADER_LINE, SEPARATOR_LINE],
        [BOARD],
    ),
    "repeats are kept and the tail is not": (
        [HEADER_LINE, SEPARATOR_LINE, HEADER_LINE, SEPARATOR_LINE, HEADER_LINE],
        [BOARD, BOARD],
    ),
    "a dot does not match a line separator": (
        [HEADER_LINE, "SYSOP | A\u2028B", SEPARATOR_LINE],
        [BOARD],
    ),
}


@pytest.fixture(scope="module")
def parsed_cases(spark):
    """Parse all cases in one batch, treating each case as a separate file."""
    case_names = list(CASES)
    rows = [
        (file_id, line_no, line)
        for file_id, name in enumerate(case_names)
        for line_no, line in enumerate(CASES[name][0])
    ]
    records_by_case = {name: [] for name in case_names}
    for row in parse_lines(table(spark, "listing_lines", rows)).collect():
        fields = {
            field: row[field] for field in RECORD_FIELDS if row[field] is not None
        }
        records_by_case[case_names[row.file_id]].append(fields)
    return records_by_case


@pytest.mark.parametrize("name", CASES)
def test_format_rule(parsed_cases, name):
    assert parsed_cases[name] == CASES[name][1]


def test_large_shuffled_file_round_trip(spark):
    rng, lines, expected = random.Random(6), [], []
    for number in range(15_000):
        phone = f"512-{number // 100:03d}-{number % 100:04d}"
        sysop = rng.choice([None, "Émile"])
        lines += [f" {phone} | Board {number}", "   | Austin, TX (1990-1994)"]
        lines += [
            f"  SYSOP | {sysop}" if sysop else "a remark",
            *[""] * rng.randrange(2),
            SEPARATOR_LINE,
        ]
        fields = ("Austin", "TX", "1994", "1990", f"Board {number}", phone, None, sysop)
        expected.append((1, len(lines), *fields))
    shuffled_df = make_listing_df(spark, *lines).repartition(5, F.xxhash64("line_no"))
    assert_rows(parse_lines(shuffled_df), expected)
    blocks_df = index_blocks(shuffled_df).select("block_no", "last_line")
    assert_rows(blocks_df, [(number, row[1]) for number, row in enumerate(expected, 1)])


def test_prefilters_keep_all_matching_lines(spark):
    rng = random.Random(9)
    prefixes = ["", " 512-555-0001", "-512-555-0001", "𝔸512-555-0001", " 512-555-000１"]
    tokens = ["| ", " | ", ", TX ", ", ", "SYSOP ", "SOFTWARE ", "é", "\t", "(1990)"]
    suffixes = ["", " ", ")", "(1990)", "(1990-1994)"]
    lines = [
        "".join([rng.choice(prefixes), *rng.choices(tokens, k=5), rng.choice(suffixes)])
        for _ in range(3_000)
    ]
    expected = [
        (1, line_no, field, value.strip(" \t"))
        for line_no, line in enumerate(lines, 1)
        for pattern in LISTING_PATTERNS
        if (match := re.fullmatch(pattern.regex, line, re.ASCII))
        for field, value in zip(pattern.fields, match.groups())
    ]
    assert {row[2] for row in expected} == set(RECORD_FIELDS)
    assert_rows(extract_field_assignments(make_listing_df(spark, *lines)), expected)


def test_custom_pattern_adds_fields_and_overrides_earlier_patterns(spark):
    patterns = [
        *LISTING_PATTERNS,
        FieldPattern(r".*\| (.*) at (\d+) baud", ("name", "speed")),
    ]
    lines_df = make_listing_df(
        spark, " 512-555-0001 | Ferry at 2400 baud", SEPARATOR_LINE
    )
    assignments_df = extract_field_assignments(lines_df, patterns).select(
        "field_name", "field_value"
    )
    assert_rows(assignments_df, (BOARD | {"speed": "2400"}).items())
    assert_rows(
        parse_lines(lines_df, patterns=patterns).select("name", "speed"),
        [("Ferry", "2400")],
    )


def test_rerun_appends_records_and_writes_null_fields(spark, awkward_dir, tmp_path):
    count = queries.parse_listings(spark, awkward_dir, str(tmp_path)).count()
    files_before_rerun = list_part_files(tmp_path)
    queries.parse_listings(spark, awkward_dir, str(tmp_path))
    keys = ["city", "state", "end", "start", "name", "phone", "software", "sysop"]
    assert [list(record) for record in read_output_objects(tmp_path)] == [
        keys
    ] * 2 * count
    assert files_before_rerun.items() < list_part_files(tmp_path).items()


@pytest.mark.parametrize("stop", [1, 3])
def test_store_resumes_after_failure_without_duplicates(
    spark, awkward_dir, tmp_path, stop
):
    lines_df = read_table(spark, awkward_dir, "listing_lines")
    with pytest.raises(InjectedFailure):
        RecordStore(spark, str(tmp_path)).add(
            lines_df, batches=3, on_written=fail_on_call(stop)
        )
    files_before_restart = list_part_files(tmp_path / "records")
    store = RecordStore(spark, str(tmp_path))
    store.add(lines_df, batches=5)
    assert_rows(store.records(), parse_lines(lines_df).collect())
    assert files_before_restart.items() <= list_part_files(tmp_path / "records").items()

    files_after_restart = list_part_files(tmp_path)
    store.add(lines_df)
    assert list_part_files(tmp_path) == files_after_restart


def test_store_ingests_only_new_files(spark, tmp_path):
    initial_df = make_listing_df(spark, HEADER_LINE, SEPARATOR_LINE)
    store = RecordStore(spark, str(tmp_path))
    store.add(initial_df, batches=1)
    store.add(initial_df.union(initial_df.withColumn("file_id", F.lit(0))), batches=1)
    assert_rows(store.summary(), [(0, 2, 1, 1), (1, 2, 1, 1)])


def test_salvage_recovers_records_dropped_by_strict_parser(spark):
    lines_df = make_listing_df(
        spark,
        " 512-555-0002 | No Separator",
        "              | Austin, TX (1990) ",
        HEADER_LINE,
        SEPARATOR_LINE,
        "512.555.0003 | Column Zero",
        SEPARATOR_LINE + "-",
        "        SYSOP | Nobody's",
        " 512-555-0004 | Cut Off",
    )
    assert_rows(
        salvage_records(lines_df).select(
            "phone_line", "phone", "name", "city", "sysop"
        ),
        [
            (1, "512-555-0002", "No Separator", "Austin", None),
            (5, "512-555-0003", "Column Zero", None, None),
            (8, "512-555-0004", "Cut Off", None, None),
        ],
    )


def test_salvage_keeps_boards_sharing_phone_with_parsed_record(spark):
    lines_df = make_listing_df(
        spark,
        " 512-555-0001 | Earlier",
        HEADER_LINE,
        SEPARATOR_LINE,
        "*512-555-0003 | In The Tail",
    )
    recovered_df = salvage_records(lines_df).select("phone_line", "phone", "name")
    assert_rows(
        recovered_df,
        [(1, "512-555-0001", "Earlier"), (4, "512-555-0003", "In The Tail")],
    )
