"""Field recovery accuracy, measured on parseable lines that are held out and then corrupted."""

import pytest
from pyspark.sql import functions as F

from baudbook.plans.listings.parser import extract_field_assignments
from baudbook.plans.listings.recovery import recover_fields
from baudbook.sources.tables import read_table
from tests.builders import make_listing_df, table
from tests.comparison import assert_rows

KEY_COLUMNS = ["file_id", "line_no", "field_name", "field_value"]

# Synthetic lines that resemble fields but must not be recovered.
DISTRACTOR_LINES = [
    "              | voice line is 512-555-0001",
    "              | open late, slow modem, busy at night, on weekends closed",
    "Dial-up boards of area 1994",
]


@pytest.fixture(scope="module")
def trial(spark, sample_dir):
    """Return the expected fields of the corrupted lines, and all recovered fields."""
    lines_df = read_table(spark, sample_dir, "listing_lines")
    parsed_df = extract_field_assignments(lines_df).filter(
        "field_name IN ('phone', 'city')"
    )
    held_out_df = lines_df.join(parsed_df, KEY_COLUMNS[:2], "left_semi").filter(
        "line_no % 7 = 0"
    )
    # Synthetic corruption to break the parser's patterns: dotted phones and a space after the years.
    dotted_line = F.regexp_replace("line", r"^.(\d{3})-(\d{3})-", "$1.$2.")
    corrupted_df = held_out_df.withColumn("line", F.concat(dotted_line, F.lit(" ")))
    corrupted_df = corrupted_df.withColumn("file_id", -F.col("file_id"))
    distractors_df = table(
        spark,
        "listing_lines",
        [(0, n, line) for n, line in enumerate(DISTRACTOR_LINES)],
    )
    recovered_df = recover_fields(
        lines_df.filter("line_no % 7 != 0").union(corrupted_df).union(distractors_df)
    )
    expected_df = extract_field_assignments(
        held_out_df.withColumn("file_id", -F.col("file_id"))
    )
    return (
        set(expected_df.filter("field_name != 'name'").collect()),
        recovered_df.collect(),
    )


def test_recovers_corrupted_fields_with_high_recall_and_precision(trial):
    expected, recovered = trial
    actual = {row[:4] for row in recovered if row.file_id < 0}
    assert len(expected) > 2_000
    assert len(actual & expected) >= 0.97 * len(expected)
    assert len(actual & expected) >= 0.995 * len(actual)


def test_recovers_no_fields_from_distractor_lines(trial):
    assert [row for row in trial[1] if row.file_id == 0] == []


def test_keeps_best_candidate_when_line_has_several(spark):
    lines_df = make_listing_df(
        spark, *["| Austin, TX (1990)"] * 9, "| Austin, TX (1990-1994) 2400 baud, ok"
    )
    expected = {
        "city": "Austin",
        "state": "TX",
        "start_year": "1990",
        "end_year": "1994",
    }
    assert_rows(
        recover_fields(lines_df).select("field_name", "field_value"), expected.items()
    )


def test_skips_fields_already_extracted_by_parser(spark, awkward_dir, at_scale):
    lines_df = read_table(spark, awkward_dir, "listing_lines")
    recovered_df = recover_fields(lines_df)
    assert recovered_df.join(
        extract_field_assignments(lines_df), KEY_COLUMNS[:3]
    ).isEmpty()
    assert "512-555-0006" in {row.field_value for row in recovered_df.collect()}
    assert recovered_df.filter("confidence NOT BETWEEN 0 AND 1").isEmpty()
