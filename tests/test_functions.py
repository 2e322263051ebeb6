"""Table-driven tests for column expressions."""

from datetime import date

from pyspark.sql import functions as F

from baudbook.functions import boards, text, times, urls, years
from baudbook.functions.csv_text import csv_fields
from baudbook.functions.json_text import parse_object
from tests.builders import at, make_df
from tests.comparison import assert_rows


def assert_cases(spark, column_fn, cases, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert_rows(input_df.select("value", column_fn("value")), cases.items())


def test_duration(spark):
    cases = [
        ("1990", "1994", 4),
        ("1995", "1995", 0),
        ("1995", "1990", -5),
        ("1991", None, 1),
        (None, None, 1),
        ("1995", "present", 1),
        ("1995", "1996.0", 1),
        ("1995", "1234567890", 1),
        (None, "1999", None),
        ("199?", "1999", None),
        (" 1994\t", "+1996\n", 2),
        ("-999999999", "999999999", 1999999998),
    ]
    spans_df = make_df(spark, "start_year string, end_year string", cases)
    assert_rows(spans_df.select("*", years.duration()), cases)


def test_valid_year_requires_exactly_four_ascii_digits(spark):
    invalid = dict.fromkeys([None, "", "94", " 1994", "1994\n", "+994", "１９９４"])
    assert_cases(spark, years.valid_year, {"1994": 1994, "0007": 7, **invalid})


def test_area_code_is_untrimmed(spark):
    cases = {"042-555-0001": "042", " 512-555": " 51", "51": "51", "": "", None: None}
    assert_cases(spark, boards.area_code, cases)


def test_standard_phone(spark):
    formats = ["(512) 555-0001", "1-512-555-0001", " 5125550001 ", "512.555.0001"]
    cases = dict.fromkeys(formats, "512-555-0001") | dict.fromkeys(
        ["512-555-????", "51", None]
    )
    assert_cases(spark, boards.standard_phone, cases)


def test_product_strips_only_trailing_version(spark):
    cases = {
        " WWIV v4.2 ": "wwiv",
        "Opus 1 2": "opus 1",
        "Opus 1.": "opus 1.",
        "2.5": "2.5",
    }
    long_version = "X 1" + ".1" * 20_000
    assert_cases(spark, boards.product, {**cases, " ": None, long_version: "x"})


def test_persons(spark):
    assert_cases(
        spark, boards.persons, {"Bo, ANN ,,bo": ["bo", "ann"], " ": [], None: None}
    )


def test_fold_trims_control_characters_but_keeps_non_breaking_spaces(spark):
    assert_cases(
        spark, text.fold, {"\x00\t Ünï  X\x1f": "ünï  x", "\xa0A": "\xa0a", None: None}
    )


def test_trigrams_use_unicode_code_points(spark):
    assert_cases(
        spark, text.trigrams, {"aaaa": ["aaa"], "a𝔸\nb": ["a𝔸\n", "𝔸\nb"], "ab": []}
    )


def test_digest_avoids_concatenation_collisions(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("ab", "null"),
        ('a","b', None),
    ]
    pairs_df = make_df(spark, "left string, right string", rows)
    assert pairs_df.select(text.digest("left", "right")).distinct().count() == len(rows)


def test_csv_fields(spark):
    cases = {
        "042,TX": ["042", "TX"],
        ' 042 ,"A, ""B""",': [" 042 ", 'A, "B"', ""],
        '5" disk,TX': ['5" disk', "TX"],
        "": [""],
    }
    assert_cases(spark, csv_fields, cases)


def test_parse_object_requires_exactly_one_json_object(spark):
    # The malformed lines are synthetic.
    invalid = [
        '{"a":1} more',
        '{"a":1},{}',
        '{"a":"x"',
        '{"a":1,}',
        "{'a':1}",
        "null",
        "7",
        "",
    ]
    valid = {
        ' {"a": "x", "b": [{}]} ': ("x",),
        '{"a":1994}': ("1994",),
        '{"A":"x"}': (None,),
    }
    assert_cases(
        spark,
        lambda line: parse_object(line, "a string"),
        valid | dict.fromkeys(invalid),
    )


def test_utc_day_uses_utc_date_boundaries(spark):
    cases = {at(microseconds=-1): date(2024, 6, 30), at(hours=23): date(2024, 7, 1)}
    assert_cases(spark, times.utc_day, cases, "timestamp")


def test_extracts_url_components(spark):
    def extract_components(url):
        return F.array(urls.directory(url), urls.origin(url), urls.host(url))

    cases = {
        "http://A.example/x/y": [
            "http://A.example/x/",
            "http://A.example",
            "A.example",
        ],
        "x?to=ftp://b.example": ["x?to=ftp://", None, "b.example"],
        "plain": ["", None, None],
    }
    assert_cases(spark, extract_components, cases)


def test_escape_path_encodes_unsafe_paths_reversibly(spark):
    cases = {
        "crawl-1/042.txt": "crawl-1/042.txt",
        "_a/.b c+d:%20é.gz": "_a/.b c+d:%20é.gz",
        "../a": "%escaped/2E2E2F61/file",
        "/x//y": "%escaped/2F782F2F79/file",
        "": "%escaped/file",
        "é" * 150: f"%escaped/{('C3A9' * 50 + '/') * 3}file",
        "%escaped/file": f"%escaped/{b'%escaped/file'.hex().upper()}/file",
    }
    assert_cases(spark, urls.escape_path, cases)
    round_trip = {path: path for path in cases}
    assert_cases(
        spark, lambda path: urls.unescape_path(urls.escape_path(path)), round_trip
    )
