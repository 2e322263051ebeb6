"""Change detection and incremental refresh across successive downloads of a listing."""

import pytest

from baudbook.plans.crawl import changes
from baudbook.plans.listings import refresh
from baudbook.plans.listings.parser import parse_lines
from tests.builders import SEPARATOR_LINE, at, table
from tests.comparison import assert_rows

FILES = {
    1: [
        " 512-555-0001 | Ferry",
        SEPARATOR_LINE,
        " 512-555-0002 | Loft",
        SEPARATOR_LINE,
    ],
    2: [
        " 512-555-0003 | Porch",
        SEPARATOR_LINE,
        " 512-555-0001 | Ferry II",
        "SYSOP | Ann",
        SEPARATOR_LINE,
    ],
    3: [" 515-555-0004 | Anchor", SEPARATOR_LINE],
}


@pytest.fixture
def lines(spark):
    rows = [
        (file_id, *line)
        for file_id, texts in FILES.items()
        for line in enumerate(texts, 1)
    ]
    return table(spark, "listing_lines", rows)


@pytest.fixture
def parsed_files(monkeypatch):
    """Spy on the parser and return a list that records the file IDs passed to each call."""
    calls = []

    def parse_lines_spy(lines):
        calls.append({row.file_id for row in lines.collect()})
        return parse_lines(lines)

    for module in (changes, refresh):
        monkeypatch.setattr(module, "parse_lines", parse_lines_spy)
    return calls


def downloads(spark, *attempts):
    rows = [
        (file_id, None, url, at(days=day), status)
        for file_id, url, day, status in attempts
    ]
    return table(spark, "downloads", rows)


def test_change_detection_parses_only_compared_files(spark, lines, parsed_files):
    downloads_df = downloads(
        spark, (1, "a", 0, 200), (9, "a", 1, 404), (2, "a", 2, 200), (3, "b", 0, 200)
    )
    expected = [
        (2, "512-555-0001", 1, "changed", ["name", "sysop"]),
        (2, "512-555-0002", 1, "removed", []),
        (2, "512-555-0003", 1, "added", []),
    ]
    assert_rows(changes.find_changed_boards(downloads_df, lines), expected)
    assert parsed_files == [{1, 2}]


def test_refresh_replaces_listing_only_with_newer_file(
    spark, tmp_path, lines, parsed_files
):
    store = refresh.ListingRecordStore(spark, str(tmp_path))

    def refresh_and_get_names(batch, *attempts):
        store.refresh(batch, downloads(spark, *attempts), lines)
        return sorted(row.name for row in store.read().collect())

    assert refresh_and_get_names("one", (1, "a", 0, 200), (8, "b", 5, 200)) == [
        "Ferry",
        "Loft",
    ]
    for _ in range(2):
        assert refresh_and_get_names("two", (2, "a", 0, 200), (3, "b", 4, 200)) == [
            "Ferry II",
            "Porch",
        ]
    assert refresh_and_get_names("three", (7, "a", 1, 200), (3, "b", 6, 404)) == []
    assert parsed_files == [{1}, {2}, set()]
