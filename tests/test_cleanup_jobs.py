"""Test field repair, start deduplication and recrawl planning against hand-computed results."""

import math

from baudbook.plans.crawl.recrawls import estimate_change_rates, build_fetch_queue
from baudbook.plans.matching.boards import count_deduplicated_starts
from baudbook.plans.records.repair import repair_fields
from tests.builders import at, records, table
from tests.comparison import assert_rows


def test_repairs_only_unambiguous_years(spark):
    repairs = {
        "94": "1994",
        "'03": "2003",
        " 1994 ": "1994",
        "c. 1992": "1992",
        "2095": "1995",
    }
    unchanged = ["1994", "50", "1960", "2195", "199?", "present", "", None]
    repaired_df = repair_fields(
        records(spark, *[{"start_year": year} for year in [*repairs, *unchanged]])
    )
    assert_rows(
        repaired_df.select("start_year", "repaired_fields"),
        [(year, ["start_year"]) for year in repairs.values()]
        + [(year, []) for year in unchanged],
    )


def test_relocated_board_is_counted_once_and_placeholder_phones_are_not_matched(spark):
    boards = records(
        spark,
        {
            "phone": "512-555-0001",
            "name": "Ferry",
            "sysop": "Ann",
            "start_year": "1990",
        },
        {
            "phone": "515-555-0002",
            "name": "FERRY",
            "sysop": "ann",
            "start_year": "1992",
        },
        {"phone": "515-555-0002", "name": "Ferry II", "start_year": "1993"},
        {"phone": "512-000-0000", "name": "Loft", "start_year": "1992"},
        {"phone": "512-000-0000", "name": "Porch", "start_year": "1992"},
    )
    assert_rows(
        count_deduplicated_starts(boards), [(1990, 1, 1), (1992, 3, 2), (1993, 1, 0)]
    )


def test_fetch_queue_lists_due_urls_with_never_downloaded_first(spark):
    def url(key):
        return f"http://a.example/{key}/{key}.txt"

    page = (1, "http://a.example/index.html", at(), "1.txt 2.txt 2.txt 3.txt")
    attempts = [
        (1, 1, url(1), at(days=-9), 200),
        (2, 1, url(2), at(hours=1), 404),
        (3, 1, url(3), at(hours=1), 200),
    ]
    queue = build_fetch_queue(
        table(spark, "index_pages", [page]), table(spark, "downloads", attempts)
    )
    assert_rows(queue.select("turn_no", "target_url"), [(1, url(2)), (2, url(1))])


def test_change_rate_accounts_for_changes_missed_between_fetches(spark):
    attempts = [
        (n, None, "busy" if n < 3 else "quiet", at(days=n), 200) for n in range(6)
    ]
    lines = table(
        spark, "listing_lines", [(n, 1, f"edition {min(n, 3)}") for n in range(6)]
    )
    rates = estimate_change_rates(table(spark, "downloads", attempts), lines)
    assert_rows(rates, [("busy", 2, 2, 2.0, math.log(5)), ("quiet", 2, 0, 2.0, 0.0)])
