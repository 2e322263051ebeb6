"""Tests for the physical plan properties that the main jobs rely on for performance."""

import re

import pytest

from baudbook.catalog import discover_queries
from baudbook.plans.reports.counts import count_starts
from baudbook.plans.reports.enrichment import enrich
from baudbook.sinks.reports import STARTS_PER_STATE
from baudbook.sources.records import parse_record_lines
from baudbook.sources.tables import read_tables
from tests.comparison import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_count_starts_prunes_columns_and_aggregates_before_shuffle(spark, sample_dir):
    enriched_df = enrich(*read_tables(spark, sample_dir, "board_records", "area_codes"))
    assert count_shuffles(get_physical_plan(enriched_df)) == 0
    plan = get_physical_plan(count_starts(enriched_df, STARTS_PER_STATE))
    assert "ReadSchema: struct<start_year:string,phone:string>" in plan
    assert "PushedFilters: [IsNotNull(start_year)" in plan
    assert "BroadcastHashJoin" in plan and "partial_count" in plan
    assert count_shuffles(plan) == 1


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    lines_df, lookup_df = read_tables(spark, sample_dir, "record_lines", "area_codes")
    starts_df = count_starts(
        enrich(parse_record_lines(lines_df), lookup_df), STARTS_PER_STATE
    )
    assert get_physical_plan(starts_df).count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("extract_listing_fields", 0),
        ("page_link_manifest", 0),
        ("segment_listing_blocks", 1),
        ("parse_loss_audit", 1),
        ("merge_board_fields", 1),
        ("unmatched_area_codes", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, name, expected
):
    plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("area_code_states", "StringStartsWith(phone,512)"),
        ("yearly_turnover", "IsNotNull(start_year)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_physical_plan(discover_queries()[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["review_sample", "top_cities_per_state"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(discover_queries()[name](spark, sample_dir)),
    )
