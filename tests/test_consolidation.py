"""Test merging each board's records before or after the shuffle. All boards are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from baudbook.plans.records.consolidation import merge_fields
from tests.builders import at, records
from tests.comparison import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("at_scale")

FERRY = {"phone": "512-555-0001", "name": "Ferry"}
SAME_NAME_RECORDS = [
    {"phone": f"515-555-{number:04d}", "name": "Loft"} for number in range(400)
]


def get_plan_steps(df):
    """Return the shuffles and partial aggregations in the physical plan, in bottom-up order."""
    return re.findall(r"\bExchange|partial_count", get_physical_plan(df))[::-1]


def test_low_frequency_keys_are_merged_after_shuffle(spark):
    merged_df = merge_fields(records(spark, *SAME_NAME_RECORDS))
    assert get_plan_steps(merged_df) == ["Exchange", "partial_count"]
    map_side_plan = get_physical_plan(merged_df).partition("Exchange")[2]
    assert "Sort [phone" in map_side_plan and "name_key" not in map_side_plan


def test_heavily_duplicated_keys_are_merged_before_shuffle(spark):
    merged_df = merge_fields(records(spark, *SAME_NAME_RECORDS * 6).coalesce(2))
    assert get_plan_steps(merged_df) == ["partial_count", "Exchange"]


def test_only_hot_keys_are_merged_before_shuffle(spark):
    merged_df = merge_fields(
        records(spark, *SAME_NAME_RECORDS, *[FERRY] * 100).coalesce(2)
    )
    assert get_plan_steps(merged_df) == [
        "partial_count",
        "Exchange",
        "Exchange",
        "partial_count",
    ]
    counts = merged_df.groupBy("name", "record_count").count()
    assert_rows(counts, [("Ferry", 100, 1), ("Loft", 1, 400)])


@pytest.mark.parametrize(
    ("copies", "others"),
    [(1, SAME_NAME_RECORDS), (20, SAME_NAME_RECORDS), (20, [])],
    ids=["rare", "hot", "repeated"],
)
def test_merge_strategies_agree_on_nulls_empty_strings_and_duplicate_ids(
    spark, copies, others
):
    edge_cases = [
        FERRY
        | {"record_id": 9, "collected_at": None, "city": "Waco", "end_year": "1995"},
        FERRY | {"record_id": None, "city": "Tyler", "start_year": "1990"},
        FERRY | {"record_id": 2, "city": "Austin", "sysop": "Ann"},
        FERRY | {"record_id": 2, "state": "TX"},
        FERRY
        | {"record_id": 1, "collected_at": at(days=1), "name": "\tFERRY ", "sysop": ""},
        *[FERRY | {"phone": phone} for phone in (None, "", " ")],
        *[FERRY | {"name": name} for name in (None, "", " ")],
        {},
    ]
    merged_df = merge_fields(records(spark, *edge_cases * copies, *others).coalesce(2))
    merged_fields = ("Austin", "TX", "1995", "1990", "\tFERRY ", None, "")
    name_only = (None, None, None, None, "Ferry", None, None)
    assert_rows(
        merged_df.filter(~F.col("name").eqNullSafe("Loft")),
        [
            (FERRY["phone"], "ferry", *merged_fields, 5 * copies),
            (" ", "ferry", *name_only, copies),
        ],
    )


def test_empty_input_returns_no_boards(spark):
    assert_rows(merge_fields(records(spark)), [])
