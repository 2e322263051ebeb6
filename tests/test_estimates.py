"""Tests for approximate distinct counts and the stratified review sample."""

import statistics
from collections import defaultdict
from datetime import UTC

import pytest

from baudbook.plans.estimates import phones, queries
from baudbook.plans.estimates.records import sample_per_state
from baudbook.plans.reports.enrichment import read_records_with_state
from baudbook.sources.tables import read_table
from tests.comparison import assert_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(phone_numbers):
    return pytest.approx(len(set(phone_numbers)), rel=0.03, abs=1)


def test_approx_distinct_phones_is_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        read_records_with_state(spark, data_dir)
        .filter("start_year IS NOT NULL")
        .collect()
    ):
        groups["year_state", row.start_year, row.state_code].append(row.phone)
        groups["year", row.start_year, None].append(row.phone)
        groups["state", None, row.state_code].append(row.phone)
        groups["total", None, None].append(row.phone)
    estimates = queries.approx_distinct_phones(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        assert row[3:] == (len(groups[row[:3]]), about(groups[row[:3]]))


def test_feed_reach_is_estimated_from_compact_stored_sketches(
    spark, data_dir, tmp_path
):
    feed = read_table(spark, data_dir, "record_feed").collect()
    arrivals = [
        (row.arrived_at.astimezone(UTC).date(), row.phone) for row in feed if row.phone
    ]
    estimates = queries.approx_feed_reach(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.arrived_day for row in estimates) == sorted(
        {day for day, _ in arrivals}
    )
    for window_end, *distinct_counts in estimates:
        assert distinct_counts == [
            about(
                phone
                for day, phone in arrivals
                if 0 <= (window_end - day).days < window_days
            )
            for window_days in (1, 7, 10_000)
        ]
    sketches_df = spark.read.parquet(str(tmp_path / "daily_sketches"))
    assert max(len(row.sketch) for row in sketches_df.collect()) < 20_000
    assert_rows(phones.estimate_reach(sketches_df), estimates)


def test_review_sample_takes_up_to_twenty_records_per_state(spark, data_dir):
    records_df = read_records_with_state(spark, data_dir)
    sample = queries.review_sample(spark, data_dir).collect()
    for state, size in records_df.groupBy("state_code").count().collect():
        sampled = [row for row in sample if row.state_code == state]
        assert len({row.record_id for row in sampled}) == len(sampled) == min(size, 20)
        assert {(row.state_records, row.weight) for row in sampled} == {
            (size, size / len(sampled))
        }
    assert_rows(
        sample_per_state(records_df.repartition(7).sortWithinPartitions("name")), sample
    )


def test_review_sample_is_not_biased_by_record_order(spark, sample_dir):
    ids_by_state = defaultdict(list)
    for row in (
        read_records_with_state(spark, sample_dir).orderBy("record_id").collect()
    ):
        ids_by_state[row.state_code].append(row.record_id)
    percentile_ranks = [
        (ids_by_state[row.state_code].index(row.record_id) + 0.5) / row.state_records
        for row in queries.review_sample(spark, sample_dir).collect()
    ]
    assert statistics.mean(percentile_ranks) == pytest.approx(0.5, abs=0.04)
