"""Distinct phone estimates from HyperLogLog sketches, which unlike distinct counts can be merged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.functions.boards import has_phone
from baudbook.functions.times import utc_day
from baudbook.operators.grains import aggregate_grains

# 2**14 registers: at most 16 KB per sketch, with a relative error of about 0.8%.
_SKETCH_BITS = 14

_GRAINS = {
    "year_state": ("start_year", "state_code"),
    "year": ("start_year",),
    "state": ("state_code",),
    "total": (),
}


def estimate_distinct_phones(records_with_state: DataFrame) -> DataFrame:
    """Estimate distinct phones by start year and state; totals come from merging the sketches."""
    sketches = (
        records_with_state.filter(F.col("start_year").isNotNull())
        .groupBy(*_GRAINS["year_state"])
        .agg(F.count("*").alias("records"), _phone_sketch())
    )
    return aggregate_grains(
        sketches,
        _GRAINS,
        F.sum("records").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_phones"),
    )


def daily_sketches(feed: DataFrame) -> DataFrame:
    """Aggregate the feed's phones into one `sketch` per UTC arrival day."""
    by_day = feed.filter(has_phone()).groupBy(
        utc_day("arrived_at").alias("arrived_day")
    )
    return by_day.agg(_phone_sketch())


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct phones from daily sketches."""
    day_window = Window.orderBy(F.unix_date("arrived_day"))
    merged = F.hll_union_agg("sketch")
    return sketches.select(
        "arrived_day",
        F.hll_sketch_estimate("sketch").alias("day_phones"),
        F.hll_sketch_estimate(merged.over(day_window.rangeBetween(-6, 0))).alias(
            "week_phones"
        ),
        F.hll_sketch_estimate(merged.over(day_window)).alias("total_phones"),
    )


def _phone_sketch() -> Column:
    return F.hll_sketch_agg("phone", _SKETCH_BITS).alias("sketch")
