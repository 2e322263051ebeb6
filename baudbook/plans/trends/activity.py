"""Active board counts over time. All functions expect records enriched with `state_code`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.operators.spans import count_at_endpoints, count_per_year, merge_spans
from baudbook.plans.reports.enrichment import with_year_range
from baudbook.storage.scratch import materialize


def compute_turnover(records_df: DataFrame) -> DataFrame:
    """Count opened, closed and active boards per year, with no gaps in the year range."""
    yearly_df = count_per_year(with_year_range(records_df), [])
    return yearly_df.withColumn(
        "opened_so_far", F.sum("opened").over(Window.orderBy("calendar_year"))
    )


def active_phones(records_df: DataFrame) -> DataFrame:
    """Count distinct active and newly active phone numbers per state and year.

    A number's merged spans cannot overlap, so counting spans gives the distinct phone count.
    """
    merged_spans_df = merge_spans(with_year_range(records_df), ["phone", "state_code"])
    return (
        count_per_year(merged_spans_df, ["state_code"])
        .filter(F.col("running") > 0)
        .select(
            "state_code",
            "calendar_year",
            F.col("running").alias("active_phones"),
            F.col("opened").alias("new_phones"),
        )
    )


def count_competitors(records_df: DataFrame) -> DataFrame:
    """Count the other existing and newly opened boards in each record's area code and start year.

    Subtracting the count for the record's own phone number from the area count avoids a pairwise
    self-join.
    """
    spans_df = with_year_range(records_df)

    def count_boards_by(key: str) -> DataFrame:
        counts = F.struct((F.col("running") - F.col("opened")).alias("older"), "opened")
        opening_years_df = count_at_endpoints(spans_df, [key]).filter(
            F.col("opened") > 0
        )
        return opening_years_df.select(key, "calendar_year", counts.alias(f"by_{key}"))

    # Most phone numbers have a single record, so omit them and rely on the defaults below.
    shared_phones_df = count_boards_by("phone").filter(
        F.col("by_phone.older") + F.col("by_phone.opened") > 1
    )
    df = spans_df.selectExpr(
        "record_id", "area_code", "phone", "first_year AS calendar_year"
    )
    df = join_lookup(
        df, materialize(count_boards_by("area_code")), ["area_code", "calendar_year"]
    )
    df = join_lookup(
        df, materialize(shared_phones_df), ["phone", "calendar_year"], "left"
    )
    same_phone_older = F.coalesce("by_phone.older", F.lit(0))
    same_phone_opened = F.coalesce("by_phone.opened", F.lit(1))
    return df.select(
        "record_id",
        "area_code",
        "calendar_year",
        (F.col("by_area_code.older") - same_phone_older).alias("older_rivals"),
        (F.col("by_area_code.opened") - same_phone_opened).alias("new_rivals"),
    )
