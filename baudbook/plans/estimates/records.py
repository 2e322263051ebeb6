"""Record summaries and samples that stay small regardless of input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import product
from baudbook.functions.text import fold, strip
from baudbook.functions.years import has_valid_years, known_duration
from baudbook.operators.frequent import find_frequent_values
from baudbook.operators.quantiles import percentile, with_cumulative_counts
from baudbook.operators.ranking import keep_first


def compute_duration_quartiles(records: DataFrame) -> DataFrame:
    """Return the quartiles of known duration per software product.

    Durations have low cardinality, so an exact histogram is as small as a sketch.
    """
    histogram = (
        records.filter(has_valid_years() & F.col("software").isNotNull())
        .groupBy(product().alias("product"), known_duration().alias("duration"))
        .count()
        .dropna()
    )
    return (
        with_cumulative_counts(histogram, ["product"], "duration")
        .groupBy("product")
        .agg(
            F.sum("count").alias("boards"),
            *[
                percentile("duration", percent).alias(f"q{percent}")
                for percent in (25, 50, 75)
            ],
        )
    )


def find_frequent_names(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the normalized names that occur in at least 1/`one_in` of the records with a name."""
    names = records.filter(strip("name") != "").select(fold("name").alias("name_key"))
    return find_frequent_values(names, "name_key", one_in).withColumnRenamed(
        "count", "approx_count"
    )


def sample_per_state(
    records_with_state: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` records per state, with a `weight` that scales them to the state total.

    Records are selected by a hash of their ID, so partitioning and row order have no effect.
    """
    order_by = [F.xxhash64("record_id", F.lit(seed)), F.col("record_id")]
    sample = keep_first(records_with_state, ["state_code"], order_by, size)
    totals = records_with_state.groupBy("state_code").agg(
        F.count("*").alias("state_records")
    )
    weight = F.col("state_records") / F.least("state_records", F.lit(size))
    return sample.join(totals, "state_code").select(
        "record_id",
        "state_code",
        "phone",
        "name",
        "state",
        "state_records",
        weight.alias("weight"),
    )
