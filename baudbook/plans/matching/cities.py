"""Resolve misspelled city names to their canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.text import fold
from baudbook.operators.paths import follow_pointers
from baudbook.operators.spelling import find_preferred_spellings
from baudbook.storage.scratch import materialize


def resolve_canonical_spellings(records: DataFrame) -> DataFrame:
    """Map each normalized city in an area code to its `usual_city`, over any number of `hops`.

    Each spelling points to its most frequent variant at edit distance 1, if that is strictly more
    frequent. Chained typos thus resolve transitively, while equally common names stay separate.
    """
    spelling_counts = materialize(
        records.groupBy("area_code", fold("city").alias("spelling"))
        .agg(F.count("*").alias("weight"))
        .filter(F.col("spelling") != "")
    )
    best_matches = find_preferred_spellings(spelling_counts, ["area_code"])
    edges = best_matches.filter(F.col("best_weight") > F.col("weight")).select(
        "area_code",
        F.col("spelling").alias("node"),
        F.col("best_spelling").alias("target"),
    )
    roots = follow_pointers(edges, ["area_code"]).withColumnRenamed("node", "spelling")
    return spelling_counts.join(roots, ["area_code", "spelling"], "left").select(
        "area_code",
        F.col("spelling").alias("city_key"),
        F.col("weight").alias("record_count"),
        F.coalesce("target", "spelling").alias("usual_city"),
        F.coalesce("hops", F.lit(0)).alias("hops"),
    )
