"""Clustering of area codes by the distribution of their boards' start years."""

import json

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.plans.reports.enrichment import with_year_range
from baudbook.storage.scratch import materialize

_MAX_ITERATIONS = 300
_SEEDS = range(10)
# A poor initialization wastes clusters on individual outliers. An explained variance ratio below
# this threshold may indicate that, so the fit is retried with further seeds.
_EXPLAINED_VARIANCE_THRESHOLD = 0.15


def cluster_areas(records_with_state: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster area codes with k-means on their share of starts in each year.

    Clusters are numbered by ascending mean start year. `squared_distance` is to the centroid.
    """
    counts = materialize(
        with_year_range(records_with_state).groupBy("area_code", "first_year").count()
    )
    # Years have four digits, which bounds the size of this list and of each feature vector.
    years = counts.agg(F.sort_array(F.collect_set("first_year"))).first()[0]
    profiles = materialize(_build_profiles(counts, years))
    centroids = sorted(
        _fit_centroids(profiles, num_clusters),
        key=lambda centroid: sum(share * year for share, year in zip(centroid, years)),
    )
    distances = F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        lambda centroid: F.aggregate(
            F.zip_with("profile", centroid, lambda x, mean: (x - mean) * (x - mean)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", distances).select(
        "area_code",
        "starts",
        (F.array_position("distances", min_distance) - 1)
        .cast("int")
        .alias("cluster_no"),
        min_distance.alias("squared_distance"),
    )


def _build_profiles(counts: DataFrame, years: list[int]) -> DataFrame:
    shares = F.transform(
        F.lit(years).cast("array<int>"),
        lambda year: F.coalesce(F.col("by_year")[year], F.lit(0)) / F.col("starts"),
    )
    return (
        counts.groupBy("area_code")
        .agg(
            F.sum("count").alias("starts"),
            F.map_from_entries(F.collect_list(F.struct("first_year", "count"))).alias(
                "by_year"
            ),
        )
        .select("area_code", "starts", shares.alias("profile"))
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return centroids of non-empty clusters, or the distinct profiles if at most `num_clusters`."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return [row.profile for row in distinct_profiles]
    features = profiles.select(array_to_vector("profile").alias("features"))
    models = []
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, tol=0, maxIter=_MAX_ITERATIONS).fit(
            features
        )
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            models.append(model)
            if _explained_variance_ratio(model) >= _EXPLAINED_VARIANCE_THRESHOLD:
                break
    if not models:
        raise RuntimeError(
            f"k-means left a cluster empty under each of {len(_SEEDS)} seeds"
        )
    return [
        centroid.tolist()
        for centroid in max(models, key=_explained_variance_ratio).clusterCenters()
    ]


def _explained_variance_ratio(model: KMeansModel) -> float:
    """Return the ratio of between-cluster variance to total variance."""
    centroids = np.array(model.clusterCenters())
    sizes = model.summary.clusterSizes
    deviations = centroids - np.average(centroids, axis=0, weights=sizes)
    between_sum_of_squares = np.dot(sizes, (deviations**2).sum(axis=1))
    return between_sum_of_squares / (
        between_sum_of_squares + model.summary.trainingCost
    )
