"""Tests that evaluate the models on held-out records."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from baudbook.plans.models import queries, states, years
from baudbook.plans.models.regions import cluster_areas
from baudbook.plans.reports.enrichment import (
    read_records_with_state,
    with_year_range,
    with_state,
)
from baudbook.sources.tables import read_table
from tests.builders import lookup, records
from tests.comparison import assert_rows


def load_train_test_split(spark, data_dir, query):
    records_df = read_table(spark, data_dir, "board_records").drop("collected_at")
    predictions_pdf = query(spark, data_dir).join(records_df, "record_id").toPandas()
    train, test = (
        predictions_pdf[predictions_pdf["split"] == name] for name in ("train", "test")
    )
    assert len(test) >= 500 and set(test.phone.str[-1]) == {"0", "5"}
    return train, test


def relative_mae(predicted, actual, training_labels):
    """Return the mean absolute error relative to a baseline that predicts the training median."""
    median = training_labels.quantile(0.5, interpolation="lower")
    return (predicted - actual).abs().mean() / (median - actual).abs().mean()


def test_state_model_is_no_worse_than_area_majority_baseline(spark, sample_dir):
    train, test = load_train_test_split(
        spark, sample_dir, queries.predict_missing_state
    )
    majority_state = train.groupby(train.phone.str[:3]).state.agg(
        lambda labels: labels.mode()[0]
    )
    baseline_accuracy = (test.phone.str[:3].map(majority_state) == test.state).mean()
    assert (test.predicted_state == test.state).mean() >= baseline_accuracy - 0.005


def test_start_year_model_beats_median_baseline(spark, sample_dir):
    train, test = load_train_test_split(
        spark, sample_dir, queries.predict_missing_start
    )
    labels = [split.start_year.astype(int) for split in (test, train)]
    assert relative_mae(test.predicted_year, *labels) < 0.6


def test_duration_model_beats_median_baseline(spark, sample_dir):
    train, test = load_train_test_split(
        spark, sample_dir, queries.predict_open_duration
    )
    labels = [
        split.end_year.astype(int) - split.start_year.astype(int)
        for split in (test, train)
    ]
    assert relative_mae(test.predicted_duration, *labels) < 0.8


@pytest.mark.parametrize(
    ("model", "label", "lowest", "highest"),
    [
        (states.predict_states, {"state": "ZZ"}, "IA", "TX"),
        (years.predict_starts, {"start_year": "9999"}, 1990, 1997),
        (years.predict_durations, {"end_year": "9999"}, 0, 105),
    ],
)
def test_predicts_edge_case_rows_without_test_label_leakage(
    spark, awkward_dir, tmp_path, model, label, lowest, highest
):
    records_df = read_table(spark, awkward_dir, "board_records")
    predictions = model(records_df, f"{tmp_path}/plain").drop("split").collect()
    assert all(lowest <= prediction <= highest for _, prediction in predictions)

    [(field, value)] = label.items()
    is_test_row = F.col("phone").rlike(r"[05]\z")
    corrupted_df = records_df.withColumn(
        field, F.when(is_test_row, value).otherwise(F.col(field))
    )
    assert_rows(model(corrupted_df, f"{tmp_path}/spoiled").drop("split"), predictions)


@pytest.mark.parametrize(
    ("model", "only_label"),
    [
        (states.predict_states, "TX"),
        (years.predict_starts, 1990),
        (years.predict_durations, 2.0),
    ],
)
def test_fits_single_row_and_predicts_null_without_training_data(
    spark, tmp_path, model, only_label
):
    train_row = {"state": "TX", "start_year": "1990", "end_year": "1992"}
    test_row = train_row | {"phone": "515-555-0000", "city": "Unseen"}
    assert_rows(
        model(records(spark, test_row), f"{tmp_path}/none"), [(1, "test", None)]
    )
    predictions_df = model(records(spark, test_row, train_row), f"{tmp_path}/one")
    assert_rows(predictions_df, [(1, "test", only_label), (2, "train", only_label)])


def test_areas_are_assigned_to_nearest_centroid(spark, sample_dir):
    starts = (
        with_year_range(read_records_with_state(spark, sample_dir))
        .select("area_code", "first_year")
        .toPandas()
    )
    areas = (
        queries.cluster_area_codes(spark, sample_dir).toPandas().set_index("area_code")
    )
    counts = pd.crosstab(starts.area_code, starts.first_year)
    assert counts.sum(axis=1).to_dict() == areas.starts.to_dict()

    profiles = counts.loc[areas.index].div(areas.starts, axis=0)
    centroids = profiles.groupby(areas.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (centroids @ centroids.columns.to_numpy()).is_monotonic_increasing
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(areas.cluster_no)
    np.testing.assert_allclose(distances.min(axis=1), areas.squared_distance, atol=1e-9)
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert areas.squared_distance.sum() < 0.8 * total_sum_of_squares


def test_few_distinct_profiles_get_one_cluster_each(spark):
    starts = [
        ("111", "1995"),
        ("222", "1995"),
        ("222", "1995"),
        ("333", "1985"),
        ("333", "199?"),
    ]
    boards_df = records(
        spark, *[{"phone": area, "start_year": year} for area, year in starts]
    )
    enriched_df = with_state(
        boards_df, lookup(spark, dict.fromkeys(["111", "222", "333"], "TX"))
    )
    expected = [("111", 1, 1, 0.0), ("222", 2, 1, 0.0), ("333", 1, 0, 0.0)]
    assert_rows(cluster_areas(enriched_df), expected)


def test_outlier_labels_are_clipped_to_configured_quantiles(spark):
    train_df = spark.range(100).selectExpr(
        "string(id = 0) AS odd", "if(id = 0, 90, 1) AS label"
    )

    def get_max_estimate(label_quantiles):
        config = years.FitConfig(label_quantiles, prior_records=0)
        model = years.fit_additive_model(train_df, ["odd"], config)
        return model.transform(train_df).agg(F.max("estimate")).first()[0]

    assert get_max_estimate((0.1, 0.9)) == 1
    assert get_max_estimate((0.0, 1.0)) == pytest.approx(90, abs=0.1)
