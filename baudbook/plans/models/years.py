"""Regression models for a board's start year and duration.

Both are ridge regressions on hashed categorical features, summing one coefficient per feature
value. The model size is fixed, and null or unseen values contribute nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code, product, valid_state
from baudbook.functions.text import fold
from baudbook.functions.years import has_valid_start, known_duration, valid_year
from baudbook.plans.models.holdout import filter_training_rows, with_split
from baudbook.storage.scratch import materialize

_NUM_HASHED_FEATURES = 2**16


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters.

    Labels outside `label_quantiles`, such as years that are a century off, are clipped to those
    quantiles; (0.0, 1.0) disables clipping. Regularization shrinks each coefficient as if
    `prior_records` extra records had zero effect. The solver stops at convergence or after
    `max_iterations`.
    """

    label_quantiles: tuple[float, float] = (0.002, 0.998)
    prior_records: float = 2
    max_iterations: int = 30


def predict_starts(
    records: DataFrame, model_path: str, fitting: FitConfig = FitConfig()
) -> DataFrame:
    """Return a `predicted_year` for every record, based on the board's location and software."""
    features = {
        "area_code": area_code(),
        "state_key": valid_state(),
        "product": product(),
        "release": fold("software"),
    }
    dataset = with_split(records, valid_year("start_year"))
    predictions = _fit_and_transform(dataset, features, model_path, fitting)
    return predictions.select(
        "record_id", "split", F.rint("estimate").cast("int").alias("predicted_year")
    )


def predict_durations(
    records: DataFrame, model_path: str, fitting: FitConfig = FitConfig()
) -> DataFrame:
    """Return a `predicted_duration` from year, area and product for records with a valid start."""
    valid_starts = records.filter(has_valid_start())
    dataset = with_split(valid_starts, F.when(known_duration() >= 0, known_duration()))
    features = {
        "area_code": area_code(),
        "product": product(),
        "cohort": F.col("start_year"),
    }
    predictions = _fit_and_transform(dataset, features, model_path, fitting)
    return predictions.select(
        "record_id", "split", F.col("estimate").alias("predicted_duration")
    )


def fit_additive_model(
    training_data: DataFrame, features: Sequence[str], fitting: FitConfig = FitConfig()
) -> PipelineModel:
    """Regress `label` on string features. The model adds an `estimate` clipped to the label range.

    Rows with identical features are pre-aggregated into a mean label and a weight. This preserves
    the least-squares solution, and each solver pass scans only the distinct feature combinations.
    """
    quantiles = F.percentile_approx("label", fitting.label_quantiles)
    row_count, bounds = training_data.agg(F.count("*"), quantiles).first()
    if row_count == 0:
        return PipelineModel([_build_estimate_transformer("NULL")])
    low, high = bounds
    if low == high:
        return PipelineModel([_build_estimate_transformer(str(low))])
    clipped_label = F.greatest(F.least("label", F.lit(high)), F.lit(low))
    weighted_samples = training_data.groupBy(*features).agg(
        F.avg(clipped_label - low).alias("label"), F.count("*").alias("weight")
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=fitting.prior_records / row_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=fitting.max_iterations,
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        regression,
        _build_estimate_transformer(
            f"greatest(least(prediction + {low}, {high}), {low})"
        ),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted_samples))


def _fit_and_transform(
    dataset: DataFrame, features: dict[str, Column], model_path: str, fitting: FitConfig
) -> DataFrame:
    featurized = dataset.withColumns(features)
    fit_additive_model(filter_training_rows(featurized), list(features), fitting).save(
        model_path
    )
    return PipelineModel.load(model_path).transform(featurized)


def _build_estimate_transformer(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, double({expression}) AS estimate FROM __THIS__"
    )
