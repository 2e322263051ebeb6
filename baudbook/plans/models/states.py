"""A classifier that predicts a board's state from its area code and city.

The model is a rule table, trained by aggregation and applied with joins, so it scales to any
number of distinct locations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import area_code, valid_state
from baudbook.functions.text import fold, null_if_empty
from baudbook.operators.grains import aggregate_grains
from baudbook.operators.joins import join_lookup
from baudbook.operators.ranking import get_mode_per_key
from baudbook.plans.models.holdout import filter_training_rows, with_split
from baudbook.sinks.tables import write_table

_GRAINS = {
    "place": ("area_code", "city_key"),
    "area": ("area_code",),
    "city": ("city_key",),
    "all": (),
}
_RULE_SCHEMA = (
    "grain string, area_code string, city_key string, confidence double, label string"
)

# Pseudocount in each rule's denominator, so a few records cannot override a well-supported area.
_CONFIDENCE_SMOOTHING = 5


def predict_states(records: DataFrame, model_path: str) -> DataFrame:
    """Train on the training split, save the model, and score all records with the saved model."""
    dataset = with_split(records, valid_state())
    train(filter_training_rows(dataset), model_path)
    return predict(dataset, model_path).select("record_id", "split", "predicted_state")


def train(training_data: DataFrame, model_path: str) -> None:
    """Save the most frequent `label` per (area, city), per area, per city and overall."""
    base_counts = (
        _with_features(training_data).groupBy("area_code", "city_key", "label").count()
    )
    grouping_sets = {grain: (*keys, "label") for grain, keys in _GRAINS.items()}
    label_counts = aggregate_grains(
        base_counts, grouping_sets, F.sum("count").alias("count")
    )
    rules = get_mode_per_key(label_counts, ["grain", "area_code", "city_key"], "label")
    confidence = F.col("votes") / (F.col("all_votes") + _CONFIDENCE_SMOOTHING)
    write_table(rules.withColumn("confidence", confidence), model_path)


def predict(records: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_state` from the place or area rule, whichever has higher confidence.

    Falls back to the city rule, then to the most frequent state overall.
    """
    model = records.sparkSession.read.schema(_RULE_SCHEMA).parquet(model_path)
    rows = _with_features(records)
    for grain in ("place", "area", "city"):
        rule = F.struct("confidence", "label").alias(f"by_{grain}")
        rules = model.filter(F.col("grain") == grain).select(*_GRAINS[grain], rule)
        rows = join_lookup(rows, rules, _GRAINS[grain], "left")
    global_mode = model.filter(F.col("grain") == "all").select("label").scalar()
    state = F.coalesce(
        F.greatest("by_place", "by_area")["label"], "by_city.label", global_mode
    )
    return rows.select(*records.columns, state.alias("predicted_state"))


def _with_features(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"area_code": area_code(), "city_key": null_if_empty(fold("city"))}
    )
