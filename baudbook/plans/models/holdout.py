"""Train/test split for holdout evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_split(records: DataFrame, label: Column) -> DataFrame:
    """Add `label` and `split`: 'unlabelled', 'test' for phones that end in 0 or 5, else 'train'.

    Splitting by phone keeps duplicate records in the same split, which prevents data leakage.
    """
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.substring("phone", -1, 1).isin("0", "5"), "test")
        .otherwise("train")
    )
    return records.withColumn("label", label).withColumn("split", split)


def filter_training_rows(records: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return records.filter(F.col("split") == "train")
