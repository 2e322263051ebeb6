"""Reader for the headerless CSV lookup table that maps area codes to states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.functions.csv_text import csv_fields
from baudbook.functions.text import null_if_empty


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the first two fields of each line as `area_code` and `state_code`.

    Blank lines are skipped and empty or missing fields are null. Values are not trimmed or
    validated: leading zeros are significant, and a header-like line is treated as data.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    return lines.select(csv_fields("value").alias("fields")).select(
        null_if_empty(F.get("fields", 0)).alias("area_code"),
        null_if_empty(F.get("fields", 1)).alias("state_code"),
    )
