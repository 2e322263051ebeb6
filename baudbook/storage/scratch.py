"""Intermediate results, stored in the shared directory set by `spark.checkpoint.dir`.

Each application has its own subdirectory, which can be expired once the application has ended.
"""

import functools
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from baudbook.storage.folders import escape_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access and that survives executor loss."""
    app_dir = f"baudbook-{spark.sparkContext.applicationId}"
    return f"{_shared_root(spark).rstrip('/')}/{app_dir}/{label}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of `name` under `output_dir`, or a scratch path if `output_dir` is None."""
    return scratch_path(spark, name) if output_dir is None else f"{output_dir}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size stats.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_and_check_any(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, bool]:
    """Materialize `df` and check whether any row matches `condition`, without an extra job."""
    observation = Observation()
    has_match = F.bool_or(F.lit(True) if condition is None else condition)
    materialized = materialize(df.observe(observation, has_match.alias("found")))
    return materialized, bool(observation.get["found"])


def materialize_and_aggregate(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and compute global aggregates over it, without an extra job."""
    observation = Observation()
    materialized = materialize(df.observe(observation, *aggregates))
    return materialized, list(observation.get.values())


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file://{_create_local_scratch_root().name}"


@functools.cache
def _create_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Create the fallback scratch directory for local mode. It is removed on process exit."""
    return tempfile.TemporaryDirectory(prefix="baudbook-", ignore_cleanup_errors=True)
