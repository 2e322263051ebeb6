"""Spark session setup for the CLI, and library-specific settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Broadcast threshold: the maximum measured size of a broadcast table, in bytes.
BROADCAST_BYTES = "spark.baudbook.broadcastBytes"
# Skew threshold: groups with more rows than this are split across multiple tasks.
HOT_GROUP_ROWS = "spark.baudbook.hotGroupRows"
# Number of buckets for a new keyed table. Aim for about one per gigabyte of data.
STORE_BUCKETS = "spark.baudbook.storeBuckets"
# Maximum average number of rows per task in steps that sort or fan out rows.
TASK_ROWS = "spark.baudbook.taskRows"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 32 * 1024 * 1024,
    HOT_GROUP_ROWS: 50_000,
    STORE_BUCKETS: 8,
    TASK_ROWS: 200_000,
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches and iterations run the same plan repeatedly, so compile it once and reuse the code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master comes from `settings` or from spark-submit."""
    merged_settings = {**_SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("baudbook")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for a library setting such as `TASK_ROWS`, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
