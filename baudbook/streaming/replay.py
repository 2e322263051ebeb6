"""Replay stored tables through a streaming job to backfill it or test checkpoint recovery."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.operators.quantiles import split_into_quantile_ranges
from baudbook.operators.skew import get_shuffle_partitions
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import scratch_path
from baudbook.streaming.job import StreamJob


def replay(
    job: StreamJob, *tables: DataFrame, position: Column, instalments: int = 2
) -> DataFrame:
    """Stream the tables unchanged, in chunks ordered by `position`, and return the job's result.

    The job stops after each chunk and restarts from its checkpoint for the next.
    """
    spark = job.spark
    staging_dirs = [Folder(spark, scratch_path(spark, "inbox")) for _ in tables]
    positions = functools.reduce(
        DataFrame.union, [table.select(position.alias("position")) for table in tables]
    )
    # Each partition has its own state store, and Spark never coalesces small stateful partitions.
    parallelism = max(
        positions.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(parallelism, get_shuffle_partitions(positions))
    for in_range in split_into_quantile_ranges(
        positions, F.col("position"), instalments
    ):
        streams = []
        for table, staging_dir in zip(tables, staging_dirs):
            chunk = (
                table.withColumn("position", position).filter(in_range).drop("position")
            )
            chunk.write.mode("append").parquet(staging_dir.path)
            streams.append(
                spark.readStream.schema(table.schema).parquet(staging_dir.glob)
            )
        job.start(*streams, partitions=num_partitions).awaitTermination()
    return job.read()
