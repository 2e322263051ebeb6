"""Stream deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key`. Rows that share a key must be identical."""
    return deduplicate_within_batches(stream, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` does no map-side aggregation. Without this step, every duplicate
    of a row would be shuffled to the single task that holds the state for its key.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
