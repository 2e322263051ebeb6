"""Process each partition in memory in chunks of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_ROWS = 1_000_000


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply `func` to each partition in chunks of at most `chunk_rows` rows.

    Each partition is first sorted by all columns. This keeps related rows in the same chunk and
    ensures that a retried task sees the same chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) > chunk_rows:
                combined = pa.concat_batches(buffer)
                yield func(combined.slice(0, chunk_rows))
                buffer = [combined.slice(chunk_rows)]
        if buffer:
            yield func(pa.concat_batches(buffer))

    return rows.sortWithinPartitions(*rows.columns).mapInArrow(
        process_partition, schema
    )
