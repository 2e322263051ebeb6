"""Helpers for keying documents and passing their text to Python in size-bounded batches.

A document is identified by both `doc_id` and `text`. Rows with a duplicate or null id are
distinguished by their text, and rows that match on both are one document and get the same result.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.llm import bloom
from baudbook.operators.joins import fits_broadcast, join_lookup

# Ordering by these two columns sorts documents by id, with null ids last.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]
DOC_KEY_SCHEMA = "doc_key bigint, text_key bigint"

_NULL_ID_SENTINEL = 2**63 - 1
_TEXT_BATCH_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key() -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`, which are never null."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_key"
        ),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
    ]


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized results that are unique on `DOC_KEY_COLUMNS`.

    `how` is inner, left, semi or anti. The original document columns are nested in the `doc` struct
    to avoid name collisions. If the results are too large to broadcast, a Bloom filter lets
    unmatched documents skip the shuffle.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *document_key())
    if fits_broadcast(results):
        return keyed_docs.join(F.broadcast(results), DOC_KEY_COLUMNS, how)
    if results.count() > bloom.CAPACITY:
        return join_lookup(keyed_docs, results, DOC_KEY_COLUMNS, how)
    candidates, unmatched = bloom.screen(keyed_docs, results, DOC_KEY_COLUMNS)
    joined = join_lookup(candidates, results, DOC_KEY_COLUMNS, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With text, its buffers take hundreds of megabytes per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _TEXT_BATCH_BYTES)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide `texts` into batches of about 2 MB. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy()
    batch_ids = (sizes.cumsum() - sizes) // _TEXT_BATCH_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    for start, stop in itertools.pairwise(boundaries):
        yield slice(start, stop)
        # Python workers are reused across operators, so return unused memory to the OS.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to record batches sized by `iter_batch_slices`. `text` must not be null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield func(batch[batch_slice])

    use_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
