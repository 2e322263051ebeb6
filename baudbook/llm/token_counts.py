"""Token counting with a cache that avoids re-encoding a text with the same tokenizer."""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.llm import bloom
from baudbook.llm.documents import map_text_batches, sanitise_text
from baudbook.llm.tokenization import TOKEN_ID_DTYPE, Tokenizer
from baudbook.operators.joins import fits_broadcast, join_lookup
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.folders import Folder, read_folders
from baudbook.storage.scratch import materialize, materialize_and_check_any

_CACHE_ENTRY_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_dir: str, limit: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens`, and `over_limit` (`n_tokens > limit`).

    Counts are cached by tokenizer version and the SHA-256 of the normalised text. Each distinct
    uncached text is encoded once and its count appended to the cache. Tokenizers are sensitive to
    case, whitespace and Unicode forms, so normalisation only replaces null with an empty string
    and repairs invalid UTF-8.

    Returns one row per input row, even if its id is null or duplicated. Other columns are ignored.
    """
    cache = (
        Folder(docs.sparkSession, cache_dir) / f"tokenizer_digest={tokenizer.version}"
    )
    contents = docs.select("doc_id", sanitise_text().alias("text")).withColumn(
        "content_digest", F.unhex(F.sha2("text", 256))
    )
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    metadata = materialize(contents.select("doc_id", n_bytes, "content_digest"))
    digests = materialize(
        metadata.groupBy("content_digest").agg((F.count("*") > 1).alias("repeats"))
    )
    is_miss = F.col("n_tokens").isNull()
    cache_results, has_misses = materialize_and_check_any(
        _join_cached_counts(digests, cache), is_miss
    )
    counts = cache_results.filter(~is_miss).drop("repeats")
    if has_misses:
        texts = _find_uncached_texts(
            cache_results, ensure_min_parallelism(contents.drop("doc_id"))
        )
        counts = counts.unionByName(_count_and_cache(cache, texts, tokenizer))
    return join_lookup(metadata, counts, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _join_cached_counts(digests: DataFrame, cache: Folder) -> DataFrame:
    """Left join cached `n_tokens`. For small inputs, the cache is scanned but not shuffled."""
    join_keys = ["content_digest"]
    cached = read_folders(cache.spark, cache.complete_children(), _CACHE_ENTRY_SCHEMA)
    if fits_broadcast(digests.select(join_keys)):
        cached = cached.join(F.broadcast(digests.select(join_keys)), join_keys, "semi")
    # Deduplicate because concurrent runs may have appended the same digest.
    return digests.join(cached.dropDuplicates(join_keys), join_keys, "left")


def _find_uncached_texts(cache_results: DataFrame, contents: DataFrame) -> DataFrame:
    """Return the distinct texts that have no cached count.

    Texts that a Bloom filter proves are neither cached nor duplicated skip the shuffle.
    """
    join_keys = ["content_digest"]
    misses = cache_results.filter("n_tokens IS NULL").select(join_keys)
    cached_or_duplicated = cache_results.filter("repeats OR n_tokens IS NOT NULL")
    if cached_or_duplicated.count() > bloom.CAPACITY:
        return _get_texts_by_digest(misses, contents)
    candidates, unique_texts = bloom.screen(contents, cached_or_duplicated, join_keys)
    return unique_texts.unionByName(_get_texts_by_digest(misses, candidates))


def _get_texts_by_digest(digests: DataFrame, contents: DataFrame) -> DataFrame:
    """Return one text per digest. Both paths shuffle texts once, after a map-side reduction."""
    join_keys = ["content_digest"]
    if fits_broadcast(digests):
        return contents.join(F.broadcast(digests), join_keys, "semi").dropDuplicates(
            join_keys
        )
    return contents.dropDuplicates(join_keys).join(digests, join_keys)


def _count_and_cache(
    cache: Folder, texts: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute, cache and return token counts. Readers see the batch only once it is complete."""
    encode = tokenizer.for_tasks(cache.spark)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [
            len(ids) // TOKEN_ID_DTYPE.itemsize
            for ids in encode(batch["text"].to_pylist())
        ]
        return batch.drop_columns("text").append_column(
            "n_tokens", pa.array(counts, pa.int64())
        )

    batch_dir = cache / f"batch={uuid.uuid4().hex}"
    batch_dir.write(
        map_text_batches(texts, count_batch, _CACHE_ENTRY_SCHEMA).write.format(
            "parquet"
        )
    )
    return read_folders(cache.spark, [batch_dir], _CACHE_ENTRY_SCHEMA)
