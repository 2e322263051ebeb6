"""Passage deduplication using a sparse word-level suffix array.

A window is `min_words` consecutive words, and a suffix's head is its leading words. Among the
suffixes starting in a window's first half, the one with the smallest head hash is sampled as the
window's minimiser (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
Identical windows select the same minimiser, so about one suffix in thirteen is enough to find every
duplicate window.

Suffixes are first sorted by head. Only those that tie with a neighbour have their surrounding words
loaded and are sorted further. Adjacent suffixes determine how far a match extends to the right, and
the preceding words determine how far it extends to the left. Both sorts use range partitioning and
break ties by document, so even a passage found in a third of the corpus is spread across tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    join_document_results,
    map_text_batches,
    sanitise_text,
)
from baudbook.operators.chunks import map_chunks
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.scratch import materialize

_POSITION_SCHEMA = f"{DOC_KEY_SCHEMA}, position int"
_SUFFIX_HEAD_SCHEMA = f"head bigint, {_POSITION_SCHEMA}"
_SUFFIX_CONTEXT_SCHEMA = (
    f"head bigint, following array<int>, {_POSITION_SCHEMA}, preceding array<int>"
)
_REPEAT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, head bigint, undecided bigint"

# An odd multiplier for polynomial hashes modulo 2^64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, chunk_size: int = 32_768
) -> DataFrame:
    """Return the duplicate word `spans` of each document that has any, keyed by `DOC_KEY_COLUMNS`.

    A span is a zero-based, half-open word range [`start`, `end`). It is a maximal union of windows
    that also occur earlier in the same text or in a document with a smaller `doc_id`. Words are
    split on ASCII whitespace and compared case-sensitively by hash. `chunk_size` limits the
    suffixes per chunk to bound task memory and does not affect the result.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    docs = docs.select("doc_id", "text")
    texts = ensure_min_parallelism(docs).select(
        *document_key(), sanitise_text().alias("text")
    )
    heads = map_text_batches(
        texts, partial(_extract_suffix_heads, min_words=min_words), _SUFFIX_HEAD_SCHEMA
    )
    candidate_heads = map_chunks(
        _range_partition(heads),
        _filter_duplicate_heads,
        _SUFFIX_HEAD_SCHEMA,
        chunk_size,
    )
    positions = materialize(
        candidate_heads.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set("position").alias("positions")
        )
    )

    candidate_docs = join_document_results(docs, positions, "inner").select(
        *DOC_KEY_COLUMNS, "positions", sanitise_text("doc.text").alias("text")
    )
    contexts = map_text_batches(
        candidate_docs,
        partial(_extract_suffix_contexts, min_words=min_words),
        _SUFFIX_CONTEXT_SCHEMA,
    )
    extend = partial(_extend_matches, min_words=min_words)
    matches = materialize(
        map_chunks(_range_partition(contexts), extend, _REPEAT_SCHEMA, chunk_size)
    )

    # Each chunk emits at most one `undecided` occurrence of a given word window.
    occurrence_window = Window.partitionBy("head", "undecided").orderBy(
        *DOC_KEY_COLUMNS, "start"
    )
    ranked = matches.filter("undecided IS NOT NULL").withColumn(
        "age", F.rank().over(occurrence_window)
    )
    return _merged(
        matches.filter("undecided IS NULL").union(ranked.filter("age > 1").drop("age"))
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text` and add a `removed_words` count.

    All rows and columns are preserved, except that an existing `removed_words` is replaced. Words
    are removed with their trailing whitespace. Fully duplicated texts become empty; null and short
    texts are unchanged. Null ids sort last. Rows with the same id and text are treated as one
    document, so they do not count as duplicates of each other.
    """
    deduplicated = _remove_repeated_spans(docs, min_words)
    doc = F.col("doc").withField("removed_words", F.col("removed_words"))
    return deduplicated.select(doc.alias("doc")).select("doc.*")


def keep_first_occurrences(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Like `remove_repeated_passages`, but omit the count and drop rows emptied by the removal."""
    return (
        _remove_repeated_spans(docs, min_words)
        .filter("removed_words = 0 OR doc.text != ''")
        .select("doc.*")
    )


def _remove_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    spans = materialize(find_repeated_spans(docs, min_words))
    words = F.regexp_extract_all("doc.text", F.lit(r"\G\s*+\S++\s*+"), 0)
    # Wrap the words in a one-element array so the text is split once rather than once per span.
    remaining_text = F.transform(F.array(words), _text_outside_spans)[0]
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(remaining_text)
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return join_document_results(docs, spans, "left").select(
        F.col("doc").withField("text", text).alias("doc"),
        F.coalesce(n_removed, F.lit(0)).cast("bigint").alias("removed_words"),
    )


def _text_outside_spans(words: Column) -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.size(words))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    return F.array_join(F.flatten(segments), "")


def _range_partition(suffixes: DataFrame) -> DataFrame:
    sort_keys = [column for column in suffixes.columns if column != "preceding"]
    return materialize(suffixes).repartitionByRange(*sort_keys)


def _merged(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


@dataclass(frozen=True)
class _Minimisers:
    """Sampled suffixes for a batch of texts. All arrays but `words` have one entry per suffix."""

    words: np.ndarray  # word hashes of all texts, concatenated
    at: np.ndarray  # start index of the suffix in `words`
    text: np.ndarray  # index of the source text
    position: np.ndarray  # word offset within the source text
    head: np.ndarray
    before: (
        np.ndarray
    )  # number of words before the head in windows that selected this suffix
    after: np.ndarray  # number of words after the head in those windows


def _compute_minimisers(texts: pa.Array, min_words: int) -> _Minimisers:
    max_context = min_words // 2
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices
    ]
    text_idx = pc.list_parent_indices(word_lists).to_numpy()

    heads = np.zeros(
        max(0, len(word_hashes) - (min_words - max_context) + 1), np.uint64
    )
    for offset in range(min_words - max_context):
        heads *= _HASH_BASE
        heads += word_hashes[offset : offset + len(heads)]
    window_starts = np.flatnonzero(
        text_idx[: 1 - min_words] == text_idx[min_words - 1 :]
    )
    minimiser_idx = _sliding_argmin(heads, max_context + 1)[window_starts]
    is_first = np.diff(minimiser_idx, prepend=-1) != 0
    is_last = np.diff(minimiser_idx, append=-1) != 0
    starts = minimiser_idx[is_first]
    return _Minimisers(
        words=word_hashes,
        at=starts,
        text=text_idx[starts],
        position=(starts - word_lists.offsets.to_numpy()[text_idx[starts]]).astype(
            np.int32
        ),
        head=heads[starts].view(np.int64),
        before=starts - window_starts[is_first],
        after=max_context - (starts - window_starts[is_last]),
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width`, using doubling."""
    index, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        index = np.where(values[step:] < values[:-step], index[step:], index[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return index


def _extract_suffix_heads(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    minimisers = _compute_minimisers(docs["text"], min_words)
    keys = {name: docs[name].take(minimisers.text) for name in DOC_KEY_COLUMNS}
    return pa.record_batch(
        {"head": minimisers.head, **keys, "position": minimisers.position}
    )


def _filter_duplicate_heads(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Keep suffixes whose head matches a neighbour's or could match across a chunk boundary."""
    head = suffixes["head"].to_numpy()
    may_match = np.concatenate([[True], head[1:] == head[:-1], [True]])
    return suffixes.filter(may_match[1:] | may_match[:-1])


def _extract_suffix_contexts(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return the suffixes at `positions` with left and right context, nearest word first."""
    minimisers = _compute_minimisers(docs["text"], min_words)
    doc_idx = pc.list_parent_indices(docs["positions"]).to_numpy()
    candidate_keys = doc_idx << 32 | docs["positions"].flatten().to_numpy()
    mask = np.isin(minimisers.text << 32 | minimisers.position, candidate_keys)
    starts = minimisers.at[mask]

    def get_context(
        first_idx: np.ndarray, lengths: np.ndarray, direction: int
    ) -> pa.ListArray:
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        word_hashes = minimisers.words[
            np.repeat(first_idx, lengths) + direction * steps
        ]
        return pa.ListArray.from_arrays(offsets, word_hashes.astype(np.int32))

    return pa.record_batch(
        {
            "head": minimisers.head[mask],
            "following": get_context(
                starts + min_words - min_words // 2, minimisers.after[mask], 1
            ),
            **{
                name: docs[name].take(minimisers.text[mask]) for name in DOC_KEY_COLUMNS
            },
            "position": minimisers.position[mask],
            "preceding": get_context(starts - 1, minimisers.before[mask], -1),
        }
    )


def _extend_matches(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Find the duplicate windows in a chunk of the suffix array.

    A window consists of `lookback` words, a head, and `lookahead` words. Suffixes with the same
    head and right context form a contiguous group. Among those whose left context also matches,
    all but the first occurrence are duplicates. If a group touches a chunk boundary, another chunk
    may hold an earlier occurrence, so the local first is emitted with its window hash in
    `undecided`.
    """
    max_context, suffixes = min_words // 2, _deduplicate_suffixes(suffixes)
    head = suffixes["head"].to_numpy()
    position = suffixes["position"].to_numpy()
    right, n_right = _prefix_hashes(suffixes["following"], max_context)
    left, n_left = _prefix_hashes(suffixes["preceding"], max_context)
    lcp_lengths = (right[1:, 1:] == right[1:, :-1]).sum(axis=0)
    lcp_lengths = np.concatenate(
        [[-1], np.where(head[1:] == head[:-1], lcp_lengths, -1)]
    )
    corpus_order = np.lexsort(
        [position, *(suffixes[name].to_numpy() for name in reversed(DOC_KEY_COLUMNS))]
    )

    def build_batch(
        rows: np.ndarray, min_start: np.ndarray, max_start: np.ndarray, digest
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                **{name: suffixes[name].take(rows) for name in DOC_KEY_COLUMNS},
                "start": min_start.astype(np.int32),
                "end": (max_start + min_words).astype(np.int32),
                "head": head[rows],
                "undecided": digest,
            }
        )

    batches = []
    min_lookback = np.full(len(head), max_context)
    max_lookback = np.full(len(head), -1)
    for lookback in range(max_context + 1):
        lookahead = max_context - lookback
        group_ids = np.cumsum(lcp_lengths < lookahead, dtype=np.uint64)
        rows = corpus_order[
            ((n_left >= lookback) & (n_right >= lookahead))[corpus_order]
        ]
        _, first_idx = np.unique(
            left[lookback, rows] * _HASH_BASE + group_ids[rows], return_index=True
        )
        dup_rows = np.delete(rows, first_idx)
        first_rows = rows[first_idx]
        min_lookback[dup_rows], max_lookback[dup_rows] = (
            np.minimum(min_lookback[dup_rows], lookback),
            lookback,
        )
        boundary_rows = first_rows[np.isin(group_ids[first_rows], group_ids[[0, -1]])]
        digest = (
            left[lookback, boundary_rows] * _HASH_BASE + np.uint64(lookback)
        ) * _HASH_BASE ^ right[lookahead, boundary_rows]
        start = position[boundary_rows] - lookback
        batches.append(build_batch(boundary_rows, start, start, digest.view(np.int64)))
    rows = np.flatnonzero(max_lookback >= 0)
    min_start = (position - max_lookback)[rows]
    max_start = (position - min_lookback)[rows]
    return pa.concat_batches(
        [
            *batches,
            build_batch(rows, min_start, max_start, pa.nulls(len(rows), "int64")),
        ]
    )


def _deduplicate_suffixes(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate suffixes from identical input rows so they are not reported as repeats."""
    keys = np.array(
        [suffixes[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "position")]
    )
    return suffixes.filter(np.concatenate([[True], np.diff(keys).any(axis=0)]))


def _prefix_hashes(
    contexts: pa.ListArray, max_context: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix whose row n hashes each context's first n words, and the context lengths."""
    lengths = pc.list_value_length(contexts).to_numpy()
    hashes = np.zeros((max_context + 1, len(contexts)), np.uint64)
    # Add one so that no word hash collides with the zero padding of a short context.
    word_hashes = contexts.flatten().to_numpy().view(np.uint32).astype(
        np.uint64
    ) + np.uint64(1)
    hashes[1:].T[np.arange(max_context) < lengths[:, None]] = word_hashes
    for prefix_len in range(1, max_context + 1):
        hashes[prefix_len] += hashes[prefix_len - 1] * _HASH_BASE
    return hashes, lengths
