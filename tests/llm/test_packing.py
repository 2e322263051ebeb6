"""Test sequence packing against sequential best-fit decreasing and with pack/unpack round trips."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from baudbook.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from baudbook.llm.queries import packed_documents, build_packing_plan
from baudbook.llm.tables import read_corpus_table
from baudbook.llm.tokenization import TOKEN_ID_DTYPE, Tokenizer
from tests.builders import make_df
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load("byte_bpe_50k.json")


def reference_chunks(tokenizer, rows):
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.vocabulary)
    for doc_id, text in rows:
        ids = [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece_index, start, stop - start, np.array(
                ids[start:stop], TOKEN_ID_DTYPE
            ).tobytes()


def validate_sequences(rows, capacity):
    """Assert that pieces are contiguous and within capacity; return their lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pack_lengths(spark, lengths, capacity):
    pieces_df = with_conflicting_columns(make_df(spark, "length bigint", zip(lengths)))
    packed_df = pack_pieces(pieces_df, capacity)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    sequences = validate_sequences(packed_df.collect(), capacity)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    return sequences


def test_uses_best_fit_and_falls_back_to_next_best_on_conflict(spark):
    sequences = pack_lengths(spark, [100, 90, 70, 60, 55, 29, 28, 10], 100)
    assert sequences == [[55], [60, 28], [70, 29], [90, 10], [100]]


@pytest.mark.parametrize(("shortest", "longest"), [(1, 1024), (200, 400), (3, 3)])
def test_sequence_count_is_within_tolerance_of_sequential_best_fit(
    spark, configure, shortest, longest
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lengths = random.Random(0).choices(range(shortest, longest + 1), k=5_000)
    assert len(pack_lengths(spark, lengths, 1024)) <= 1.005 * best_fit_decreasing(
        lengths, 1024
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(make_df(spark, "length bigint", [(length,)]), capacity=10)


def test_edge_case_documents_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "é 😀"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(20_000, 1)),
    ]
    rows += [
        (5, " a" * 1023),
        (6, " a" * 1024),
        (7, " a" * 2047),
        (8, "a <|endoftext|> b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = pack_pieces(split_into_pieces(docs, tokenizer, end_id=2))
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(plan).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in plan.collect()
    ]
    assert sorted(unpacked, key=repr) == sorted(
        reference_chunks(tokenizer, rows), key=repr
    )


def test_empty_input_returns_no_sequences(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []


def test_sample_documents_are_packed_efficiently(spark, tokenizer, sample_dir):
    docs = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_chunks(tokenizer, docs)
    ]
    rows = packed_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    baseline_count = best_fit_decreasing([row.length for row in rows], 1024)
    assert len(validate_sequences(rows, 1024)) <= 1.005 * baseline_count
