"""Test passage deduplication against a reference that hashes every sliding window."""

import random
import re

import pytest

from baudbook.llm.queries import texts_without_repeats
from baudbook.llm.suffix_dedup import (
    find_repeated_spans,
    keep_first_occurrences,
    remove_repeated_passages,
)
from baudbook.llm.tables import read_corpus_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def find_repeated_word_positions(texts, window_size):
    """For each text, return the word positions covered by a previously seen window."""
    seen, repeated = set(), []
    for text in texts:
        tokens, positions = text.encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            window_hash = hash(tuple(tokens[start : start + window_size]))
            if window_hash in seen:
                positions.update(range(start, start + window_size))
            seen.add(window_hash)
        repeated.append(positions)
    return repeated


def patchwork(chance):
    """Concatenate random slices of a few sources to build texts with varied overlapping matches."""
    sources = [words(200, n) for n in range(3)] + [["la", "di", "da"] * 60, ["x"] * 150]

    def sample_slice():
        start = chance.randrange(100)
        return chance.choice(sources)[start : start + chance.randrange(1, 100)]

    return [
        " ".join(sum((sample_slice() for _ in range(chance.randrange(5))), []))
        for _ in range(60)
    ]


def two_letter_texts(chance):
    return [" ".join(chance.choices("ab", k=chance.randrange(40))) for _ in range(40)]


@pytest.mark.parametrize(
    ("make_texts", "size", "chunk"),
    [
        (patchwork, 50, 100_000),
        (patchwork, 50, 7),
        (two_letter_texts, 9, 5),
        (patchwork, 2, 50),
    ],
)
def test_finds_all_repeated_windows_regardless_of_chunk_size(
    spark, make_texts, size, chunk
):
    texts = make_texts(random.Random(size))
    actual = [set() for _ in texts]
    for row in find_repeated_spans(documents(spark, texts), size, chunk).collect():
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        actual[row.doc_key] = {
            n for span in row.spans for n in range(span.start, span.end)
        }
    assert actual == find_repeated_word_positions(texts, size) and any(actual)


def test_keeps_first_occurrence_and_preserves_surrounding_text(spark):
    passage = generate_text(50, "passage")
    short_passage = generate_text(49, "nearly")
    rows = [
        (7, f"  Ärger\tvor\n{passage.replace(' ', chr(10))}  danach \n"),
        (3, f"{passage} a {short_passage}"),
        (9, f"{short_passage} b"),
        (8, passage),
    ]
    expected = [
        (7, "  Ärger\tvor\ndanach \n", 50),
        (*rows[1], 0),
        (*rows[2], 0),
        (8, "", 50),
    ]
    assert_rows(remove_repeated_passages(documents(spark, rows)), expected)


def test_handles_null_blank_duplicate_and_long_documents(spark, at_scale):
    passage = generate_text(60, "passage")
    long_text = generate_text(150_000, "long")
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, passage),
        (4, passage),
        (5, long_text),
    ]
    changed = [(None, f"nameless {passage}"), (6, f"{long_text} end"), (7, passage)]
    docs = with_conflicting_columns(documents(spark, unchanged + changed))
    expected = [*unchanged, (None, "nameless "), (6, "end")]
    assert_rows(
        keep_first_occurrences(docs), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_removes_only_repeated_passages_from_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    expected = []
    for doc, repeated in zip(
        docs, find_repeated_word_positions([doc.text for doc in docs], 50)
    ):
        tokens = re.findall(r"\s*\S+\s*", doc.text, re.ASCII)
        text = "".join(token for n, token in enumerate(tokens) if n not in repeated)
        expected.append((doc.doc_id, text, len(repeated)))
    assert_rows(texts_without_repeats(spark, sample_dir), expected)
