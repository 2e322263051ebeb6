"""Test encoding and token counts against direct calls to the tokenizer libraries."""

import dataclasses
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from baudbook.llm import bloom
from baudbook.llm.queries import document_token_counts
from baudbook.llm.tables import read_corpus_table
from baudbook.llm.token_counts import count_tokens
from baudbook.llm.tokenization import TOKEN_ID_DTYPE, Tokenizer
from tests.builders import list_part_files
from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def pieces():
    return Tokenizer.load("piece_bpe_32k.model")


def reference_token_counts(tokenizer, rows):
    processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.vocabulary)
    for doc_id, text in rows:
        count = len(processor.encode(text or ""))
        yield doc_id, len((text or "").encode()), count, count > 4096


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_library_for_arbitrary_whitespace(spark, name):
    tokenizer = Tokenizer.load(name)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0 ᠎　'saa1.,é😀\x00",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5_000)]
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.vocabulary)
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = tokenizer.for_tasks(spark)(texts)
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == expected


def test_counts_tokens_for_every_row_without_truncation(
    spark, pieces, tmp_path, at_any_scale
):
    rows = [
        (1, None),
        (2, ""),
        (3, "  <s> É\r\n</s> 😀"),
        (None, "a"),
        (4, "A"),
        (4, "a"),
    ]
    rows += [
        (5, "a " * 4095 + "a"),
        (6, "a " * 4096),
        (7, generate_text(30_000, 1)),
        *[(8, "copy")] * 40,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        count_tokens(docs, pieces, str(tmp_path)), reference_token_counts(pieces, rows)
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, pieces, tmp_path):
    def cache_size_after(texts, tokenizer=pieces):
        assert count_tokens(
            documents(spark, texts), tokenizer, str(tmp_path)
        ).count() == len(texts)
        return spark.read.parquet(str(tmp_path)).count()

    assert cache_size_after(["one", "one", None, ""]) == 2
    files = list_part_files(tmp_path)
    assert (
        cache_size_after(["one", ""]) == cache_size_after([]) == 2
        and list_part_files(tmp_path) == files
    )
    assert cache_size_after(["one", "two", "two"]) == 3
    assert cache_size_after(["one"], Tokenizer.load("byte_bpe_50k.json")) == 4


@pytest.mark.parametrize("limit", ["_CELLS", "CAPACITY"])
def test_cache_misses_are_encoded_once_when_bloom_filter_is_saturated_or_skipped(
    spark, pieces, tmp_path, monkeypatch, at_scale, limit
):
    monkeypatch.setattr(bloom, limit, 1)
    texts = [generate_text(1 + seed % 7, seed) for seed in range(60)]
    count_tokens(documents(spark, texts[:20]), pieces, str(tmp_path))
    rows = list(enumerate([*texts, *texts[15:30]]))
    assert_rows(
        count_tokens(documents(spark, rows), pieces, str(tmp_path)),
        reference_token_counts(pieces, rows),
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(texts)


def test_uses_cached_counts_only_from_committed_batches(spark, pieces, tmp_path):
    batch_dir = tmp_path / f"tokenizer_digest={pieces.version}" / "batch=planted"
    cache_df = spark.sql(
        "SELECT unhex(sha2('one', 256)) AS content_digest, 77L AS n_tokens"
    )
    cache_df.write.parquet(str(batch_dir))
    docs = documents(spark, ["one"])
    assert_rows(count_tokens(docs, pieces, str(tmp_path)), [(0, 3, 77, False)])
    (batch_dir / "_SUCCESS").unlink()
    assert_rows(count_tokens(docs, pieces, str(tmp_path)), [(0, 3, 1, False)])


def test_duplicate_cache_entries_do_not_duplicate_rows(
    spark, pieces, tmp_path, at_any_scale
):
    cache_df = spark.sql(
        "SELECT unhex(sha2('one', 256)) AS content_digest, 77L AS n_tokens"
    )
    for run in ("first", "second"):
        cache_df.write.parquet(
            f"{tmp_path}/tokenizer_digest={pieces.version}/batch={run}"
        )
    counts = count_tokens(documents(spark, ["one", "two"]), pieces, str(tmp_path))
    assert_rows(counts, [(0, 3, 77, False), (1, 3, 1, False)])


def test_tokenizer_version_changes_with_vocabulary(pieces):
    assert dataclasses.replace(pieces, vocabulary=b"other").version != pieces.version


def test_sample_token_counts_match_reference(spark, pieces, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        document_token_counts(spark, sample_dir), reference_token_counts(pieces, rows)
    )
