"""Text similarity and spelling matches, checked against brute-force reference results."""

import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from baudbook.operators.jaccard import candidate_pairs, similar_pairs
from baudbook.operators.spelling import find_preferred_spellings
from baudbook.plans.matching import queries
from baudbook.sources.tables import read_table
from tests.builders import make_df
from tests.comparison import assert_rows, fold_text, get_physical_plan


def find_similar_pairs(entries):
    """Return trigram Jaccard similarities >= 0.8 for same-scope pairs of (scope, id, text)."""
    trigrams_by_scope = defaultdict(list)
    for scope, entry_id, text in sorted(entries):
        trigrams_by_scope[scope].append(
            (entry_id, {text[n : n + 3] for n in range(len(text) - 2)})
        )
    return {
        (left_id, right_id, scope): similarity
        for scope, trigram_sets in trigrams_by_scope.items()
        for (left_id, left), (right_id, right) in itertools.combinations(
            trigram_sets, 2
        )
        if (similarity := len(left & right) / len(left | right)) >= 0.8
    }


def assert_high_recall_no_false_positives(pairs_df, expected):
    rows = pairs_df.collect()
    actual = {tuple(row[:3]): row.similarity for row in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert expected and len(expected) - len(actual) <= math.ceil(0.01 * len(expected))


@pytest.mark.parametrize("crowded_bucket", [2, 64])
def test_similar_pairs(spark, at_any_scale, crowded_bucket):
    rng = random.Random(4)
    texts = [
        f"the same long beginning {''.join(rng.choices('ab𝔸', k=6))}"
        for _ in range(120)
    ]
    texts += ["abc", "aaaa", "aaaaaa", "x" * 5_000 + "the end", "x" * 9_000 + "the end"]
    entries = [
        (str(entry_id % 10 == 5), entry_id, text) for entry_id, text in enumerate(texts)
    ]
    df = make_df(spark, "scope string, id bigint, text string", entries)
    pairs_df = similar_pairs(df, ["scope"], 0.8, crowded_bucket)
    assert_high_recall_no_false_positives(pairs_df, find_similar_pairs(entries))


def test_templated_texts_yield_few_candidates_without_false_negatives(spark):
    entry_ids = random.Random(5).sample(range(10**6, 10**7), 8_000)
    entries = [("512", n, f"the night owl board node {n} unknown") for n in entry_ids]
    df = make_df(spark, "scope string, id bigint, text string", entries)
    candidates = set(map(tuple, candidate_pairs(df, ["scope"], 0.8).collect()))
    assert len(candidates) < 2 * len(entries)
    assert (
        set() < {pair[:2] for pair in find_similar_pairs(entries[:1_500])} <= candidates
    )


def test_hot_bucket_of_long_near_duplicates_is_paired_in_tiles(spark):
    prefix = "".join(map(chr, range(0x400, 0x480)))
    entries = [("a", n, prefix[: 95 + n % 12] + chr(0x4E00 + n)) for n in range(300)]
    df = make_df(spark, "scope string, id bigint, text string", entries)
    assert_high_recall_no_false_positives(
        similar_pairs(df, ["scope"], 0.8, 2), find_similar_pairs(entries)
    )


@pytest.mark.parametrize("collection", ["sample_dir", "awkward_dir"])
def test_similar_boards(spark, request, collection):
    data_dir = request.getfixturevalue(collection)
    first_ids = {}
    for record in sorted(read_table(spark, data_dir, "board_records").collect()):
        name = fold_text(record.name)
        sysop = fold_text(record.sysop)
        if record.phone is not None and name and sysop:
            first_ids.setdefault(
                (record.phone[:3], f"{name} {sysop}"), record.record_id
            )
    expected = find_similar_pairs(
        (area, record_id, label) for (area, label), record_id in first_ids.items()
    )
    assert_high_recall_no_false_positives(
        queries.similar_boards(spark, data_dir), expected
    )


def generate_single_edit_variants(word, alphabet, swaps):
    """Return all strings within one edit of `word`, including transpositions if `swaps` is set."""
    splits = [(word[:n], word[n:]) for n in range(len(word) + 1)]
    edits = {
        a + inserted + b[num_deleted:]
        for a, b in splits
        for inserted in ["", *alphabet]
        for num_deleted in (0, 1)
    }
    return edits | {a + b[1::-1] + b[2:] for a, b in splits if swaps}


@pytest.mark.parametrize("swaps", [False, True])
def test_prefers_highest_weight_spelling_within_one_edit(spark, swaps):
    rng, alphabet = random.Random(5), "ab𝔸"
    weights = {
        (
            scope,
            prefix + "".join(rng.choices(alphabet, k=rng.randint(1, 6))),
        ): rng.randint(1, 9)
        for scope, prefix in itertools.product("xy", ["", "ab" * 31])
        for _ in range(60)
    }

    def find_best_match(scope, word):
        candidates = [
            variant
            for variant in generate_single_edit_variants(word, alphabet, swaps)
            if (scope, variant) in weights
        ]
        preferred = min(
            candidates, key=lambda variant: (-weights[scope, variant], variant)
        )
        return preferred, weights[scope, preferred]

    rows = [(*key, weight) for key, weight in weights.items()]
    spellings_df = make_df(spark, "scope string, spelling string, weight bigint", rows)
    expected = [
        (*row, *find_best_match(*row[:2]))
        for row in rows
        if find_best_match(*row[:2])[0] != row[1]
    ]
    assert_rows(find_preferred_spellings(spellings_df, ["scope"], swaps), expected)


def test_detects_single_edit_at_any_position_and_word_length(spark):
    words = ["abcdefg"[:length] for length in range(1, 8)]
    pairs = [
        (word, typo)
        for word in words
        for typo in generate_single_edit_variants(word, "z", True) - {word}
    ]
    rows = [
        (n, *row)
        for n, (word, typo) in enumerate(pairs)
        for row in ((word, 2), (typo, 1))
    ]
    spellings_df = make_df(spark, "scope int, spelling string, weight bigint", rows)
    expected = [(n, typo, 1, word, 2) for n, (word, typo) in enumerate(pairs)]
    assert_rows(find_preferred_spellings(spellings_df, ["scope"], swaps=True), expected)


def test_spellings_are_not_shuffled_once_per_character(spark):
    spellings_df = make_df(
        spark, "spelling string, weight bigint", [("lantern", 2), ("lantren", 1)]
    )
    preferred_df = find_preferred_spellings(spellings_df, [], swaps=True)
    assert not re.search("Exchange .*remainder", get_physical_plan(preferred_df))
    assert_rows(preferred_df, [("lantren", 1, "lantern", 2)])


def test_finds_matches_among_many_spellings_with_shared_prefix(spark, at_any_scale):
    rows = [(f"night clerk {number}", number) for number in range(10, 60)]
    spellings_df = make_df(
        spark, "spelling string, weight bigint", [*rows, ("", 1), ("a", 2)]
    )
    best_matches = {
        number: 50 + number % 10 if number < 50 else 59 for number in range(10, 59)
    }
    expected = [
        (f"night clerk {n}", n, f"night clerk {m}", m) for n, m in best_matches.items()
    ]
    assert_rows(
        find_preferred_spellings(spellings_df, []), [*expected, ("", 1, "a", 2)]
    )
