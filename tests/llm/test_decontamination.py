"""Tests for benchmark decontamination against a brute-force search of all window-item pairs."""

import math
import random
import re
from collections import Counter
from functools import reduce

import pytest
import xxhash

from baudbook.llm.decontamination import (
    FULL_WEIGHT,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from baudbook.llm.queries import benchmark_leaks
from baudbook.llm.tables import read_corpus_table
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def shingles(text):
    tokens = re.findall(r"[a-z0-9]+", text.lower())
    return [
        reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed),
            tokens[i : i + 5],
            42,
        )
        for i in range(len(tokens) - 4)
    ]


def exhaustive_search(texts, items, config):
    items = [shingles(item) for item in items]
    item_freq = Counter(shingle for item in items for shingle in set(item))

    def sum_weights(hashes):
        return sum(
            math.ceil(FULL_WEIGHT / math.log2(max(item_freq[s], 1) + 1)) for s in hashes
        )

    def simhash(hashes):
        return [
            2 * sum_weights(s for s in hashes if s >> bit & 1) > sum_weights(hashes)
            for bit in range(64)
        ]

    for doc_id, doc in enumerate(map(shingles, texts)):
        for item_id, item in enumerate(items):
            matches = []
            for start in range(max(len(doc) - len(item), 0) + 1):
                window = doc[start : start + len(item)]
                overlap = sum_weights((Counter(window) & Counter(item)).elements())
                similarity = overlap / (
                    sum_weights(window) + sum_weights(item) - overlap
                )
                if similarity >= config.min_similarity:
                    distance = sum(
                        a != b for a, b in zip(simhash(window), simhash(item))
                    )
                    if distance <= config.max_distance:
                        matches.append((-similarity, start, len(window) + 4, distance))
            if matches:
                yield doc_id, item_id, -min(matches)[0], *min(matches)[1:]


def generate_edited_copies():
    rng = random.Random(1)
    instruction = words(14, "instruction")
    items = [words(size, size) for size in (5, 12, 40, 60, 90)]
    items += [instruction + words(size, f"task {size}") for size in (6, 7, 20, 50)]
    items.append(["ha"] * 30 + words(10, "laugh"))
    texts = []
    for n in range(120):
        edited = list(items[n % len(items)])
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        prefix, suffix = (words(rng.choice([0, 3, 25]), f"{n} {side}") for side in "ba")
        texts.append(" ".join(prefix + edited + suffix))
    return texts, [" ".join(item) for item in items]


@pytest.mark.parametrize(
    ("matching", "scale"),
    [
        (MatchConfig(), None),
        (MatchConfig(min_similarity=0.5, max_distance=9, blocks=4), "at_scale"),
    ],
)
def test_find_contamination_matches_exhaustive_search(request, spark, matching, scale):
    if scale:
        request.getfixturevalue(scale)
    texts, items = generate_edited_copies()
    expected = list(exhaustive_search(texts, items, matching))
    assert 10 < sum(row[2] < 1 for row in expected) and len(expected) < len(texts)
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items)), matching
    )
    assert_rows(actual, expected)


def test_drops_only_contaminated_rows(spark):
    item = generate_text(20, "item")
    long_item = generate_text(3_000, "long item")
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        *[(None, item)] * 2,
        (2, f"{generate_text(150_000, 'long document')} {item}"),
        (3, long_item[10_000:14_000]),
    ]
    clean = [
        (1, "same id"),
        (None, None),
        (4, ""),
        (5, "too short"),
        *[(6, item[:100])] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, contaminated + clean))
    actual = drop_contaminated(docs, with_conflicting_columns(benchmark(spark, items)))
    assert actual.columns == docs.columns
    assert_rows(actual, [(*row, *CONFLICTING_COLUMNS) for row in clean])


@pytest.mark.parametrize("empty_side", ["documents", "benchmark"])
def test_empty_table_produces_no_matches(spark, empty_side):
    rows = {
        "documents": [(1, generate_text(9, 1))],
        "benchmark": [(1, generate_text(9, 1))],
        empty_side: [],
    }
    docs = documents(spark, rows["documents"])
    assert_rows(
        drop_contaminated(docs, benchmark(spark, rows["benchmark"])), rows["documents"]
    )


def test_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = {
        (d.doc_id, item.item_id) for d in docs for item in items if item.text in d.text
    }
    actual = (
        benchmark_leaks(spark, sample_dir)
        .filter("similarity = 1")
        .select("doc_id", "item_id")
    )
    assert expected
    assert_rows(actual, expected)
