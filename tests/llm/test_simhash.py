"""Test SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from baudbook.llm.queries import near_duplicate_documents
from baudbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    cluster_near_duplicates,
)
from baudbook.llm.tables import read_corpus_table
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int("0" + "".join("01"[2 * b.count("1") > len(bits)] for b in zip(*bits)), 2)


def find_near_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def reference_connected_components(num_nodes, edges):
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return list(map(find, range(num_nodes)))


@settings(database=None, deadline=None)
@given(st.text("abAB Éé\t\n\x0b\x0c\r\x1c\x85\xa0😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_long_text_fingerprint_uses_all_shingles():
    text = generate_text(80_000, "long")
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(3, 1024), (3, 40), (6, 1024), (0, 1024)]
)
def test_connected_components_match_brute_force(spark, distance, cell_limit):
    rng, fingerprints = random.Random(distance), set()
    for size, num_mutable_bits in [(500, 20), *[(8, 64)] * 100]:
        value, mutable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_mutable_bits
        )
        for _ in range(size):
            value ^= sum(
                1 << bit for bit in rng.sample(mutable_bits, rng.randrange(1, 8))
            )
            fingerprints.add(value - 2**63)
    node_ids = {value: n for n, value in enumerate(fingerprints)}
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(node_ids))
    edges = link_fingerprints(fingerprints_df, distance, cell_limit).collect()
    node_pairs = [[node_ids[endpoint] for endpoint in edge] for edge in edges]
    expected = reference_connected_components(
        len(node_ids), find_near_pairs(node_ids, distance)
    )
    assert reference_connected_components(len(node_ids), node_pairs) == expected


def test_splits_oversized_cell_with_identical_bit_counts(spark):
    # Each segment is 01 or 10, so all bit counts match and neighbours are at Hamming distance 2.
    fingerprints = [
        sum((1 + (n >> s & 1)) << 2 * s for s in range(9)) for n in range(512)
    ]
    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), 2, cell_limit=20
    )
    node_pairs = [
        [fingerprints.index(endpoint) for endpoint in edge] for edge in edges.collect()
    ]
    assert reference_connected_components(512, node_pairs) == [0] * 512
    assert (
        max((fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in node_pairs) < 18
    )


def test_clusters_blank_texts_together_and_preserves_all_rows(spark):
    docs = documents(
        spark, [(5, None), (3, ""), (3, ""), (None, " \n"), (None, "One  two")]
    )
    singleton_hash = f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"
    expected = [(doc_id, "0" * 16, 3) for doc_id in (5, 3, 3, None)] + [
        (None, singleton_hash, None)
    ]
    assert_rows(cluster_near_duplicates(with_conflicting_columns(docs)), expected)


def test_keeps_exactly_one_row_per_cluster(spark, at_scale):
    text = generate_text(5_000, "text")
    other = generate_text(100, "other")
    unique_rows = [
        (2, f"{text} more"),
        (7, other),
        (7, "same id"),
        (None, "no id"),
        (8, None),
    ]
    duplicates = [(n, text.upper()) for n in range(10, 60)] + [
        (7, other),
        (None, other),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, unique_rows + duplicates))
    )
    assert_rows(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in unique_rows])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    roots = reference_connected_components(len(docs), find_near_pairs(fingerprints, 3))
    expected = [
        (d.doc_id, f"{fp:016x}", docs[r].doc_id)
        for d, fp, r in zip(docs, fingerprints, roots)
    ]
    assert_rows(near_duplicate_documents(spark, sample_dir), expected)
