"""Tests for document join strategies and the Bloom filter that reduces shuffled text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from baudbook.llm import bloom
from baudbook.llm.documents import document_key, join_document_results
from baudbook.storage.scratch import materialize

# `_cell` collides with a column name that the Bloom filter uses internally.
SCHEMA = "doc_id bigint, text string, _cell string"
ROWS = [
    *[(n, f"text {n}", "own") for n in range(40)],
    *[(3, "text 3", "own"), (4, "text 4", "own"), (3, "another text", None)],
    *[(None, "text 6", "own"), (None, None, None), (50, None, "own"), (51, "", "own")],
]
FLAGGED_DOCUMENTS = {
    (3, "text 3"),
    (None, "text 6"),
    (50, None),
    *(row[:2] for row in ROWS[20:35]),
}


@pytest.fixture(params=["broadcast", "screened", "crowded filter", "beyond the filter"])
def by_any_plan(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("at_scale")
    if request.param == "crowded filter":
        monkeypatch.setattr(bloom, "_CELLS", 1)
    if request.param == "beyond the filter":
        monkeypatch.setattr(bloom, "CAPACITY", 0)


def make_findings_df(spark, flagged_docs):
    documents = spark.createDataFrame(list(flagged_docs), "doc_id bigint, text string")
    return materialize(documents.select(*document_key(), F.lit(True).alias("found")))


def test_each_join_type_returns_same_rows_across_strategies(spark, by_any_plan):
    docs = materialize(spark.createDataFrame(ROWS, SCHEMA))
    findings = make_findings_df(spark, FLAGGED_DOCUMENTS)
    matched = Counter(row for row in ROWS if row[:2] in FLAGGED_DOCUMENTS)
    expected = {"inner": matched, "semi": matched, "anti": Counter(ROWS) - matched}
    for how, rows in expected.items():
        assert (
            Counter(
                row.doc[:]
                for row in join_document_results(docs, findings, how).collect()
            )
            == rows
        )
    left_join_rows = join_document_results(docs, findings, "left").collect()
    assert Counter((row.doc[:], bool(row.found)) for row in left_join_rows) == Counter(
        (row, row[:2] in FLAGGED_DOCUMENTS) for row in ROWS
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = bloom.screen(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    assert non_matches.filter("id % 10 = 0").isEmpty()
    assert 200_000 - non_matches.count() == candidates.count() < 20_100


def test_empty_bloom_filter_returns_no_candidates(spark):
    candidates, non_matches = bloom.screen(spark.range(5), spark.range(0), ["id"])
    assert (candidates.count(), non_matches.count()) == (0, 5)
