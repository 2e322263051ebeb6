"""End-to-end tests for the corpus pipeline, using a corpus with one case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from baudbook.llm.tables import SCHEMAS
from tests.builders import make_df, list_part_files
from tests.llm.corpus import generate_text, with_conflicting_columns

ITEM = generate_text(20, "item")
PASSAGE = generate_text(60, "passage")
ESSAY = generate_text(4_000, "essay")
TEXTS = {
    1: ESSAY,
    2: f"{PASSAGE} {generate_text(80, 2)}",
    3: None,
    4: "12 + 34",
    5: f"{ESSAY} postscript",
    6: f"{generate_text(80, 6)} {PASSAGE}",
    7: f"{generate_text(80, 7)} {ITEM}",
    None: generate_text(30, "nameless"),
}


def write_corpus(spark, folder, texts):
    rows = [(doc_id, text, "en", None, None) for doc_id, text in texts]
    docs = with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows))
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    folder = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (1, ESSAY)]
    )
    corpus_pipeline.run(spark, folder, output_dir=folder)
    return folder


def test_each_stage_consumes_previous_stage_output(spark, finished):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    outputs = [spark.read.parquet(f"{finished}/corpus/{name}") for name in stage_names]
    ids = [sorted(row.doc_id or 0 for row in df.collect()) for df in outputs]
    assert ids[:4] == [
        [0, 1, 1, 2, 5, 6, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 6],
    ]
    assert set(ids[4]) == {0, 1, 2, 6}
    input_docs = spark.read.parquet(f"{finished}/documents.parquet")
    assert all(df.dtypes == input_docs.dtypes for df in outputs[:4])
    texts = {row.doc_id: row.text for row in outputs[3].collect()}
    assert texts[2] == TEXTS[2] and texts[6] == f"{generate_text(80, 6)} "
    assert outputs[3].filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()


def test_rerun_skips_completed_stages(spark, finished):
    files_before = list_part_files(finished)
    assert (
        "sequence_id"
        in corpus_pipeline.run(spark, finished, output_dir=finished).columns
    )
    assert list_part_files(finished) == files_before


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
