"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the corpus table directory.
All but the last return the retained documents with their input columns. Every stage accepts empty
input, nulls in any column, duplicate rows and extra columns; see the underlying operator for how
each case is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.llm.decontamination import drop_contaminated
from baudbook.llm.language import fit_language_model, filter_by_language_score
from baudbook.llm.queries import build_packing_plan
from baudbook.llm.simhash import drop_near_duplicates
from baudbook.llm.suffix_dedup import keep_first_occurrences
from baudbook.llm.tables import read_corpus_table
from baudbook.session import build_session
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import output_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts matching no language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and recompute `n_chars`."""
    return keep_first_occurrences(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each output as Parquet for the next stage to read.

    Pass the `output_dir` of an interrupted run to resume after its last completed stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = Folder(spark, output_path(spark, output_dir, "corpus"))
    for name, stage in STAGES:
        stage_dir = root / name
        if not stage_dir.is_complete():
            stage_dir.write_once(stage(spark, docs, sf_dir).write.format("parquet"))
        docs = spark.read.parquet(stage_dir.glob)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results, new or of a stopped run"
    )
    args = parser.parse_args()
    packing_plan = run(build_session(), args.tables, args.output)
    print(
        f"{packing_plan.count()} pieces planned in {args.output}/corpus/{STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
