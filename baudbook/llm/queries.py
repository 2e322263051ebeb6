"""Queries that run the training-data operators on corpus tables with standard settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.llm import warc
from baudbook.llm.decontamination import find_contamination
from baudbook.llm.language import fit_language_model, identify_languages
from baudbook.llm.main_text import extract_main_text
from baudbook.llm.packing import split_into_pieces, pack_pieces
from baudbook.llm.simhash import cluster_near_duplicates
from baudbook.llm.suffix_dedup import remove_repeated_passages
from baudbook.llm.tables import read_corpus_table
from baudbook.llm.token_counts import count_tokens
from baudbook.llm.tokenization import Tokenizer
from baudbook.llm.top_k import quantise, top_k
from baudbook.storage.scratch import materialize, output_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict every document's language."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back, and return record metadata."""
    path = output_path(spark, output_dir, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path).select(
        F.col("headers")[warc.PAGE_ID_HEADER].cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *("record_type", "record_id", "refers_to", "status"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        materialize(records), ["page_id", *payload_cols]
    ).selectExpr(
        "page_id",
        *(
            f"if(record_type = 'revisit', original.{col}, {col}) AS {col}"
            for col in payload_cols
        ),
        "record_type",
        "original.page_id AS refers_to",
        "status",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens. A later run with the same `output_dir` reuses the counts."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.load("piece_bpe_32k.model"),
        cache_dir=output_path(spark, output_dir, "token_counts"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan for packing the documents into 1024-token sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by dot product for each vector whose id is divisible by 50."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by SimHash fingerprints within Hamming distance 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, max_distance=3)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum replacing its token ids."""
    pieces = split_into_pieces(
        docs, Tokenizer.load("byte_bpe_50k.json"), end_id=2, capacity=1024
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, capacity=1024)
