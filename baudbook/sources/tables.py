"""Readers for a collection's Parquet tables. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.schema import RECORD_FIELDS, string_columns

BATCH_BYTES = 8 * 1024**3

_RECORD_FIELDS_DDL = string_columns(RECORD_FIELDS)

SCHEMAS = {
    "index_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "pages": "page_id bigint, url string, html string",
    "downloads": (
        "file_id bigint, page_id bigint, url string, fetched_at timestamp, http_status int"
    ),
    "listing_lines": "file_id bigint, line_no bigint, line string",
    "listing_files": "file_path string, file_bytes binary",
    "board_records": f"record_id bigint, {_RECORD_FIELDS_DDL}, collected_at timestamp",
    "record_feed": f"delivery_id bigint, {_RECORD_FIELDS_DDL}, collected_at timestamp, arrived_at timestamp",
    "record_lines": "line_id bigint, line string",
    "area_codes": "area_code string, state_code string",
    "area_code_lines": "line_no bigint, line string",
    "report_lines": "run_id bigint, report string, line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `NAME.parquet` from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the directory `NAME.parquet` as a streaming file source.

    A backlog is processed in micro-batches of about `batch_bytes`.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
