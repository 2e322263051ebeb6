"""Write records as JSON Lines."""

from pyspark.sql import DataFrame, DataFrameWriter

from baudbook.schema import RECORD_FIELDS, to_json_keys


def build_records_writer(records_df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits one JSON object per record with all eight keys, even if null."""
    json_df = to_json_keys(records_df.select(*RECORD_FIELDS))
    return json_df.write.format("json").option("ignoreNullFields", False)


def append_records(records_df: DataFrame, path: str) -> None:
    """Append records to a directory as new files, without deduplicating against earlier runs."""
    build_records_writer(records_df).mode("append").save(path)
