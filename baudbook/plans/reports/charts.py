"""Conversion of count report lines into the JSON arrays that charts load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.aggregates import collect_ordered_list
from baudbook.functions.json_text import parse_object
from baudbook.sinks.files import write_files
from baudbook.storage.scratch import materialize

_FILE_KEY = ["run_id", "report"]
# Lines are first concatenated in chunks of at most 2**12 to parallelize sorting a large file.
_CHUNK_BITS = 12


def build_chart_arrays(lines: DataFrame) -> DataFrame:
    """Concatenate each report file's lines, unchanged and in reverse order, into `chart_json`.

    A count report has one line per year and state, so array size does not grow with record count.
    `chart_json` is null for files with `bad_lines`, e.g. a line truncated by an interrupted run.
    """
    concatenated = F.array_join(
        collect_ordered_list("line", "line_no", ascending=False), ","
    )
    is_valid = F.col("bad_lines") == 0
    chunks = (
        lines.withColumn("object", parse_object("line", "start string"))
        .groupBy(*_FILE_KEY, F.shiftright("line_no", _CHUNK_BITS).alias("piece"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("object").isNull()).alias("bad_lines"),
            concatenated.alias("text"),
        )
        .withColumns(
            {"line_no": F.col("piece"), "line": F.when(is_valid, F.col("text"))}
        )
    )
    files = chunks.groupBy(*_FILE_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("bad_lines").alias("bad_lines"),
        F.concat(F.lit("["), concatenated, F.lit("]")).alias("chart_json"),
    )
    return files.withColumn("chart_json", F.when(is_valid, F.col("chart_json")))


def export_charts(lines: DataFrame, path: str) -> DataFrame:
    """Write `RUN_ID-REPORT.json` for each valid report file to a new directory.

    Returns the output of `build_chart_arrays`.
    """
    charts = materialize(build_chart_arrays(lines))
    documents = charts.filter(F.col("chart_json").isNotNull()).select(
        F.format_string("%d-%s.json", "run_id", F.url_encode("report")).alias(
            "file_path"
        ),
        F.col("chart_json").alias("file_bytes"),
    )
    write_files(documents, path)
    return charts
