"""Export stored reports of any name and size as JSON arrays, in reverse line order.

A report is a JSON Lines file or a directory of part files ordered by name. Its array is written
to a single document, `NAME.json`. Large reports are instead written in parallel as chunks named
`NAME.json.N`, which form the array when concatenated in name order. N is the 1-based position of
the chunk's first element.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from baudbook.functions.aggregates import collect_ordered_list
from baudbook.functions.json_text import parse_object
from baudbook.functions.text import first_match
from baudbook.operators.joins import join_lookup
from baudbook.operators.sequences import Sequences
from baudbook.sinks.files import write_files
from baudbook.sources.text_files import TextFiles
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import materialize, materialize_and_check_any

DOCUMENT_BYTES = 32 * 1024 * 1024

# Each chunk contains at most 2**15 lines from a single part file.
_CHUNK_BITS = 15
_CHUNK_KEY = ["name", "file_path", "piece"]


class CorruptReportError(ValueError):
    """Raised when a report contains a line that is not a single JSON object."""


def export_report(
    spark: SparkSession,
    path: str,
    output_dir: str,
    max_document_bytes: int = DOCUMENT_BYTES,
) -> None:
    """Export one report file or directory as `array.json` in a new directory.

    Raises `FileNotFoundError` for an incomplete directory and `CorruptReportError` for a malformed
    line, in both cases before any output is written.
    """
    report = Folder(spark, path)
    if not report.is_file():
        report.require_complete()
    lines_df = TextFiles(spark, path).lines(
        None if report.is_file() else _is_part_file()
    )
    chunks_df, is_corrupt = materialize_and_check_any(
        _pieces(lines_df, F.lit("array")), F.col("bad_lines") > 0
    )
    if is_corrupt:
        raise CorruptReportError(f"{report.path} has lines that are not JSON objects")
    totals_df = chunks_df.agg(*_totals()).withColumn("name", F.lit("array"))
    _write_arrays(chunks_df, totals_df, output_dir, max_document_bytes)


def export_runs(
    spark: SparkSession,
    root: str,
    output_dir: str,
    run_id: int | None = None,
    name_pattern: str = "[^/]+",
) -> DataFrame:
    """Export the reports of one run, or all runs, as `RUN_ID-REPORT.json` in a new directory.

    `name_pattern` is a regex selecting the reports to export. Returns each report's `name`,
    `line_count`, `bad_lines` and a `failed` flag, which is set if it is incomplete or corrupt.
    """
    prefix = "" if run_id is None else f"{run_id}/"
    source = TextFiles(spark, f"{root}/{prefix}")
    report_dir = first_match(
        F.concat(F.lit(prefix), "file_path"), rf"\A(\d+/(?![_.])(?:{name_pattern}))/"
    )
    name = F.replace(report_dir, F.lit("/"), F.lit("-"))
    reports_df = (
        source.files.filter(report_dir.isNotNull())
        .groupBy(name.alias("name"))
        .agg(F.bool_or(F.col("file_path").endswith("/_SUCCESS")).alias("finished"))
    )
    chunks_df = materialize(
        _pieces(source.lines(report_dir.isNotNull() & _is_part_file()), name)
    )
    status_df = materialize(
        chunks_df.unionByName(reports_df, allowMissingColumns=True)
        .groupBy("name")
        .agg(*_totals(), F.bool_or("finished").alias("finished"))
        .withColumn("failed", ~F.col("finished") | (F.col("bad_lines") > 0))
    )
    _write_arrays(chunks_df, status_df.filter("NOT failed"), output_dir, DOCUMENT_BYTES)
    return status_df.select("name", "line_count", "bad_lines", "failed")


def read_array(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read `export_report` output as one row per element, with a 1-based `element_no`."""
    files_df = spark.read.text(
        f"{Folder(spark, export_dir).glob}/array.json*", wholetext=True
    )
    start_pos = F.coalesce(
        first_match("_metadata.file_name", r"\.(\d+)\z").cast("bigint"), F.lit(1)
    )
    json_array = F.concat(F.lit("["), F.btrim("value", F.lit("[,]")), F.lit("]"))
    elements = F.posexplode(
        F.from_json(json_array, ArrayType(schema), {"mode": "FAILFAST"})
    )
    exploded_df = files_df.select(start_pos.alias("first"), elements)
    return exploded_df.selectExpr("first + pos AS element_no", "col.*")


def _is_part_file() -> Column:
    return ~F.col("file_path").rlike(r"(?:\A|/)[_.]")


def _pieces(lines_df: DataFrame, name: Column) -> DataFrame:
    return (
        lines_df.withColumn("object", parse_object("line", "start string"))
        .withColumns({"name": name, "piece": F.shiftright("line_no", _CHUNK_BITS)})
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("object").isNull()).alias("bad_lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
            F.array_join(
                collect_ordered_list("line", "line_no", ascending=False), ","
            ).alias("text"),
        )
    )


def _totals() -> list[Column]:
    metrics = ("line_count", "bad_lines", "bytes")
    return [F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics]


def _write_arrays(
    chunks_df: DataFrame, totals_df: DataFrame, output_dir: str, max_document_bytes: int
) -> None:
    """Write a JSON array for each report in `totals_df`."""
    is_large = F.col("bytes") > max_document_bytes
    totals_df, any_large = materialize_and_check_any(totals_df, is_large)
    files_df = _build_documents(chunks_df, totals_df.filter(~is_large))
    if any_large:
        files_df = files_df.union(_number_chunks(chunks_df, totals_df.filter(is_large)))
    write_files(files_df.toDF("file_path", "file_bytes"), output_dir)


def _build_documents(chunks_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    names_df = totals_df.select("name")
    elements = F.array_join(collect_ordered_list("text", "place", ascending=False), ",")
    return (
        join_lookup(chunks_df, names_df, ["name"], "left_semi")
        .unionByName(names_df, allowMissingColumns=True)
        .withColumn("place", F.struct("file_path", "piece"))
        .groupBy(F.concat("name", F.lit(".json")))
        .agg(F.concat(F.lit("["), elements, F.lit("]")))
    )


def _number_chunks(chunks_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    totals_df = totals_df.selectExpr("name", "line_count AS total")
    counts_df = join_lookup(
        chunks_df.select(*_CHUNK_KEY, "line_count"), totals_df, ["name"]
    )
    positions_df = (
        Sequences.by_sort(counts_df, ["name"], ["file_path", "piece"])
        .with_number("first_line", step_after=F.col("line_count"))
        .to_frame()
        .selectExpr(
            *_CHUNK_KEY,
            "first_line",
            "total + 2 - first_line - line_count AS first_element",
        )
    )
    return join_lookup(chunks_df, materialize(positions_df), _CHUNK_KEY).selectExpr(
        "format_string('%s.json.%015d', name, first_element)",
        "concat(if(first_element = 1, '[', ','), text, if(first_line = 1, ']', ''))",
    )
