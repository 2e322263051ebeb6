"""Read a directory of text files of unknown encoding into a DataFrame of numbered lines.

Spark's built-in file sources skip names that start with `_` or `.`, and infer a codec from the
extension. Here tasks list and read the files directly, so every file is decoded the same way.
"""

import posixpath
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baudbook.storage.folders import Folder
from baudbook.storage.scratch import materialize_and_check_any
from baudbook.storage.task_files import resolve_filesystem

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_END = r"\r\n|\n|\r"
_SPLIT_BYTES = 16 * 1024 * 1024
_SEARCH_BYTES = 64 * 1024
_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "file_size": pa.int64()})


class TextFiles:
    """Reader for a single file or all files under a directory, regardless of name.

    `files` holds each `file_size` and `file_path`, relative to the directory or to the single
    file's parent. Files over `split_bytes` are split across tasks without affecting the result.
    """

    def __init__(
        self, spark: SparkSession, path: str, split_bytes: int = _SPLIT_BYTES
    ) -> None:
        source = Folder(spark, path)
        if not source.exists():
            raise FileNotFoundError(f"nothing lies at {source.path}")
        self._root = source.parent.path if source.is_file() else source.path
        self._split_bytes = split_bytes
        self._tasks = spark.sparkContext.defaultParallelism
        schema = "file_path string, file_size bigint"
        initial_path = F.lit(source.name if source.is_file() else "").alias("file_path")
        entries = (
            spark.range(1, numPartitions=1)
            .select(initial_path, F.lit(None).cast("bigint").alias("file_size"))
            .mapInArrow(
                partial(_list_entries, root=self._root, recursive=False), schema
            )
            .repartition(self._tasks, "file_path")
            .mapInArrow(partial(_list_entries, root=self._root, recursive=True), schema)
        )
        self.files, self._any_split = materialize_and_check_any(
            entries, F.col("file_size") > split_bytes
        )

    def lines(self, condition: Column | None = None) -> DataFrame:
        """Return `file_path`, `line_no`, `line` and `charset` for `files` matching `condition`.

        A file is decoded as UTF-8, with its BOM stripped, if it is entirely valid UTF-8, and as
        ISO-8859-1 otherwise. Lines end at CRLF, LF or CR and are numbered from 1. File contents
        are never shuffled.
        """
        last_byte = F.col("file_size") - 1
        split_size = F.lit(self._split_bytes)
        splits = (
            (self.files if condition is None else self.files.filter(condition))
            .filter("file_size > 0")
            .withColumn("start", F.explode(F.sequence(F.lit(0), last_byte, split_size)))
        )
        is_utf_8 = F.is_valid_utf8(F.col("bytes").cast("string"))
        line_offset = F.lit(0)
        if self._any_split:
            split_stats = self._measure(
                splits.filter(last_byte >= split_size), is_utf_8
            )
            splits = splits.join(split_stats, ["file_path", "start"], "left")
            is_utf_8 = F.coalesce("valid", is_utf_8)
            line_offset = F.coalesce("before", F.lit(0))

        raw_text = F.col("bytes").cast("string")
        text = (
            F.when(F.col("charset") == LATIN_1, F.decode("bytes", LATIN_1))
            .when(F.col("start") == 0, F.regexp_replace(raw_text, _BYTE_ORDER_MARK, ""))
            .otherwise(raw_text)
        )
        return (
            self._with_bytes(splits)
            .withColumn("charset", F.when(is_utf_8, UTF_8).otherwise(LATIN_1))
            .select(
                "file_path", "charset", line_offset.alias("before"), text.alias("text")
            )
            .select("*", F.posexplode(_lines_of(F.col("text"))))
            .selectExpr(
                "file_path", "before + pos + 1L AS line_no", "col AS line", "charset"
            )
        )

    def _measure(self, splits: DataFrame, is_utf_8: Column) -> DataFrame:
        """Compute each split's line offset (`before`) and its file's UTF-8 validity (`valid`)."""
        line_count = F.coalesce(
            F.array_size(_lines_of(F.decode("bytes", LATIN_1))), F.lit(0)
        )
        file_window = Window.partitionBy("file_path")
        split_stats = self._with_bytes(splits).select(
            "file_path", "start", line_count.alias("lines"), is_utf_8.alias("valid")
        )
        return split_stats.select(
            "file_path",
            "start",
            (F.sum("lines").over(file_window.orderBy("start")) - F.col("lines")).alias(
                "before"
            ),
            F.bool_and("valid").over(file_window).alias("valid"),
        )

    def _with_bytes(self, splits: DataFrame) -> DataFrame:
        reader = partial(_read_splits, root=self._root, split_bytes=self._split_bytes)
        schema = splits.withColumn("bytes", F.lit(b"")).schema
        return splits.repartition(self._tasks, "file_path", "start").mapInArrow(
            reader, schema
        )


def read_lines(
    spark: SparkSession, path: str, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Read the lines of a file, or of all files under a directory; see `TextFiles.lines`."""
    return TextFiles(spark, path, split_bytes).lines()


def _lines_of(text: Column) -> Column:
    lines = F.split(F.regexp_replace(text, rf"(?:{_LINE_END})\z", ""), _LINE_END)
    return F.when(text != "", lines)


def _list_entries(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each entry with a null size into its file listing. Directories get a null size."""
    file_system, base_path = resolve_filesystem(root)
    prefix = f"{base_path.rstrip('/')}/"
    for batch in batches:
        yield batch.drop_null().cast(_ENTRY_SCHEMA)
        for name in batch["file_path"].filter(batch["file_size"].is_null()).to_pylist():
            entries = [file_system.get_file_info(posixpath.normpath(prefix + name))]
            if not entries[0].is_file:
                selector = fs.FileSelector(entries[0].path, recursive=recursive)
                entries = file_system.get_file_info(selector)
            entries = [
                info
                for info in entries
                if info.is_file
                or (info.type == fs.FileType.Directory and not recursive)
            ]
            paths = [info.path.removeprefix(prefix) for info in entries]
            yield pa.record_batch(
                [paths, [i.size if i.is_file else None for i in entries]], _ENTRY_SCHEMA
            )


def _read_splits(
    batches: Iterator[pa.RecordBatch], root: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Add a `bytes` column containing the lines that start in each split."""
    file_system, base_path = resolve_filesystem(root)

    def read_split(split: dict) -> bytes:
        with file_system.open_input_file(
            f"{base_path.rstrip('/')}/{split['file_path']}"
        ) as file:
            end = min(split["start"] + split_bytes, split["file_size"])
            start = _find_line_start(file, split["start"], end)
            if start == end:
                return b""
            return file.read_at(
                _find_line_start(file, end, split["file_size"]) - start, start
            )

    for batch in batches:
        buffer, buffered_bytes = [], 0
        for stop, split in enumerate(batch.to_pylist(), 1):
            buffer.append(read_split(split))
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= _SPLIT_BYTES or stop == len(batch):
                yield batch[stop - len(buffer) : stop].append_column(
                    "bytes", pa.array(buffer)
                )
                buffer, buffered_bytes = [], 0


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after `position`, capped at `limit`."""
    while 0 < position < limit:
        # Read one byte of lookahead to distinguish CRLF from CR.
        line_end = re.search(
            _LINE_END.encode(), file.read_at(_SEARCH_BYTES + 1, position - 1)
        )
        if line_end and line_end.start() < _SEARCH_BYTES:
            return min(position - 1 + line_end.end(), limit)
        position += _SEARCH_BYTES
    return min(position, limit)
