"""Build a manifest and parse records from a folder of downloaded index pages and listings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.functions.text import all_matches, matches
from baudbook.functions.urls import directory, escape_path, unescape_path
from baudbook.plans.crawl.manifest import LISTING_NAME_PATTERN, listing_url
from baudbook.plans.listings.parser import parse_lines
from baudbook.sinks.files import write_files
from baudbook.sinks.records import append_records
from baudbook.sinks.tables import write_table
from baudbook.sources.text_files import TextFiles
from baudbook.storage.folders import Folder

OUTPUT_NAME = "output.json"

# Matches Spark's JSON part files, the _SUCCESS marker and their checksum files.
_OUTPUT_FILE_PATTERN = r"\.?(?:part-\d+-[0-9a-f-]{36}[-.]c\d+\.json|_SUCCESS)(?:\.crc)?"
_FILE_KEY = ["folder", "file_name"]


class DownloadFolder:
    """A folder of crawled files. Parsed records are appended to its `output_name` subfolder.

    If a regular file has that name, it is left intact and the subfolder gets a `.d` suffix. Only
    the output files of earlier runs are skipped; all other files are read regardless of name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        output_name: str = OUTPUT_NAME,
        escaped: bool = False,
    ) -> None:
        root = Folder(spark, path)
        output_name += ".d" if (root / output_name).is_file() else ""
        self.output = root / output_name
        self._texts = TextFiles(spark, path)
        self._is_input = ~matches(
            "file_path", f"{re.escape(output_name)}/{_OUTPUT_FILE_PATTERN}"
        )
        self._path = unescape_path("file_path") if escaped else F.col("file_path")

    @classmethod
    def unpack(cls, files: DataFrame, path: str) -> DownloadFolder:
        """Extract archived files (`file_path`, `file_bytes`) to `files/` under a new folder."""
        stored_path = F.concat(F.lit("files/"), escape_path("file_path"))
        write_files(files.withColumn("file_path", stored_path), path)
        folder = Folder(files.sparkSession, path) / "files"
        if not folder.exists():
            folder.create()
        return cls(folder.spark, folder.path, escaped=True)

    def lines(self, suffix: str = "") -> DataFrame:
        """Return the decoded, numbered lines of the input files whose path ends with `suffix`."""
        input_lines = self._texts.lines(self._is_input & self._path.endswith(suffix))
        return input_lines.withColumn("file_path", self._path)

    def parse(self) -> DataFrame:
        """Parse every file, append the records to `output`, and return them.

        Non-listing files, such as index pages, contain no separator and so produce no records.
        """
        records = parse_lines(self.lines(), file="file_path")
        append_records(records, self.output.path)
        return records

    def write_manifest(self, base_url: str, path: str) -> DataFrame:
        """Write and return a manifest of the listings mentioned by each `folder`'s index pages."""
        file_keys = F.explode(all_matches("line", LISTING_NAME_PATTERN)).alias(
            "file_key"
        )
        manifest = (
            self.lines(".html")
            .select(directory("file_path").alias("folder"), file_keys)
            .groupBy("folder", "file_key")
            .agg(F.count("*").alias("mentions"))
            .select(
                "folder",
                F.concat("file_key", F.lit(".txt")).alias("file_name"),
                "mentions",
                listing_url(F.lit(base_url)).alias("target_url"),
            )
        )
        return write_table(manifest, path, "json")

    def account(self, manifest: DataFrame, records: DataFrame) -> DataFrame:
        """Reconcile saved and requested files, returning `mentions`, `record_count` and `outcome`."""
        saved_files = self._texts.files.filter(self._is_input).select(
            *_split_path(self._path), F.lit(True).alias("is_saved")
        )
        record_counts = records.groupBy(*_split_path(F.col("file_path"))).agg(
            F.count("*").alias("record_count")
        )
        outcome = (
            F.when(F.col("file_name").endswith(".html"), "index")
            .when(F.col("mentions") == 0, "unlisted")
            .when(F.col("is_saved").isNull(), "missing")
            .when(F.col("record_count") == 0, "no_records")
            .otherwise("parsed")
        )
        return (
            saved_files.join(record_counts, _FILE_KEY, "left")
            .join(manifest, _FILE_KEY, "full")
            .fillna(0, ["mentions", "record_count"])
            .select(
                *_FILE_KEY,
                "mentions",
                "target_url",
                "record_count",
                outcome.alias("outcome"),
            )
        )


def _split_path(path: Column) -> list[Column]:
    return [
        directory(path).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
    ]
