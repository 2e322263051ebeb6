"""Output directories with success markers, so that partial writes can be ignored."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"
_SET_ASIDE = "_set_aside"
_MARK_SUCCESS_CONFIG = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Folder:
    """A directory on any file system that Spark can write to. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self._location.getParent().toString())

    @property
    def glob(self) -> str:
        """The glob-escaped path for Spark's readers; see `escape_glob`."""
        return escape_glob(self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._fs.isFile(self._location)

    def is_complete(self) -> bool:
        """Return whether this directory has a success marker."""
        return (self / _SUCCESS_MARKER).exists()

    def matching(self, pattern: str) -> list[Folder]:
        """List the paths matching a glob pattern relative to this directory, in sorted order."""
        paths = sorted(
            status.getPath().toString() for status in self._statuses(pattern)
        )
        return [Folder(self.spark, path) for path in paths]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob relative to this directory."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._statuses(pattern)
        }

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        with closing(self._fs.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path. Fails if the file already exists."""
        with closing(self._fs.create(self._location, False)) as stream:
            stream.write(text.encode())

    def complete_children(self) -> list[Folder]:
        """List the subdirectories that have a success marker, sorted by name."""
        return [marker.parent for marker in self.matching(f"*/{_SUCCESS_MARKER}")]

    def require_absent(self) -> None:
        """Raise `FileExistsError` if this path exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")

    def require_complete(self) -> None:
        """Raise `FileNotFoundError` unless this directory has a success marker."""
        if not self.is_complete():
            raise FileNotFoundError(f"{self.path} is missing or unfinished")

    def create(self) -> None:
        """Create an empty directory. Fails if the path already exists."""
        self.require_absent()
        self._fs.mkdirs(self._location)

    def mark_complete(self) -> None:
        """Write the success marker."""
        self._fs.create((self / _SUCCESS_MARKER)._location).close()

    def write(
        self, writer: DataFrameWriter, on_written: Callable[[], None] | None = None
    ) -> None:
        """Write the data, then the success marker. Fails if the path already exists.

        `on_written` is called between the two steps; if it raises, the directory stays incomplete.
        """
        self.require_absent()
        writer.mode("errorifexists").option(_MARK_SUCCESS_CONFIG, "false").save(
            self.path
        )
        if on_written:
            on_written()
        self.mark_complete()

    def write_once(
        self, writer: DataFrameWriter, on_written: Callable[[], None] | None = None
    ) -> None:
        """Write idempotently: skip if complete, otherwise quarantine any partial output first."""
        if not self.is_complete():
            self.set_aside()
            self.write(writer, on_written)

    def move_to(self, target: Folder) -> None:
        """Rename the directory. Fails if the target already exists."""
        target.require_absent()
        self._fs.mkdirs(target._location.getParent())
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_aside(self) -> None:
        """Move anything at this path to a sibling quarantine directory that Spark ignores."""
        if self.exists():
            self.move_to(self.parent / f"{_SET_ASIDE}/{uuid.uuid4().hex}/{self.name}")

    def _statuses(self, pattern: str) -> list:
        return (
            self._fs.globStatus(Folder(self.spark, f"{self.glob}/{pattern}")._location)
            or []
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def read_folders(
    spark: SparkSession,
    folders: Sequence[Folder],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read zero or more directories into a single DataFrame."""
    if not folders:
        # limit(0) lets Catalyst detect the empty relation and eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load([folder.glob for folder in folders])
    )
