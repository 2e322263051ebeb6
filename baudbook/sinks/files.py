"""Write one file per row with a custom file name, which Spark's built-in writers cannot do."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.storage.folders import Folder
from baudbook.storage.task_files import resolve_filesystem, whole_file


def write_files(files_df: DataFrame, path: str) -> None:
    """Write each row's `file_bytes` to its `file_path` under a new directory, on the executors."""
    folder = Folder(files_df.sparkSession, path)
    folder.create()
    output_dir = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(output_dir)
        for batch in batches:
            for relative_path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                target_path = posixpath.normpath(posixpath.join(root, relative_path))
                if not target_path.startswith(f"{root}/"):
                    raise ValueError(f"{relative_path!r} does not lie inside {root}")
                with whole_file(filesystem, target_path, drafts=root) as stream:
                    stream.write(content.as_buffer())
        return iter(())

    binary_df = files_df.select("file_path", F.col("file_bytes").cast("binary"))
    binary_df.mapInArrow(write_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()
    folder.mark_complete()
