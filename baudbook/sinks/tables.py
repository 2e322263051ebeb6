"""Write full tables to new directories, failing if the directory already exists."""

from pyspark.sql import DataFrame

from baudbook.storage.folders import Folder, read_folders


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a DataFrame and read it back from the output files to avoid recomputation."""
    folder = Folder(df.sparkSession, path)
    folder.write(df.write.format(file_format))
    return read_folders(df.sparkSession, [folder], df.schema, file_format)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `line` column as text files."""
    Folder(lines_df.sparkSession, path).write(
        lines_df.select("line").write.format("text")
    )


def write_lookup(lookup_df: DataFrame, path: str) -> None:
    """Write a lookup table as headerless CSV, sorted by area code and preserving whitespace."""
    sorted_df = lookup_df.select("area_code", "state_code").orderBy("area_code")
    writer = sorted_df.write.format("csv").options(
        escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    Folder(lookup_df.sparkSession, path).write(writer)
