"""Change detection between successive downloads of a listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.operators.sequences import Sequences
from baudbook.plans.crawl.downloads import pair_successive_downloads
from baudbook.plans.listings.parser import parse_lines
from baudbook.schema import DETAIL_FIELDS
from baudbook.storage.scratch import materialize


def find_changed_boards(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """List the phones that a download added, removed or changed, with the fields that differ.

    Duplicate phones within a file resolve to the record with the highest `close_line`. A record
    that only changes position in the file is not reported.
    """
    pairs = pair_successive_downloads(downloads).filter(
        F.col("previous_file_id").isNotNull()
    )
    pair_files = materialize(_unpivot_file_pairs(pairs))
    pair_lines = join_lookup(
        lines, pair_files.select("file_id"), ["file_id"], "left_semi"
    )
    records = join_lookup(parse_lines(pair_lines), pair_files, ["file_id"])

    def last_record(condition: Column) -> Column:
        return F.max_by(
            F.struct(*DETAIL_FIELDS), F.when(condition, F.col("close_line"))
        )

    old = F.col("old")
    new = F.col("new")
    is_later = F.col("is_later")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = [
        F.when((change_kind == "changed") & ~old[field].eqNullSafe(new[field]), field)
        for field in sorted(DETAIL_FIELDS)
    ]
    return (
        records.groupBy("later_file_id", "phone", "previous_file_id")
        .agg(last_record(~is_later).alias("old"), last_record(is_later).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            F.col("later_file_id").alias("file_id"),
            "phone",
            "previous_file_id",
            change_kind.alias("change_kind"),
            F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        )
    )


def classify_downloads(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each saved file with its previous version; `verdict` is first, unchanged or changed.

    A line count and a checksum detect most changed files without shuffling the text. Only files
    that match on both are compared line by line, which makes the result exact.
    """
    checksum = F.sum(F.xxhash64("line").cast("decimal(20, 0)"))
    totals = lines.groupBy("file_id").agg(
        F.struct(F.count("*").alias("line_count"), checksum.alias("checksum")).alias(
            "totals"
        )
    )
    files = materialize(
        pair_successive_downloads(downloads)
        .join(totals, "file_id", "left")
        .join(
            totals.toDF("previous_file_id", "previous_totals"),
            "previous_file_id",
            "left",
        )
        .select(
            "file_id",
            "previous_file_id",
            F.coalesce("totals.line_count", F.lit(0)).alias("line_count"),
            F.col("totals").eqNullSafe(F.col("previous_totals")).alias("same_totals"),
        )
    )
    differing_files = _find_differing_files(files.filter("same_totals"), lines)
    verdict = (
        F.when(F.col("previous_file_id").isNull(), "first")
        .when(F.col("same_totals") & F.col("differs").isNull(), "unchanged")
        .otherwise("changed")
    )
    return files.join(differing_files, "file_id", "left").select(
        "file_id", "previous_file_id", "line_count", verdict.alias("verdict")
    )


def _unpivot_file_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into one row per file, so that a single scan covers both sides."""
    stacked = F.stack(
        F.lit(2), "file_id", F.lit(True), "previous_file_id", F.lit(False)
    )
    later_file_id = F.col("file_id").alias("later_file_id")
    return pairs.select(
        later_file_id, "previous_file_id", stacked.alias("file_id", "is_later")
    )


def _find_differing_files(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Find the file pairs that differ in at least one line. Assumes equal line counts."""
    pair_files = _unpivot_file_pairs(pairs)
    pair_lines = join_lookup(
        lines, pair_files.select("file_id"), ["file_id"], "left_semi"
    )
    numbered = (
        Sequences.by_position(pair_lines, ["file_id"], "line_no")
        .with_number("place")
        .to_frame()
    )
    return (
        join_lookup(numbered, pair_files, ["file_id"])
        .groupBy("place", "later_file_id")
        .agg((F.min("line") != F.max("line")).alias("differs"))
        .filter("differs")
        .select(F.col("later_file_id").alias("file_id"), "differs")
        .distinct()
    )
