"""Entry points for the lookup jobs. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.operators.joins import join_lookup
from baudbook.plans.lookup import editions, suggestions
from baudbook.plans.lookup.state_store import StateStore
from baudbook.sinks.tables import write_lines, write_lookup
from baudbook.sources.lookup import read_lookup
from baudbook.sources.tables import read_table, read_tables
from baudbook.storage.scratch import materialize, output_path, scratch_path


def read_area_code_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV lookup without a header and name its columns by position."""
    path = scratch_path(spark, "lookup")
    write_lines(read_table(spark, data_dir, "area_code_lines").orderBy("line_no"), path)
    return read_lookup(spark, path)


def validate_area_code_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a hand-edited lookup for lines that would drop or duplicate records in a join."""
    lines, records = read_tables(spark, data_dir, "area_code_lines", "board_records")
    return editions.with_record_counts(
        editions.validate_lookup_lines(lines), records
    ).drop("line")


def merge_area_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new CSV edition into the lookup, keeping one state per area code."""
    lookup, lines = read_tables(spark, data_dir, "area_codes", "area_code_lines")
    merged_path = output_path(spark, output_dir, "lookup")
    quarantine_path = output_path(spark, output_dir, "unused_lines")
    return editions.publish_edition(lookup, lines, merged_path, quarantine_path)


def restate_enriched_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write enriched records partitioned by state, then restate them after a lookup change."""
    records, lookup, lines = read_tables(
        spark, data_dir, "board_records", "area_codes", "area_code_lines"
    )
    store = StateStore(spark, output_path(spark, output_dir, "state_store"))
    store.build(records, lookup)
    merged = materialize(editions.merge(lookup, editions.validate_lookup_lines(lines)))
    store.restate(records, merged)
    old_states = merged.select("area_code", "old_state_code")
    return join_lookup(store.read(), old_states, ["area_code"]).select(
        "record_id",
        "area_code",
        "phone",
        "name",
        "start_year",
        "old_state_code",
        "state_code",
    )


def suggest_lookup_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest states for area codes missing from the lookup; write the `is_safe` ones as CSV."""
    records, lookup = read_tables(spark, data_dir, "board_records", "area_codes")
    proposals = materialize(suggestions.suggest_entries(records, lookup))
    write_lookup(
        proposals.filter("is_safe"), output_path(spark, output_dir, "suggested_entries")
    )
    return proposals
