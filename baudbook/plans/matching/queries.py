"""Entry points for the matching jobs. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from baudbook.plans.matching import boards, cities, network, sysops
from baudbook.plans.reports.enrichment import read_records_with_state
from baudbook.sources.tables import read_table


def board_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records of the same board across phone number and name changes."""
    return boards.assign_identity_clusters(read_table(spark, data_dir, "board_records"))


def distinct_board_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each board's start once to show how duplicates and moves inflate the yearly counts."""
    return boards.count_deduplicated_starts(
        read_table(spark, data_dir, "board_records")
    )


def similar_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate boards in an area code whose name or sysop differs slightly."""
    return boards.find_near_duplicates(read_table(spark, data_dir, "board_records"))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled city names to the canonical spelling within their area code."""
    return cities.resolve_canonical_spellings(read_records_with_state(spark, data_dir))


def resolve_sysop_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve operator names to individuals, accounting for typos, handles and shared names."""
    return sysops.resolve_identities(read_table(spark, data_dir, "board_records"))


def sysop_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score operators by PageRank centrality in the network of people who ran boards together."""
    return network.rank_operators(read_table(spark, data_dir, "board_records"))
