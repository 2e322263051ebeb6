"""Record linkage and deduplication for boards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import (
    area_code,
    is_placeholder_phone,
    is_well_formed_phone,
    sysop_or_null,
)
from baudbook.functions.text import fold, null_if_empty
from baudbook.functions.years import valid_year
from baudbook.operators.components import summarise_clusters
from baudbook.operators.jaccard import similar_pairs
from baudbook.storage.scratch import materialize


def assign_identity_clusters(records: DataFrame) -> DataFrame:
    """Assign each record to a cluster of transitively linked records (connected component).

    Records are linked by the same well-formed phone, or by the same normalized name and sysop.
    `cluster_id` is the cluster's minimum `record_id`; `first_year` is its earliest valid start.
    """
    phone_node_id = F.when(
        is_well_formed_phone(), F.replace("phone", F.lit("-")).try_cast("bigint")
    )
    # Records without a well-formed phone get a unique negative ID that cannot collide with a phone.
    surrogate_id = -1 - F.monotonically_increasing_id()
    name, sysop = fold("name"), fold("sysop")
    link_key = F.struct(name.alias("name"), sysop.alias("sysop"))
    keyed_records = materialize(
        records.select(
            "record_id",
            valid_year("start_year").alias("own_year"),
            F.coalesce(phone_node_id, surrogate_id).alias("node"),
            F.when((name != "") & (sysop != ""), link_key).alias("link"),
        )
    )
    return summarise_clusters(
        keyed_records.drop("link"),
        keyed_records.select("node", "link"),
        cluster_id=F.min("record_id"),
        cluster_size=F.count("*"),
        first_year=F.min("own_year"),
    ).drop("own_year")


def count_deduplicated_starts(records: DataFrame) -> DataFrame:
    """Count starts per year, both by record (`record_starts`) and by cluster (`board_starts`).

    Placeholder phones and sysops are excluded from linking to avoid merging unrelated boards.
    """
    phone_or_null = F.when(~is_placeholder_phone(), F.col("phone"))
    boards = (
        assign_identity_clusters(
            records.withColumns({"phone": phone_or_null, "sysop": sysop_or_null()})
        )
        .filter(F.col("record_id") == F.col("cluster_id"))
        .select(
            F.col("first_year").alias("calendar_year"), F.lit(True).alias("is_board")
        )
    )
    is_board = F.col("is_board")
    return (
        boards.union(records.select(valid_year("start_year"), F.lit(False)))
        .groupBy("calendar_year")
        .agg(
            F.count_if(~is_board).alias("record_starts"),
            F.count_if(is_board).alias("board_starts"),
        )
        .dropna()
    )


def find_near_duplicates(records: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pair records within an area code by trigram Jaccard similarity of name and sysop.

    Records are first deduplicated on normalized name and sysop, keeping the minimum `record_id`.
    """
    match_text = F.concat(
        null_if_empty(fold("name")), F.lit(" "), null_if_empty(fold("sysop"))
    )
    deduplicated = (
        records.groupBy(area_code().alias("area_code"), match_text.alias("text"))
        .agg(F.min("record_id").alias("id"))
        .dropna()
    )
    return similar_pairs(deduplicated, ["area_code"], threshold)
