"""Select co-members (partners) to match a member across groups without self-joining large groups.

Two groups that share two members form a 4-cycle in the bipartite graph of members and groups. Each
cycle is found from its highest-degree vertex (Chiba and Nishizeki, "Arboricity and Subgraph
Listing Algorithms", 1985). The cost per membership is the smaller of the group's size and the
member's degree, so neither large groups nor high-degree members cause a quadratic blowup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.operators.joins import join_lookup
from baudbook.storage.scratch import materialize, materialize_and_check_any


def find_representative_partners(
    groups: DataFrame, small_group_limit: int = 16
) -> DataFrame:
    """Return (`group`, `member`, `partner`) rows, possibly with duplicates.

    The input has one row per `group`, with an array of its distinct, non-null `members`. A member
    has the same partner in two of its groups if and only if they share another member, and has at
    least one partner in every group of two or more. This holds for any `small_group_limit`, the
    largest group size for which all other members are listed as partners.
    """
    is_large = F.size("members") > small_group_limit
    groups, any_large = materialize_and_check_any(groups, is_large)
    base_partners = F.when(is_large, F.slice("members", 1, 2)).otherwise(
        F.col("members")
    )
    pairs = (
        groups.withColumn("listed", base_partners)
        .select("group", "listed", F.explode("members").alias("member"))
        .select("group", "member", F.explode("listed").alias("partner"))
    )
    if any_large:
        multi_group_members = _find_multi_group_members(groups)
        in_large_groups = multi_group_members.filter(F.col("size") > small_group_limit)
        hub_pairs = _pair_via_hubs(
            in_large_groups, in_large_groups.filter("degree >= size")
        )
        overlap_pairs = _pair_via_overlaps(
            multi_group_members, in_large_groups.filter("degree < size")
        )
        pairs = pairs.unionByName(hub_pairs).unionByName(overlap_pairs)
    return pairs.filter("member != partner")


def _find_multi_group_members(groups: DataFrame) -> DataFrame:
    """Return memberships whose member's `degree` (group count) exceeds 1, with the group `size`."""
    memberships = groups.selectExpr("group", "size(members) AS size", "members").select(
        "group", "size", F.explode("members").alias("member")
    )
    degrees = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .filter("degree > 1")
    )
    return materialize(join_lookup(memberships, materialize(degrees), ["member"]))


def _pair_via_hubs(memberships: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair each group's members with its hubs (high-degree members), in both directions."""
    joined = join_lookup(
        memberships, hubs.selectExpr("group", "member AS hub"), ["group"]
    )
    return joined.selectExpr(
        "group", "stack(2, member, hub, hub, member) AS (member, partner)"
    )


def _pair_via_overlaps(memberships: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair each member shared by two groups with the lowest-degree other shared member.

    Each group is only compared with groups of equal or smaller size.
    """
    others = memberships.selectExpr("member", "group AS other", "size AS other_size")
    shared = join_lookup(others, probes, ["member"])
    shared = materialize(
        shared.filter("other_size < size OR other_size = size AND other < group")
    )
    by_degree = F.struct("degree", "member")
    overlaps = (
        shared.groupBy("group", "other")
        .agg(
            F.min(by_degree)["member"].alias("rarest"),
            F.max(by_degree)["member"].alias("last"),
        )
        .filter("rarest != last")
    )
    return join_lookup(shared, materialize(overlaps), ["group", "other"]).selectExpr(
        "explode(array(group, other)) AS group",
        "member",
        "if(member = rarest, last, rarest) AS partner",
    )
