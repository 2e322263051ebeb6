"""Entity resolution for sysop names.

Matching rules:

* Case, accents, punctuation and whitespace are ignored.
* Placeholders such as "Unknown" do not resolve to a person.
* A long spelling used by only one board is a typo if a more frequent spelling in the same area
  code is one edit away. Short spellings must also match on phone and board. Two established
  spellings are never merged.
* Each (name, board, area code) combination is a graph node and belongs to one person.
* Two nodes with the same name are different people unless they share a match key: phone, area
  code, board name, or a partner in the same record, regardless of partner order or count.
* A match key is ignored if it could be shared by chance, e.g. a common handle in a large area.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import (
    SYSOP_PLACEHOLDERS,
    area_code,
    is_placeholder_phone,
    standard_phone,
)
from baudbook.functions.text import null_if_empty, strip
from baudbook.operators.components import summarise_clusters
from baudbook.operators.groups import with_group_aggregates
from baudbook.operators.joins import join_lookup
from baudbook.operators.partners import find_representative_partners
from baudbook.operators.paths import follow_pointers
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.operators.spelling import find_preferred_spellings
from baudbook.storage.scratch import materialize

# Shorter names are often one edit away from another real name, so they need stricter matching.
_LONG_NAME_LENGTH = 8
# Up to this many other nodes may belong to the same person and do not make a name popular.
_DISTINCT_NAME_MIN_NODES = 2

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower()
}


def resolve_identities(
    records: DataFrame, collision_threshold: float = 0.2
) -> DataFrame:
    """Return one row per name in a sysop field: `record_id`, 1-based `position` and `sysop_name`.

    `name_kind` is 'name', 'typo', 'popular' or 'placeholder'. `person_id` is RECORD_ID.POSITION of
    the person's first mention and `person_name` is their canonical spelling; both are null for
    placeholders. A match key is used only if fewer than `collision_threshold` other people with
    the same name are expected to share it.
    """
    corrected = materialize(_correct_typos(materialize(_extract_mentions(records))))
    mentions = materialize(_with_nodes(corrected))
    match_keys = _build_match_keys(mentions)
    chance_matches = materialize(_find_chance_matches(match_keys, collision_threshold))
    links = join_lookup(
        match_keys.filter("posts > 1"), chance_matches, ["usual", "clue"], "left_anti"
    ).select("node", F.concat_ws(" ", "usual", "clue").alias("link"))
    popular_names = chance_matches.select(
        "usual", F.lit(True).alias("is_popular")
    ).distinct()
    name_kind = (
        F.when(F.col("usual").isNull(), "placeholder")
        .when(F.col("is_typo"), "typo")
        .when(F.col("is_popular"), "popular")
        .otherwise("name")
    )
    classified = join_lookup(mentions, popular_names, ["usual"], "left").select(
        "record_id", "position", "sysop_name", name_kind.alias("name_kind"), "node"
    )
    return summarise_clusters(classified, links, **_person_aggregates())


def _extract_mentions(records: DataFrame) -> DataFrame:
    """Return one row per name, with its normalized `spelling` and a `has_partners` flag."""
    names = F.col("names")
    spellings = F.col("spellings")
    return (
        ensure_min_parallelism(records.select("record_id", "phone", "name", "sysop"))
        .withColumn("phone", standard_phone())
        .withColumn("names", F.transform(F.split("sysop", ","), strip))
        .withColumn(
            "spellings",
            F.transform(F.transform(names, _normalize_name), _null_if_placeholder),
        )
        .select(
            "record_id",
            F.when(~is_placeholder_phone(), F.col("phone")).alias("phone"),
            area_code().alias("area_code"),
            _normalize_name(F.col("name")).alias("board"),
            (F.size(F.array_compact(spellings)) > 1).alias("has_partners"),
            F.arrays_zip(names.alias("sysop_name"), spellings.alias("spelling")).alias(
                "named"
            ),
        )
        .select("*", F.posexplode("named"))
        .select("*", "col.*", (F.col("pos") + 1).alias("position"))
        .filter(F.col("sysop_name") != "")
        .drop("named", "pos", "col")
    )


def _normalize_name(text: Column) -> Column:
    """Normalize a name to unaccented lowercase letters and digits, or null if none remain."""
    lowercased = F.lower(text)
    unaccented = F.translate(
        lowercased, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    normalized = F.when(F.length(text) == F.octet_length(text), lowercased).otherwise(
        unaccented
    )
    return null_if_empty(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", ""))


def _null_if_placeholder(spelling: Column) -> Column:
    return F.when(~spelling.isin(*SYSOP_PLACEHOLDERS), spelling)


def _correct_typos(mentions: DataFrame) -> DataFrame:
    """Replace `spelling` with its canonical form (`usual`); add `is_typo` and a `mention` id."""
    corrections = _find_typo_corrections(mentions)
    join_keys = ["area_code", "spelling"]
    area_corrections = corrections.filter("site = ''").drop("site")
    site_corrections = corrections.filter("site != ''").withColumnRenamed(
        "correction", "site_correction"
    )
    corrected = join_lookup(
        mentions.withColumn("site", _site_key()), area_corrections, join_keys, "left"
    )
    return (
        join_lookup(corrected, site_corrections, [*join_keys, "site"], "left")
        .withColumn("usual", F.coalesce("correction", "site_correction", "spelling"))
        .withColumn("is_typo", F.col("usual") != F.col("spelling"))
        .withColumn("mention", F.monotonically_increasing_id())
        .drop("site", "correction", "site_correction", "spelling")
    )


def _with_nodes(mentions: DataFrame) -> DataFrame:
    """Add the `node` id and the number of nodes per name (`posts`).

    Mentions missing an area or board get one node per record. Nodes with `has_place` keep their
    area, board and each phone on a single mention, which avoids deduplicating them later.
    """
    location_key = F.concat("area_code", F.lit(" "), "board")
    mention_id = F.col("mention")
    location_or_record_id = F.coalesce(location_key, F.col("record_id").cast("string"))
    group_aggregates = {
        ("usual", "place", "phone"): {"first_of_phone": F.min(mention_id)},
        ("usual", "place"): {"node": F.min(mention_id)},
        ("usual",): {"posts": F.count(F.when(mention_id == F.col("node"), 1))},
    }
    first_id_columns = {"phone": "first_of_phone", "area_code": "node", "board": "node"}
    deduplicated_columns = {
        column: F.when(
            ~F.col("has_place") | (mention_id == F.col(first_id_column)), F.col(column)
        )
        for column, first_id_column in first_id_columns.items()
    }
    return (
        with_group_aggregates(
            mentions.withColumn("place", location_or_record_id), group_aggregates
        )
        .withColumn("has_place", location_key.isNotNull())
        .withColumns(deduplicated_columns)
        .drop("place", "mention", "first_of_phone")
    )


def _site_key() -> Column:
    return F.concat("phone", F.lit(" "), "board")


def _find_typo_corrections(mentions: DataFrame) -> DataFrame:
    """Return the `correction` for each typo per `site`; an empty site applies to the whole area."""
    keys = ["area_code", "spelling"]
    blocking_keys = ["area_code", "site"]
    length = F.length("spelling")
    valid_mentions = mentions.dropna(subset=keys)
    # Weight by distinct boards; the mention count is scaled below 1 so it only breaks ties.
    weight = F.count_distinct("board") + F.count("*") / (F.count("*") + 1)
    weights = materialize(valid_mentions.groupBy(*keys).agg(weight.alias("weight")))
    sites = (
        valid_mentions.filter(length <= _LONG_NAME_LENGTH)
        .select(*keys, _site_key().alias("site"))
        .dropna()
    )
    short_names = join_lookup(
        sites.distinct(), weights.filter(length <= _LONG_NAME_LENGTH), keys
    )
    long_names = weights.filter(length >= _LONG_NAME_LENGTH).withColumn(
        "site", F.lit("")
    )
    pointers = (
        find_preferred_spellings(
            materialize(long_names.unionByName(short_names)), blocking_keys, swaps=True
        )
        .filter("weight < 2 AND (site = '' OR weight < best_weight)")
        .withColumnsRenamed({"spelling": "node", "best_spelling": "target"})
    )
    return follow_pointers(pointers, blocking_keys).select(
        *blocking_keys,
        F.col("node").alias("spelling"),
        F.col("target").alias("correction"),
    )


def _build_match_keys(mentions: DataFrame) -> DataFrame:
    """Return each node's distinct match keys (`clue`) as a DataFrame that is cheap to scan."""
    keys_to_dedupe = _build_location_keys(mentions.filter("NOT has_place")).unionByName(
        _build_partner_keys(mentions)
    )
    unique_keys = _build_location_keys(mentions.filter("has_place"))
    return unique_keys.unionByName(materialize(keys_to_dedupe.distinct())).dropna()


def _build_location_keys(mentions: DataFrame) -> DataFrame:
    """Return phone, area and board match keys, e.g. 'area 512'."""
    prefixes = {"phone": "phone", "area_code": "area", "board": "board"}
    location_keys = F.array(
        *[F.concat(F.lit(f"{prefix} "), column) for column, prefix in prefixes.items()]
    )
    return mentions.select(
        "node", "usual", "posts", F.explode(location_keys).alias("clue")
    )


def _build_partner_keys(mentions: DataFrame) -> DataFrame:
    """Return match keys such as 'partner annlee', processing each distinct set of sysops once."""
    sysops_per_record = materialize(
        mentions.filter("has_partners AND usual IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.collect_set(
                F.struct("node", "posts", F.col("usual").alias("member"))
            ).alias("held")
        )
        .select("held", F.monotonically_increasing_id().alias("crew"))
    ).withColumn("members", F.sort_array(F.array_distinct("held.member")))
    groups = materialize(
        with_group_aggregates(
            sysops_per_record, {("members",): {"group": F.min("crew")}}
        )
    )
    partners = find_representative_partners(
        groups.filter("crew = group").select("group", "members")
    )
    member_nodes = groups.select("group", F.inline("held"))
    return join_lookup(
        member_nodes, materialize(partners.distinct()), ["group", "member"]
    ).selectExpr(
        "node", "member AS usual", "posts", "concat('partner ', partner) AS clue"
    )


def _find_chance_matches(
    match_keys: DataFrame, collision_threshold: float
) -> DataFrame:
    """Return (name, match key) pairs with at least `collision_threshold` expected name collisions.

    The expected count is the name's share of nodes without the key, times the nodes with the key.
    """
    candidates = match_keys.filter(F.col("posts") > _DISTINCT_NAME_MIN_NODES + 1)
    # Nodes with no match key are counted in `posts` but excluded from the expected count.
    name_counts = candidates.groupBy("usual").agg(
        F.count_distinct("node").alias("of_name")
    )
    frequent_names = materialize(
        name_counts.filter(F.col("of_name") > _DISTINCT_NAME_MIN_NODES + 1)
    )
    pair_counts = materialize(
        candidates.groupBy("usual", "clue").count().filter("count > 1")
    )
    key_counts = (
        match_keys.groupBy("clue")
        .agg(F.count("*").alias("of_clue"))
        .filter("of_clue > 1")
    )
    nodes_without_key = match_keys.select(F.count_distinct("node")).scalar() - F.col(
        "of_clue"
    )
    name_share = (F.col("of_name") - F.col("count") - _DISTINCT_NAME_MIN_NODES) / (
        nodes_without_key + 1
    )
    return (
        join_lookup(
            join_lookup(pair_counts, frequent_names, ["usual"]),
            materialize(key_counts),
            ["clue"],
        )
        .filter(name_share * F.col("of_clue") >= collision_threshold)
        .select("usual", "clue")
    )


def _person_aggregates() -> dict[str, Column]:
    """Return the aggregates that derive `person_id` and `person_name` from a person's mentions."""
    mention_order = F.struct("record_id", "position")
    needs_formatting = F.col("sysop_name") != F.initcap(
        F.regexp_replace("sysop_name", r"\s+", " ")
    )
    name_priority = F.struct(
        F.col("name_kind") == "typo", needs_formatting, mention_order
    )
    return {
        "person_id": F.min_by(F.concat_ws(".", "record_id", "position"), mention_order),
        "person_name": F.min_by("sysop_name", name_priority),
    }
