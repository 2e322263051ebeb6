"""Tests for lookup table updates and their propagation to the state-partitioned store."""

import pytest

from baudbook.plans.lookup import editions
from baudbook.plans.lookup.state_store import StateStore
from baudbook.plans.lookup.suggestions import suggest_entries
from baudbook.plans.reports.enrichment import enrich
from baudbook.sources.lookup import read_lookup
from baudbook.storage.drills import InjectedFailure, fail_on_call
from baudbook.storage.folders import Folder
from tests.builders import (
    lookup,
    list_part_files,
    records,
    table,
    read_output_lines,
    read_output_objects,
)
from tests.comparison import assert_rows

LOOKUP_BEFORE = {"111": "TX", "222": "TX", "333": "IA", "444": "St. A/B & C"}
LOOKUP_AFTER = LOOKUP_BEFORE | {"222": "tx", "333": "TX", "555": "NV"}


@pytest.fixture
def boards(spark):
    return records(
        spark, *[{"phone": f"{code}-555-0001"} for code in [*LOOKUP_AFTER, "999"]]
    )


def test_edition_merge_is_idempotent(spark, tmp_path):
    lines = ["512,NM", "512,NM", "042,UT", "515,A", "515,B", "bad"]
    edition_df = table(spark, "area_code_lines", enumerate(lines, 1))
    editions.publish_edition(
        lookup(spark), edition_df, f"{tmp_path}/merged", f"{tmp_path}/unused"
    )
    assert read_output_lines(tmp_path / "merged") == ["042,UT", "512,NM", "515,IA"]
    assert (
        sorted(row["line"] for row in read_output_objects(tmp_path / "unused"))
        == lines[3:]
    )

    remerged_df = editions.merge(
        read_lookup(spark, f"{tmp_path}/merged"),
        editions.validate_lookup_lines(edition_df),
    )
    assert_rows(
        remerged_df.select("change_kind"), zip(["unchanged", "unchanged", "retained"])
    )


def test_restate_rewrites_only_affected_partitions(spark, boards, tmp_path):
    store = StateStore(spark, str(tmp_path))
    store.build(boards, lookup(spark, LOOKUP_BEFORE))
    files_before = list_part_files(tmp_path / "records")
    store.restate(boards, lookup(spark, LOOKUP_AFTER))

    assert_rows(store.read(), enrich(boards, lookup(spark, LOOKUP_AFTER)).collect())
    assert_rows(store.read("tx").select("area_code"), [("222",)])
    unchanged = files_before.items() & list_part_files(tmp_path / "records").items()
    assert [path.parent.name.partition("-")[0] for path, _ in unchanged] == [
        "state_key=StABC"
    ]


def test_restate_can_be_retried_after_partial_failure(
    spark, boards, tmp_path, monkeypatch
):
    store = StateStore(spark, str(tmp_path))
    store.build(boards, lookup(spark, LOOKUP_BEFORE))
    inject_failure = fail_on_call(3)
    move_to = Folder.move_to
    monkeypatch.setattr(
        Folder, "move_to", lambda *folders: inject_failure() or move_to(*folders)
    )
    with pytest.raises(InjectedFailure):
        store.restate(boards, lookup(spark, LOOKUP_AFTER))
    store.restate(boards, lookup(spark, LOOKUP_AFTER))
    assert_rows(store.read(), enrich(boards, lookup(spark, LOOKUP_AFTER)).collect())


def test_safe_suggestion_requires_enough_distinct_phones(spark):
    distinct_phones = [
        {"phone": f"111-555-{number:04d}", "state": "UT"} for number in range(9)
    ]
    duplicate_phones = [{"phone": "222-555-0001", "state": "NV"}] * 9
    others = [
        {"phone": "111-555-9999", "state": "NV"},
        {"phone": "512-555-0001", "state": "NV"},
    ]
    suggestions_df = suggest_entries(
        records(spark, *distinct_phones, *duplicate_phones, *others), lookup(spark)
    )
    expected = [("111", "UT", 9, 10, True), ("222", "NV", 1, 1, False)]
    assert_rows(suggestions_df.drop("least_share"), expected)
