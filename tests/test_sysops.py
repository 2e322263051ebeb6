"""Sysop identity resolution: individual matching rules and accuracy against ground truth."""

import itertools
import random
import string
from collections import defaultdict

import pytest

from baudbook.plans.matching.sysops import resolve_identities
from baudbook.sources.tables import read_table
from tests.builders import list_part_files, records
from tests.comparison import fold_text

# Synthetic mentions as (person, area code, board, raw name); person is None for placeholders.
MENTIONS = [
    ("mover", "512", "Ferry", "Renée Marchand"),
    ("mover", "512", "Anchor", " RENEE  marchand"),
    ("mover", "512", "Pantry", "Renee Marhcand"),
    ("mover", "515", "ferry", "Renée Marchand"),
    ("namesake", "214", "Lantern", "Renée Marchand"),
    ("established", "512", "Loft", "Renée Marchant"),
    ("established", "512", "Porch", "Renée Marchant"),
    ("short", "512", "Kiosk", "Al Fox"),
    ("also short", "512", "Wharf", "Al Cox"),
    (None, "512", "Depot", "Unknown"),
    (None, "512", "Depot", "N/A"),
    *[(f"keeper {area}", f"{area:03d}", "The Cave", "The Keeper") for area in range(8)],
    *[
        (f"other keeper {number}", "000", f"Den {number}", "The Keeper")
        for number in range(5)
    ],
    *[("wanderer", str(area), "Caravan", "Ida Wanderlust") for area in range(700, 720)],
]


def resolve(spark, mentions):
    rows = [
        {"phone": f"{area}-555-{index:04d}", "name": board, "sysop": raw_name}
        for index, (_, area, board, raw_name) in enumerate(mentions)
    ]
    return sorted(resolve_identities(records(spark, *rows)).collect())


def same_person_pairs(labels):
    indices_by_person = defaultdict(list)
    for index, label in enumerate(labels):
        indices_by_person[label].append(index)
    indices_by_person.pop(None, None)
    return {
        pair
        for indices in indices_by_person.values()
        for pair in itertools.combinations(indices, 2)
    }


def test_identity_resolution_rules(spark):
    resolved = resolve(spark, MENTIONS)
    expected = same_person_pairs(person for person, *_ in MENTIONS)
    assert same_person_pairs(row.person_id for row in resolved) == expected
    assert {(row.person_id, row.person_name) for row in resolved[:4]} == {
        ("1.1", "Renée Marchand")
    }
    name_kinds = [resolved[index].name_kind for index in (0, 2, 9, 11)]
    assert name_kinds == ["name", "typo", "placeholder", "popular"]


def test_shared_co_sysop_links_name_across_area_codes(spark):
    sysop_lists = [
        "Ann Lee, Bo Ray",
        "Bo Ray,Ann Lee",
        "Ann Lee, Unknown",
        "Ann Lee, Unknown",
    ]
    resolved = resolve(
        spark,
        [(None, 100 + n, f"Board {n}", sysops) for n, sysops in enumerate(sysop_lists)],
    )
    person_ids = [row.person_id for row in resolved]
    assert person_ids == ["1.1", "1.2", "1.2", "1.1", "3.1", None, "4.1", None]


def test_co_sysops_link_regardless_of_list_order_and_length(spark):
    names = [f"Member {number} {number}" for number in range(300)]
    sysop_lists = ["Ann Lee, Bo Ray, Cy Day", "Ann Lee, Cy Day, Bo Ray"]
    sysop_lists += [",".join(names), ",".join(reversed(names))]
    resolved = resolve(
        spark,
        [(None, 100 + n, f"Board {n}", sysops) for n, sysops in enumerate(sysop_lists)],
    )
    assert len({row.person_id for row in resolved}) == 3 + 300


def test_any_two_names_in_long_sysop_list_are_co_sysops(spark):
    names = [f"Member {number} {number}" for number in range(300)]
    sysop_lists = [
        ",".join([*names, "Zed Young", "Zoe West"]),
        "Zoe West, Zed Young",
        "Zoe West, Al Fox",
    ]
    resolved = resolve(
        spark,
        [(None, 100 + n, f"Board {n}", sysops) for n, sysops in enumerate(sysop_lists)],
    )
    assert [row.person_id for row in resolved[302:]] == ["1.302", "1.301", "3.1", "3.2"]


def test_short_name_is_typo_only_when_phone_and_board_match(spark):
    mentions = [
        (1, "Al Fox"),
        (1, "Al Fox"),
        (1, "Al Fxo"),
        (2, "Al Cox"),
        (3, "Bo Ray, Bo Kay"),
    ]
    rows = [
        {"phone": f"512-555-000{n}", "name": "Ferry", "sysop": sysop}
        for n, sysop in mentions
    ]
    person_ids = [
        row.person_id
        for row in sorted(resolve_identities(records(spark, *rows)).collect())
    ]
    assert person_ids == ["1.1", "1.1", "1.1", "4.1", "5.1", "5.2"]


def test_accuracy_with_typos_relocations_and_name_collisions(spark):
    rng, mentions = random.Random(8), []

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=6))

    names = [f"{generate_word()} {generate_word()}" for _ in range(250)]
    for person in range(400):
        name, board, home_area = (
            rng.choice(names),
            generate_word(),
            rng.randrange(100, 400),
        )
        locations = [
            (home_area, board),
            (home_area, generate_word()),
            (rng.choice([home_area, home_area, home_area + 400]), board),
        ]
        mentions += [(person, *location, name) for location in locations]
        typo_index = rng.randrange(len(name))
        mistyped_name = (
            name[:typo_index] + rng.choice(["", "q"]) + name[typo_index + 1 :]
        )
        mentions.append((person, home_area, board, mistyped_name))

    true_pairs = same_person_pairs(person for person, *_ in mentions)
    predicted_pairs = same_person_pairs(
        row.person_id for row in resolve(spark, mentions)
    )
    assert len(predicted_pairs & true_pairs) / len(true_pairs) == pytest.approx(
        1, abs=0.01
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) == pytest.approx(
        1, abs=0.03
    )


def test_edge_case_records_yield_one_row_per_name(spark, awkward_dir, at_scale):
    boards_df = read_table(spark, awkward_dir, "board_records")
    expected = [
        (row.record_id, position)
        for row in boards_df.collect()
        for position, name in enumerate((row.sysop or "").split(","), 1)
        if fold_text(name)
    ]
    resolved = resolve_identities(boards_df).collect()
    assert sorted(row[:2] for row in resolved) == sorted(expected)
    assert all(row.person_id for row in resolved)


def test_mentions_without_phone_or_board_do_not_make_name_popular(spark):
    known_boards = [{"phone": f"512-555-000{n}", "name": f"Board {n}"} for n in (1, 2)]
    rows = [{**fields, "sysop": "Ann Lee"} for fields in known_boards + [{}] * 6]
    resolved = sorted(resolve_identities(records(spark, *rows)).collect())
    assert [row.person_id for row in resolved] == [
        "1.1",
        "1.1",
        *[f"{n}.1" for n in range(3, 9)],
    ]
    assert {row.name_kind for row in resolved} == {"name"}


def test_intermediate_tables_have_bounded_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "baudbook.storage.scratch._shared_root", lambda _: str(tmp_path)
    )
    rng = random.Random(4)
    num_records = 2_000
    name_length = 400

    # Use synthetic names of random letters so compression cannot hide extra copies.
    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=name_length))

    rows = [
        {"phone": f"512-555-{n:04d}", "name": generate_word(), "sysop": generate_word()}
        for n in range(num_records)
    ]
    assert (
        len(
            {
                row.person_id
                for row in resolve_identities(records(spark, *rows)).collect()
            }
        )
        == num_records
    )
    bytes_written = sum(path.stat().st_size for path in list_part_files(tmp_path))
    assert bytes_written / (num_records * 2 * name_length) < 8
