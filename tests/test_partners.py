"""Tests that representative partners yield the same links as all pairs, with far fewer rows."""

import itertools
import random
from collections import defaultdict

import pytest

from baudbook.operators.partners import find_representative_partners
from tests.builders import make_df

SCHEMA = "group int, members array<int>"


@pytest.mark.parametrize("small_group", [0, 5])
def test_groups_share_partner_iff_they_share_multiple_members(spark, small_group):
    rng = random.Random(3)
    sizes = [0, 1, *rng.choices([2, 2, 3, 4, 8, 8, 30], k=80)]
    weights = [1 / (member + 1) for member in range(150)]
    groups = [sorted(set(rng.choices(range(150), weights, k=size))) for size in sizes]
    groups += groups[-5:]

    partners = defaultdict(set)
    for row in find_representative_partners(
        make_df(spark, SCHEMA, [*enumerate(groups)]), small_group
    ).collect():
        assert {row.member, row.partner} <= set(groups[row.group])
        partners[row.group, row.member].add(row.partner)
    for left, right in itertools.combinations_with_replacement(range(len(groups)), 2):
        common = set(groups[left]) & set(groups[right])
        for member in common:
            assert bool(partners[left, member] & partners[right, member]) == (
                len(common) > 1
            )


def test_large_groups_and_frequent_members_avoid_quadratic_output(spark, at_scale):
    large_groups = [list(range(2000)), list(range(1000, 3000))]
    pairs = [[0, member] for member in range(1, 2500)]
    groups_df = make_df(spark, SCHEMA, [*enumerate(large_groups + pairs)])
    assert find_representative_partners(groups_df).count() < 3 * sum(
        map(len, large_groups + pairs)
    )
