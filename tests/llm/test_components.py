"""Connected components against a plain union of sets."""

import random

import pytest

from tidemark.llm.components import are_stars, connected_components


def components(links):
    """Each node that is not the smallest of its component, with that smallest node."""
    groups = {}
    for a, b in links:
        joined = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(joined, joined)
    return {(node, min(group)) for node, group in groups.items() if node != min(group)}


CHAIN = [(i, i + 1) for i in range(40)]
RANDOM = [tuple(random.Random(i).choices(range(-60, 60), k=2)) for i in range(70)]


@pytest.mark.parametrize("links", [[], [(3, 3)], [(5, 1), (1, 4), (5, 1)], CHAIN, RANDOM], ids=["none", "own", "star", "chain", "random"])
def test_components_equal_joined_sets(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(set(found))
    assert {(x.node, x.root) for x in found} == components(links)


@pytest.mark.parametrize(
    "links, expected",
    [([], True), ([(2, 1), (3, 1), (5, 4)], True), ([(2, 1), (3, 2)], False), ([(3, 1), (3, 2)], False)],
)
def test_stars_have_one_level_and_one_parent(spark, links, expected):
    assert are_stars(spark.createDataFrame(links, "a long, b long")) == expected
