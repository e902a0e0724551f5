import random

import pytest

from tallyhouse.operators.access import filter_for_viewer, explode_by_viewer
from tallyhouse.operators.hierarchies import flatten_hierarchy, get_lineages, roll_up
from tests.comparison import assert_rows


def tangle():
    """Build a parent map with a deep chain, cycles with tails, a star, and a random graph."""
    rng = random.Random(3)
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    for start, length in [(100, 1), (110, 2), (120, 8), (140, 37)]:
        parents |= {start + step: start + (step + 1) % length for step in range(length)}
        parents |= {
            1000 + 10 * start + step: 999 + 10 * start + step for step in range(1, 12)
        }
        parents[1000 + 10 * start] = start
    parents |= dict.fromkeys(range(201, 260), 200) | {200: -1}
    return parents | {
        node: rng.choice([None, *range(300, 410)]) for node in range(300, 400)
    }


HIERARCHIES = {
    "tangle": tangle(),
    "only a loop": {node: (node + 1) % 13 for node in range(13)},
    "only roots": {1: None, 2: None},
}
SMALL_HIERARCHY = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 4, 7: 99}


def get_ancestor_chain(node, parents):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def create_nodes_df(spark, parents):
    data = [
        (node, parent, node if node % 3 else None) for node, parent in parents.items()
    ]
    return spark.createDataFrame(data, "node int, parent int, amount int")


def expected_totals(parents):
    chains = {node: get_ancestor_chain(node, parents) for node in parents}
    for root in parents:
        subtree = [node for node, chain in chains.items() if root in chain]
        yield root, len(subtree), root if root % 3 else 0, sum(
            node for node in subtree if node % 3
        )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_flatten_hierarchy_matches_ancestor_traversal(spark, parents):
    expected = []
    for node in parents:
        chain = get_ancestor_chain(node, parents)
        next_parent = parents[chain[-1]]
        if next_parent in parents:
            expected.append((node, "loop", None, None, None))
        else:
            status = "rooted" if next_parent is None else "dangling"
            expected.append((node, status, chain[-1], len(chain) - 1, chain[::-1]))
    assert_rows(
        flatten_hierarchy(create_nodes_df(spark, parents), "node", "parent"), expected
    )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_lineages_include_every_node_in_a_cycle(spark, parents):
    expected = [(node, get_ancestor_chain(node, parents)) for node in parents]
    assert_rows(
        get_lineages(create_nodes_df(spark, parents), "node", "parent"), expected
    )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up_counts_each_subtree_node_once(spark, parents):
    totals_df = roll_up(create_nodes_df(spark, parents), "node", "parent", "amount")
    assert_rows(totals_df, expected_totals(parents))


def test_roll_up_handles_large_cycle_and_deep_chain(spark):
    size = 50_000
    parent_expr = (
        f"if(id < {size}, (id + 1) % {size}, nullif(id - 1, {size - 1})) AS parent"
    )
    nodes_df = spark.range(2 * size).selectExpr(
        "id AS node", parent_expr, "3 AS amount"
    )
    expected_count = f"if(node < {size}, {size}, {2 * size} - node)"
    is_correct = (
        f"covered_nodes = {expected_count} AND covered_total = 3 * covered_nodes"
    )
    assert (
        roll_up(nodes_df, "node", "parent", "amount").filter(is_correct).count()
        == 2 * size
    )


def test_roll_up_without_broadcasts(spark, tight_limits):
    assert_rows(
        roll_up(create_nodes_df(spark, SMALL_HIERARCHY), "node", "parent", "amount"),
        expected_totals(SMALL_HIERARCHY),
    )


def test_explode_by_viewer_preserves_duplicate_facts(spark, any_limits):
    owners = [3, 3, 5, 6, 7, 99]
    facts_df = spark.createDataFrame([(owner,) for owner in owners], "owner int")
    expected = [
        (viewer, owner)
        for owner in owners
        for viewer in get_ancestor_chain(owner, SMALL_HIERARCHY)
    ]
    assert_rows(
        explode_by_viewer(
            facts_df, "owner", create_nodes_df(spark, SMALL_HIERARCHY), "node", "parent"
        ),
        expected,
    )


@pytest.mark.parametrize(("viewer", "visible"), [(2, [2, 3, 3]), (5, [4, 6]), (99, [])])
def test_filter_for_viewer_restricts_facts_to_viewer_subtree(spark, viewer, visible):
    facts_df = spark.createDataFrame(
        [(owner,) for owner in [1, 2, 3, 3, 4, 6, 7, 99]], "owner int"
    )
    result = filter_for_viewer(
        facts_df,
        "owner",
        create_nodes_df(spark, SMALL_HIERARCHY),
        "node",
        "parent",
        viewer,
    )
    assert_rows(result, [(owner,) for owner in visible])
