"""Test the graph algorithms against brute-force references on hubs, chains, self-loops and duplicate edges."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest

from tellerlake.network.queries import account_flow_rank
from tellerlake.operators import graph
from tests.support import (
    ARCHIVE_NAMES,
    assert_same_rows,
    create_df,
    rows_of,
    fetch_sql_rows,
)


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    """Generate reproducible random edges, at least a third of which start at node 0."""
    rng = random.Random(num_edges)
    return [
        (0 if i % 3 == 0 else rng.randrange(num_nodes), rng.randrange(num_nodes))
        for i in range(num_edges)
    ]


def reference_page_rank(edges: list[tuple], iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += float(weight)
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for src, dst, weight in edges:
            contributions[dst] += ranks[src] * float(weight) / out_weights[src]
        ranks = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return ranks


def test_connected_components_span_long_chains(spark):
    edges = random_edges(150, 80) + list(pairwise(range(1000, 1400))) + [(2000, 2000)]
    expected: list[frozenset] = []
    for edge in map(frozenset, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = rows_of(
        graph.connected_components(create_df(spark, "src int, dst int", edges))
    )
    labels = {label for _, label in actual}
    assert {
        frozenset(node for node, component in actual if component == label)
        for label in labels
    } == set(expected)
    assert len(actual) == sum(map(len, expected))


def test_nearest_sources_break_ties_by_lowest_id(spark):
    groups = [{1, 2, 3, 4}, *map(set, pairwise(range(4, 12))), {7, 20}, {30, 31}]
    sources = [1, 11, 40]
    nearest = {source: (0, source) for source in sources}
    for _ in groups:
        for src, dst in (pair for group in groups for pair in permutations(group, 2)):
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)

    memberships = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    actual_df = graph.find_nearest_sources(
        create_df(spark, "circle int, node int", memberships * 2),
        create_df(spark, "node int", zip(sources)),
    )
    assert_same_rows(
        actual_df,
        [(node, *hops_and_source) for node, hops_and_source in nearest.items()],
    )


def test_earliest_arrivals_traverse_edges_in_strict_time_order(spark):
    rng = random.Random(0)
    edges = [(src, dst, rng.randrange(12)) for src, dst in random_edges(40, 150)]
    initial_arrivals = [(0, 2), (5, 1), (5, 9), (6, 4)]
    arrivals = {0: 2, 5: 1, 6: 4}
    for src, dst, time in sorted(edges, key=lambda edge: edge[2]):
        if arrivals.get(src, time) < time:
            arrivals[dst] = min(arrivals.get(dst, time), time)

    actual_df = graph.find_earliest_arrivals(
        create_df(spark, "src int, dst int, time int", edges),
        create_df(spark, "node int, arrival int", initial_arrivals),
    )
    assert len(arrivals) > 20
    assert_same_rows(actual_df, list(arrivals.items()))


def test_every_directed_triangle_is_found_once_per_rotation(spark):
    edges = {
        (i % 2, src, dst)
        for i, (src, dst) in enumerate(random_edges(10, 150))
        if src != dst
    }
    expected = [
        (week, a, b, c)
        for week in (0, 1)
        for a, b, c in permutations(range(10), 3)
        if {(week, a, b), (week, b, c), (week, c, a)} <= edges
    ]
    assert expected
    assert_same_rows(
        graph.find_directed_triangles(
            create_df(spark, "week int, src int, dst int", edges), "week"
        ),
        expected,
    )


def test_hub_sharding_does_not_change_page_rank(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 3)
    edges = [(src, dst, 1 + dst % 4) for src, dst in set(random_edges(30, 60))]
    ranks_df = graph.page_rank(
        create_df(spark, "src int, dst int, weight int", edges),
        iterations=4,
        damping=0.85,
    )
    assert dict(rows_of(ranks_df)) == pytest.approx(
        reference_page_rank(edges, 4), rel=1e-9
    )


@pytest.mark.parametrize("archive", ARCHIVE_NAMES)
def test_account_flow_rank_matches_amount_weighted_page_rank(spark, archives, archive):
    transfers = fetch_sql_rows(
        archives[archive],
        "current_transactions",
        "SELECT account_from, account_to, amount FROM current_transactions "
        "WHERE amount > 0 AND account_from <> account_to",
    )
    ranks = dict(rows_of(account_flow_rank(spark, archives[archive])))
    assert ranks == pytest.approx(reference_page_rank(transfers, 20), rel=1e-9)
