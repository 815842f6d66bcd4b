import random
from collections import Counter
from itertools import pairwise

import pytest

from tests import by_hand
from tests.support import assert_rows, create_df
from wakeline.operators.chunks import EDGES_PER_CHUNK
from wakeline.operators.components import connected_components
from wakeline.operators.matching import greedy_matching
from wakeline.operators.networks import hop_counts, page_rank


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("kind, label", [("long", int), ("string", str)])
def test_connected_components_on_path_star_and_random_graphs(spark, kind, label):
    rng = random.Random(6)
    path_edges = list(pairwise(rng.sample(range(2_000), 2_000)))
    star_edges = [(5_000, leaf) for leaf in range(5_001, 6_000)]
    random_edges = [
        (rng.randrange(7_000, 7_400), rng.randrange(7_000, 7_400)) for _ in range(150)
    ]
    edges = [
        (label(a), label(b))
        for a, b in [
            *path_edges,
            *star_edges,
            *random_edges,
            *random_edges,
            (9_000, 9_000),
        ]
    ]
    labels = connected_components(
        create_df(spark, f"a {kind}, b {kind}", edges), edges_per_chunk=100
    ).collect()
    neighbours = by_hand.group_by_key([*edges, *((b, a) for a, b in edges)])
    assert len(labels) == len(neighbours)
    components = by_hand.group_by_key(
        (row.component, row.node) for row in labels
    ).values()
    assert set(map(frozenset, components)) == by_hand.find_connected_components(
        neighbours, neighbours.get
    )


@pytest.mark.parametrize("spread_out", [False, True])
def test_page_rank_is_within_tolerance_with_dangling_nodes_and_cycles(
    spark, request, spread_out
):
    if spread_out:
        request.getfixturevalue("many_tasks")
    rng = random.Random(7)
    edges = [(rng.randrange(12), rng.randrange(30)) for _ in range(70)] + [
        (0, 1),
        (1, 0),
    ] * 2
    edges_df = create_df(
        spark,
        "src long, dst long, weight long",
        [(*edge, n) for edge, n in Counter(edges).items()],
    )
    scores = dict(page_rank(edges_df, tolerance=1e-3).collect())
    assert scores == pytest.approx(by_hand.page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("length, edges_per_chunk", [(3_000, EDGES_PER_CHUNK), (12, 6)])
def test_hop_counts_follow_shortest_directed_paths_at_any_depth(
    spark, length, edges_per_chunk
):
    edges = [*pairwise(range(length)), (1, 5), (7, 0), (-1, 3), (-2, -3)]
    hops_df = hop_counts(
        create_df(spark, "src long, dst long", edges),
        create_df(spark, "node long", [(0,)]),
        edges_per_chunk,
    )
    expected = by_hand.compute_hop_counts(0, by_hand.group_by_key(edges).__getitem__)
    assert_rows(hops_df, [(node, expected.get(node)) for node in range(-3, length)])


@pytest.mark.usefixtures("many_tasks")
def test_distributed_matching_equals_sequential_greedy_matching(spark):
    pairs = random.Random(7).sample([(a, b) for a in range(30) for b in range(30)], 150)
    expected = {}
    for a, b in pairs:
        if a not in expected and b not in expected.values():
            expected[a] = b
    edges_df = create_df(
        spark,
        "a int, b int, rank int",
        [(*pair, rank) for rank, pair in enumerate(pairs)],
    )
    assert sorted(greedy_matching(edges_df).collect()) == sorted(expected.items())
