"""Greedy bipartite matching by edge rank."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.operators.frames import union_batches
from wakeline.operators.keyed import first_per_key
from wakeline.scratch import materialize


def greedy_matching(edges: DataFrame) -> DataFrame:
    """Select edges (`a`, `b`) in ascending `rank` order, skipping any with an already matched endpoint.

    Ranks must be distinct. An edge that ranks first at both endpoints is always selected, so each iteration
    selects all such edges at once (Preis, 1999). They are found by aggregation, which scales to high-degree nodes.
    """
    matches = [edges.select("a", "b").limit(0)]
    while not (edges := materialize(edges, "unmatched-edges")).isEmpty():
        best_per_a, best_per_b = (
            first_per_key(edges, [side], ["rank"]).select("a", "b")
            for side in ("a", "b")
        )
        matches.append(
            materialize(best_per_a.join(best_per_b, ["a", "b"]), "matched-edges")
        )
        edges = edges.join(matches[-1], "a", "left_anti").join(
            matches[-1], "b", "left_anti"
        )
    return union_batches(*matches)
