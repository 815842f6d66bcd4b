"""PageRank and shortest hop counts on a directed graph with bigint node IDs.

Both algorithms iterate a join and an aggregation until convergence, materializing their state after each pass.
Edges must be deduplicated, which bounds a node's degree by the number of nodes. They are scanned
many times, so callers should materialize them first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from wakeline.operators.chunks import EDGES_PER_CHUNK, rechunk_batches
from wakeline.scratch import materialize

STEPS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edge list (`src`, `dst`, `weight`). Scores sum to 1.

    Scores are proportional to the solution of `visits = 1 + damping * inflow`, which also handles
    dangling nodes. The relative error of each score is at most `tolerance`, because the final
    iteration changes each node's visits by at most `tolerance / 2`.
    """
    nodes = _nodes(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    damped_edges = edges.join(out_weights, "src").select(
        "src", "dst", damping * col("weight") / col("leaving")
    )
    # Zero-weight self-loops keep every node in each iteration's output and expose its previous value.
    transitions = materialize(
        damped_edges.union(nodes.select("node", "node", lit(0.0))).toDF(
            "node", "dst", "share"
        ),
        "shares",
    )
    visits = 1 + F.sum(col("visits") * col("share"))
    delta = visits - F.max(when(col("node") == col("dst"), col("visits")))

    state = nodes.withColumn("visits", lit(1.0))
    while True:
        for _ in range(STEPS_PER_PASS):
            state = (
                transitions.join(state, "node")
                .groupBy("dst")
                .agg(visits, delta)
                .toDF("node", "visits", "gain")
            )
        state = materialize(state, "visits")
        convergence_stats = state.agg(
            count("*"), F.sum("visits"), F.sum("gain"), F.max(F.abs("gain"))
        )
        n_nodes, total_visits, total_delta, max_delta = convergence_stats.first()
        if not n_nodes or max_delta <= tolerance / 2:
            return state.select("node", (col("visits") / total_visits).alias("score"))
        # The total mass converges most slowly. Rescaling the inflow to balance it halves the iteration count.
        state = state.withColumn(
            "visits", 1 + (col("visits") - 1) * (n_nodes / (n_nodes - total_delta))
        )


def hop_counts(
    edges: DataFrame, origins: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute each node's minimum `hops` along edges (`src`, `dst`) from any `node` in `origins`; null if unreachable.

    Each pass advances at least one hop, and each task traverses as far as its local edges allow. Edges are
    range-partitioned by node, so a long chain of nodes with nearby IDs does not need one pass per edge.
    """
    distances = origins.select("node", lit(0.0).alias("hops"))
    while True:
        candidates = (
            edges.join(distances.toDF("src", "hops"), "src", "left")
            .select("src", "dst", coalesce("hops", lit(math.inf)).alias("hops"))
            .orderBy("src", "dst")
            .mapInArrow(
                partial(_compute_chunk_hops, edges_per_chunk), "node long, hops double"
            )
        )
        min_distances = (
            distances.withColumn("before", col("hops"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before"))
        )
        min_distances = materialize(min_distances, "hops")
        distances = min_distances.drop("before")
        if min_distances.filter(~col("hops").eqNullSafe(col("before"))).isEmpty():
            return (
                _nodes(edges)
                .join(distances, "node", "left")
                .withColumn("hops", col("hops").cast("int"))
            )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _compute_chunk_hops(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rechunk_batches(batches, edges_per_chunk):
        nodes, node_indices = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        src, dst = np.split(node_indices, 2)
        hops = np.full(len(nodes), np.inf)
        hops[src] = edges["hops"]
        _relax_edges(hops, src, dst)
        is_reachable = np.isfinite(hops)
        yield pa.record_batch({"node": nodes[is_reachable], "hops": hops[is_reachable]})


def _relax_edges(hops: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Relax edges until convergence, updating `hops` in place. Edges must be sorted by `src`."""
    out_degree = np.bincount(src, minlength=len(hops))
    end_offsets = np.cumsum(out_degree)
    frontier = np.flatnonzero(np.isfinite(hops))
    while frontier.size:
        degrees = out_degree[frontier]
        out_edges = np.repeat(
            end_offsets[frontier] - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        neighbours = dst[out_edges]
        candidate_hops = hops[src[out_edges]] + 1
        frontier = np.unique(neighbours[candidate_hops < hops[neighbours]])
        np.minimum.at(hops, neighbours, candidate_hops)
