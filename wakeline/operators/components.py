"""Connected components by iterative graph contraction.

In every iteration, each task contracts each component of its local edges into one node. Nodes are
ranked by a reseeded hash, and a contracted node takes the ID of its lowest-ranked member. This is at least
as effective as randomised contraction (Boegeholz, Brand and Todor, 2020), so the graph shrinks by a
constant factor per iteration regardless of its diameter. The edges of a high-degree node may span many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack, xxhash64

from wakeline.operators.chunks import EDGES_PER_CHUNK, rechunk_batches
from wakeline.scratch import materialize


def connected_components(
    edges: DataFrame,
    edges_per_chunk: int = EDGES_PER_CHUNK,
    min_edges_per_task: int | None = None,
) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with a `component`.

    The label is one of the component's nodes, but which one may differ from run to run. If
    `min_edges_per_task` is set, each iteration counts its edges and caps the number of tasks accordingly.
    A contracted graph spread over all shuffle partitions would need many more iterations.
    """
    levels = []
    for seed in count():
        max_tasks = (
            edges.count() // min_edges_per_task + 1 if min_edges_per_task else None
        )
        merged = materialize(
            _merge_locally(edges, seed, edges_per_chunk, max_tasks), "merged-nodes"
        )
        parents = (
            merged.filter("at_home")
            .groupBy("node")
            .agg(F.min("root").alias("component"))
        )
        levels.append(parents)
        edges = (
            merged.join(parents, "node")
            .filter(col("root") != col("component"))
            .select(
                least("root", "component").alias("a"),
                greatest("root", "component").alias("b"),
            )
        )
        edges = materialize(edges.distinct(), "contracted-edges")
        if edges.isEmpty():
            break

    labels = levels.pop()
    for parents in reversed(levels):
        labels = (
            parents.toDF("node", "parent")
            .join(labels.toDF("parent", "component"), "parent", "left")
            .select("node", coalesce("component", "parent").alias("component"))
        )
    return labels


def _merge_locally(
    edges: DataFrame, seed: int, edges_per_chunk: int, max_tasks: int | None
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    ).repartitionByRange("a", "b")
    return (
        (partitioned.coalesce(max_tasks) if max_tasks else partitioned)
        .sortWithinPartitions("a")
        .withColumns(
            {
                f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(
            partial(_merge_chunks, edges_per_chunk),
            f"node {node_type}, root {node_type}, at_home boolean",
        )
    )


def _merge_chunks(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_merge_chunk, rechunk_batches(batches, edges_per_chunk))


def _merge_chunk(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find each node's root within this chunk. `at_home` flags nodes that have outgoing edges in the chunk."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(rank)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    has_outgoing_edges = np.bincount(a, minlength=len(nodes)) > 0
    roots = nodes.take(label_components(a, b, len(nodes)))
    return pa.record_batch(
        {"node": nodes, "root": roots, "at_home": has_outgoing_edges}
    )


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node ID in their component, given the edges (`a`, `b`)."""
    parents = np.arange(n_nodes)
    while a.size:
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        crosses_components = parents[a] != parents[b]
        a = parents[a[crosses_components]]
        b = parents[b[crosses_components]]
    return parents
