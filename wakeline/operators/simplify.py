"""Douglas-Peucker line simplification, exact for lines of any length.

The algorithm splits a line at the point farthest from its chord, then recurses on both pieces.
Pieces too large for one task are split with a distributed aggregation. Once they are small enough,
pieces are simplified locally within tasks, in vectorized batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.operators.frames import union_batches
from wakeline.operators.lookup import Lookup
from wakeline.scratch import materialize

POINTS_PER_PIECE = 500_000


def simplify_lines(
    points: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    points_per_piece: int = POINTS_PER_PIECE,
) -> DataFrame:
    """Simplify each key's line, ordered by `ts`, in planar (`lon`, `lat`) coordinates and return the retained points.

    Every dropped point is within `tolerance` degrees of the segment that replaces it. Distance ties
    are broken by the earliest timestamp. `ts` must be unique within a line.
    """
    # A piece is keyed by the timestamp of the split point where it starts. The split point belongs to both pieces.
    piece = [*keys, "_cut_at"]
    pieces = materialize(points.withColumn("_cut_at", lit(-math.inf)), "line-pieces")
    small_pieces = []
    while not (
        oversized_pieces := _find_oversized_pieces(pieces, piece, points_per_piece)
    ).isEmpty():
        joined_df = Lookup(oversized_pieces, piece).attach_to(pieces, "left")
        small_pieces.append(joined_df.filter(isnull("_size")).select(*pieces.columns))
        split_df = _split_pieces_once(
            joined_df.filter(isnotnull("_size")), piece, tolerance
        )
        pieces = materialize(split_df.select(*pieces.columns), "line-pieces")
    return (
        union_batches(pieces, *small_pieces)
        .repartition(*piece)
        .sortWithinPartitions(*piece, "ts")
        .mapInArrow(partial(_simplify_pieces, piece, tolerance), pieces.schema)
        .filter(col("ts") > col("_cut_at"))
        .select(*points.columns)
    )


def _find_oversized_pieces(
    pieces: DataFrame, piece: list[str], points_per_piece: int
) -> DataFrame:
    point = struct("ts", "lon", "lat")
    return (
        pieces.groupBy(*piece)
        .agg(
            count("*").alias("_size"),
            F.min(point).alias("_first"),
            F.max(point).alias("_last"),
        )
        .filter(col("_size") > points_per_piece)
    )


def _split_pieces_once(
    points: DataFrame, piece: list[str], tolerance: float
) -> DataFrame:
    """Split each piece in two, or keep only its endpoints if all points are within `tolerance` of its chord."""
    ts = col("ts")
    first = col("_first")
    last = col("_last")
    split_ts = col("_cut")
    distance = _column_distance(
        col("lon") - first.lon,
        col("lat") - first.lat,
        last.lon - first.lon,
        last.lat - first.lat,
    )
    farthest_ts = max_by(ts, struct(distance, -ts))
    split_points = points.groupBy(*piece).agg(
        when(F.max(distance) > tolerance, farthest_ts).alias("_cut")
    )
    piece_ids = (
        when(ts == split_ts, array("_cut_at", split_ts))
        .when(ts > split_ts, array(split_ts))
        .otherwise(array("_cut_at"))
    )
    return (
        Lookup(split_points, piece)
        .attach_to(points)
        .filter(split_ts.isNotNull() | (ts == first.ts) | (ts == last.ts))
        .withColumn("_cut_at", explode(piece_ids))
    )


def _column_distance(x: Column, y: Column, dx: Column, dy: Column) -> Column:
    """Return the distance from (x, y) to the segment (0, 0)-(dx, dy). Matches `_array_distance` bit for bit."""
    projection = least(
        greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return sqrt(offset_x * offset_x + offset_y * offset_y)


def _array_distance(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    length_sq = dx * dx + dy * dy
    projection = np.divide(
        x * dx + y * dy, length_sq, out=np.zeros_like(x), where=length_sq > 0
    ).clip(0, 1)
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return np.sqrt(offset_x * offset_x + offset_y * offset_y)


def _simplify_pieces(
    piece: list[str], tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simplify a sorted partition, buffering each batch's last piece until it is complete."""
    buffer = []
    for batch in batches:
        last_start = _piece_starts(batch, piece)[-1]
        if last_start > 0:
            yield _douglas_peucker(
                pa.concat_batches([*buffer, batch.slice(0, last_start)]),
                piece,
                tolerance,
            )
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield _douglas_peucker(pa.concat_batches(buffer), piece, tolerance)


def _piece_starts(batch: pa.RecordBatch, piece: list[str]) -> np.ndarray:
    encoded_keys = [
        batch[name].dictionary_encode("encode").indices.to_numpy() for name in piece
    ]
    return np.flatnonzero(np.diff(encoded_keys, prepend=-1).any(axis=0))


def _douglas_peucker(
    batch: pa.RecordBatch, piece: list[str], tolerance: float
) -> pa.RecordBatch:
    """Run vectorized Douglas-Peucker on all pieces in a batch, one recursion level per iteration."""
    x = batch["lon"].to_numpy()
    y = batch["lat"].to_numpy()
    starts = _piece_starts(batch, piece)
    first = starts
    last = np.append(starts[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        a = np.repeat(first, sizes)
        b = np.repeat(last, sizes)
        interior_idx = a + 1 + np.arange(len(a)) - np.repeat(offsets, sizes)
        distance = _array_distance(
            x[interior_idx] - x[a], y[interior_idx] - y[a], x[b] - x[a], y[b] - y[a]
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        split_idx = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, sizes), interior_idx, b),
            offsets,
        )
        needs_split = max_distance > tolerance
        keep_mask[split_idx[needs_split]] = True
        first = np.append(first[needs_split], split_idx[needs_split])
        last = np.append(split_idx[needs_split], last[needs_split])
    return batch.filter(keep_mask)
