"""Arrow batch chunking to bound task memory regardless of partition size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

EDGES_PER_CHUNK = 1_000_000


def rechunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of at least `size` and fewer than `2 * size` rows. The last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= size:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
