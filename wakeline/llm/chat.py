"""Format conversation turns as training text, with a loss mask over the spans the model is trained on.

Assembly is vectorized per batch: offsets are computed from the segment lengths, then markers, roles and
texts are scattered to those offsets in a single Arrow buffer that backs the output column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    replace,
    struct,
)

from wakeline.functions.columns import nulls_last
from wakeline.llm.columnar import (
    PIECE_BYTES,
    Texts,
    lists_by_row,
    lengths_to_offsets,
    map_arrow_batches,
    find_segment_indices,
    make_struct_array,
    rebatch_by_group,
)
from wakeline.operators.lookup import Lookup
from wakeline.operators.ordering import number_rows

TURNS_PER_PART = 2_000
BYTES_PER_PART = 16 * 2**20

_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker.
    Markers therefore appear only where the template puts them, and unescaping restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        for marker in self.markers:
            n_prefix_matches = sum(other.startswith(marker) for other in self.markers)
            if (
                len(marker) < 2
                or "\\" in marker
                or marker[0] == "\n"
                or first_chars & set(marker[1:])
                or n_prefix_matches > 1
            ):
                raise ValueError(
                    f"{marker!r} could be confused with an escape or overlap a marker."
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into its original (role, text) pairs."""
        turns = formatted.split(f"{self.closing}\n")[:-1]
        escaped_pairs = (
            turn.removeprefix(self.opening).split(self.separator) for turn in turns
        )
        return [(unescape(role), unescape(text)) for role, text in escaped_pairs]


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Format the rows (`conv_id`, `turn`, `role`, `text`) of each conversation, ordered by `turn`.

    The output columns are `conv_id`, `part`, `n_turns`, `formatted`, `loss_spans` and `is_whole`. Loss spans are
    zero-based, end-exclusive character ranges covering the texts of the template's trained roles. A conversation
    with more than `turns_per_part` rows, or more than `bytes_per_part` bytes of roles and texts, has `is_whole`
    set to false and is split into parts within both limits. Parts are numbered from 0, built by separate tasks,
    and concatenate to the full text. Turns are never split, so an oversized turn becomes its own part.

    A null role or text is treated as empty. Rows with a null `turn` sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    if turns_per_part < 1 or bytes_per_part < 1:
        raise ValueError("A part needs room for at least one turn and one byte.")
    turns = turns.select(
        col("conv_id").cast("bigint"),
        "turn",
        *(
            expr(f"make_valid_utf8(coalesce(string({name}), '')) AS {name}")
            for name in ("role", "text")
        ),
    ).withColumn("conversation", struct("conv_id"))
    long_conversations = _find_long_conversations(turns, turns_per_part, bytes_per_part)
    short_conv_turns = long_conversations.attach_to(turns, "left_anti").withColumn(
        "part", lit(0).cast("bigint")
    )
    formatted = _format_parts(short_conv_turns, template).withColumn(
        "is_whole", lit(True)
    )
    if long_conversations.table.isEmpty():
        return formatted

    numbered_turns, _ = number_rows(long_conversations.attach_to(turns), _SORT_COLUMNS)
    first_row_lookup = Lookup(
        numbered_turns.groupBy("conversation").agg(F.min("row_no").alias("first")),
        ["conversation"],
    )
    long_conv_turns = first_row_lookup.attach_to(numbered_turns, row_id="row_no")
    parts = _format_parts(
        long_conv_turns.withColumn("part", expr("(row_no - first) DIV n_per_part")),
        template,
    )
    return formatted.unionByName(parts.withColumn("is_whole", lit(False)))


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums and counts for validating formatted conversations against their source.

    Returns, per `conv_id`: `n_turns`; `turns_sha256`, over each newline-terminated role and text; `loss_chars` and
    `loss_sha256`, over the unescaped text in the loss spans; and `formatted_chars`. Hashing is sequential,
    so all parts of a long conversation stream through a single task, one batch at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _compute_digest(conv_id, group, template)
            for conv_id, group in groupby(parts, lambda part: part["conv_id"])
        )
        types = [
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.int64(),
            pa.string(),
            pa.int64(),
        ]
        while batch_rows := list(islice(rows, 1_000)):
            columns = map(
                pa.array, zip(*(row.values() for row in batch_rows), strict=True), types
            )
            yield pa.record_batch(list(columns), names=list(batch_rows[0]))

    sorted_parts = (
        formatted.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_arrow_batches(
        formatted.filter("is_whole").unionByName(sorted_parts),
        digest_batches,
        _DIGESTS_SCHEMA,
    )


def _find_long_conversations(
    turns: DataFrame, turns_per_part: int, bytes_per_part: int
) -> Lookup:
    """Find conversations that exceed either limit, with `n_per_part` sized by the longest turn to satisfy both."""
    turn_bytes = octet_length("role").cast("bigint") + octet_length("text")
    is_long = (count("*") > turns_per_part) | (F.sum(turn_bytes) > bytes_per_part)
    max_turns_by_size = floor(bytes_per_part / greatest(F.max(turn_bytes), lit(1)))
    n_per_part = greatest(least(max_turns_by_size, lit(turns_per_part)), lit(1))
    conv_stats = turns.groupBy("conversation").agg(
        is_long.alias("is_long"), n_per_part.alias("n_per_part")
    )
    return Lookup(conv_stats.filter("is_long").drop("is_long"), ["conversation"])


def _format_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assemble(batch, offsets, template)
            for batch, offsets in rebatch_by_group(batches, ["conv_id", "part"])
        )

    sorted_turns = turns.select("part", *_SORT_COLUMNS).repartition("conv_id", "part")
    sorted_turns = sorted_turns.sortWithinPartitions(
        "conv_id", "part", *nulls_last(*_SORT_COLUMNS[1:])
    )
    escaped_cols = [
        _escape(col(name), template).alias(name) for name in ("role", "text")
    ]
    is_trained = col("role").isin(*template.trained_roles).alias("is_trained")
    return map_arrow_batches(
        sorted_turns.select("conv_id", "part", is_trained, *escaped_cols),
        assemble_batches,
        _FORMATTED_SCHEMA,
    )


def _escape(text: Column, template: ChatTemplate) -> Column:
    for reserved in ("\\", *template.markers):
        text = replace(text, lit(reserved), lit(f"{reserved[0]}\\{reserved[1:]}"))
    return text


def _assemble(
    turns: pa.RecordBatch, part_offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    opening, separator, closing = (
        pa.repeat(marker, len(turns))
        for marker in (template.opening, template.separator, f"{template.closing}\n")
    )
    segments = [
        Texts.of(column)
        for column in (opening, turns["role"], separator, turns["text"], closing)
    ]
    offsets = lengths_to_offsets(
        np.column_stack([np.diff(segment.offsets) for segment in segments]).ravel()
    )
    segment_starts = offsets[:-1].reshape(len(turns), len(segments))

    buffer = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for segment, target_offsets in zip(segments, segment_starts.T, strict=True):
        _scatter(segment, target_offsets, buffer)
    formatted = Texts(buffer, offsets[part_offsets * len(segments)])

    trained_indices = np.flatnonzero(turns["is_trained"].to_numpy(zero_copy_only=False))
    part_indices = find_segment_indices(trained_indices, part_offsets)
    *_, text_starts, text_ends = segment_starts[trained_indices].T
    loss_spans = make_struct_array(
        start=formatted.code_points_before(text_starts, part_indices),
        end=formatted.code_points_before(text_ends, part_indices),
    )
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_offsets[:-1]),
            "part": turns["part"].take(part_offsets[:-1]),
            "n_turns": np.diff(part_offsets),
            "formatted": formatted.to_arrow().cast(pa.binary()).view(pa.string()),
            "loss_spans": lists_by_row(loss_spans, part_indices, len(part_offsets) - 1),
        }
    )


def _scatter(source: Texts, target_offsets: np.ndarray, buffer: np.ndarray) -> None:
    """Copy each text to its target offset in `buffer`, in chunks to keep the index array small."""
    shifts = target_offsets - source.offsets[:-1]
    for start in range(0, len(source.data), PIECE_BYTES):
        end = min(start + PIECE_BYTES, len(source.data))
        indices = np.repeat(
            shifts, np.diff(source.offsets.clip(start, end))
        ) + np.arange(start, end)
        buffer[indices] = source.data[start:end]


def _compute_digest(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
