"""Incrementally maintained token totals by source, language and tokenizer version."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    struct,
)

from wakeline.llm.columnar import map_text_batches
from wakeline.llm.frames import with_struct_fields
from wakeline.llm.tokens import ENCODING_BATCH_BYTES, Tokenizer
from wakeline.operators.frames import create_local_df, union_batches
from wakeline.scratch import materialize
from wakeline.sources.lake import Lake
from wakeline.sources.table import Table, TableSpec

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"

TOTALS = TableSpec("token_counts/totals", schema=_SCHEMA)
DELTAS = TableSpec(
    "token_counts/deltas", schema=f"{_SCHEMA}, batch_id string", sorted_by=("batch_id",)
)

_MAX_DELTA_PARTS = 50


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the `tokenizer` (version), `n_tokens` and `n_bytes` columns for each untruncated `text`.

    No special tokens are added, so a null or empty text has a count of 0. Rows are counted independently.
    """

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer.encode(texts).offsets))

    counts = struct(
        lit(tokenizer.version).alias("tokenizer"),
        map_text_batches(
            count_batch_tokens, "bigint", col("text"), limit=ENCODING_BATCH_BYTES
        ).alias("n_tokens"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )
    return with_struct_fields(documents, counts)


class TokenTotals:
    """Token totals stored in a lake and updated by batches of signed deltas.

    A batch is committed by atomically appending its aggregates and id to the deltas table. The totals table is
    then refreshed from the deltas, so a job that fails at any point can safely retry the commit.
    """

    def __init__(self, lake: Lake):
        self._lake = lake

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if its id was already committed.

        Each DataFrame has one row per document, as returned by `count_tokens`, including `source` and `lang`.
        `revised` holds the (before, after) counts of updated documents, whose source, language or tokenizer may
        also change. Only these rows and the totals are read, regardless of corpus size.

        A null source or language forms its own group, and null counts are treated as 0. Rows are not
        deduplicated, and extra columns are ignored. An empty batch only records its id. A batch that subtracts
        more than a group's total raises `ValueError` and changes nothing.
        """
        deltas = self._lake.open(DELTAS)
        totals = self._lake.open(TOTALS)
        is_new = deltas.read().filter(col("batch_id") == batch_id).isEmpty()
        if is_new:
            before, after = revised or (None, None)
            changes = [(inserted, 1), (deleted, -1), (before, -1), (after, 1)]
            # An all-zero placeholder row ensures the batch id is recorded even if the batch is empty.
            placeholder = create_local_df(
                self._lake.spark, [(None, None, None, 0, 0, 0)], _SCHEMA
            )
            delta = _sum_counts(
                placeholder,
                *(
                    _apply_sign(counts, sign)
                    for counts, sign in changes
                    if counts is not None
                ),
            )
            delta = materialize(delta, "token-deltas")
            _validate_totals(
                _sum_counts(_read_current_totals(totals, deltas), delta), batch_id
            )
            deltas.append(delta.withColumn("batch_id", lit(batch_id)))
        if totals.progress(deltas) < deltas.version:
            totals.overwrite(_read_current_totals(totals, deltas), follows=deltas)
            deltas.compact(above=_MAX_DELTA_PARTS)
        return is_new

    def read(self) -> DataFrame:
        """Return `n_documents`, `n_tokens` and `n_bytes` for each non-empty (source, language, tokenizer) group."""
        return _read_current_totals(self._lake.open(TOTALS), self._lake.open(DELTAS))


def _apply_sign(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = [
        (sign * coalesce(col(name).cast("bigint"), lit(0))).alias(name)
        for name in MEASURES[1:]
    ]
    keys = [col(name).cast("string") for name in KEYS]
    return counts.select(
        *keys, lit(sign).cast("bigint").alias("n_documents"), *signed_measures
    )


def _sum_counts(*dfs: DataFrame) -> DataFrame:
    return (
        union_batches(*dfs)
        .groupBy(*KEYS)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )


def _read_current_totals(totals: Table, deltas: Table) -> DataFrame:
    if not deltas.parts(since=totals.progress(deltas)):
        return totals.read()
    return _sum_counts(
        totals.read(), deltas.read(since=totals.progress(deltas))
    ).filter("n_documents > 0")


def _validate_totals(totals: DataFrame, batch_id: str) -> None:
    is_invalid = (least(*MEASURES) < 0) | (
        (col("n_documents") == 0) & (greatest(*MEASURES) > 0)
    )
    if group := totals.filter(is_invalid).first():
        raise ValueError(
            f"Batch {batch_id!r} takes away counts that were never added: {group.asDict()}"
        )
