import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import crash_before_publishing, create_df
from wakeline.llm import queries
from wakeline.llm.token_counts import DELTAS, TOTALS, TokenTotals, count_tokens

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
)


def aggregate_counts(counts):
    groups = defaultdict(list)
    for *key, n_tokens, n_bytes in counts:
        groups[tuple(key)].append((1, n_tokens or 0, n_bytes or 0))
    return sort_rows(
        (*key, *map(sum, zip(*rows, strict=True))) for key, rows in groups.items()
    )


def test_counts_tokens_for_edge_case_rows(spark, tokenizer, encode):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), tokenizer
    )
    assert sort_rows(
        counts_df.select("doc_id", "tokenizer", "n_tokens", "n_bytes").collect()
    ) == sort_rows(
        (doc_id, tokenizer.version, len(encode(text)), len((text or "").encode()))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_sample_totals(spark, sample_dir, sample_documents, tokenizer, encode):
    assert sort_rows(
        queries.token_totals(spark, sample_dir).collect()
    ) == aggregate_counts(
        (
            row["source"],
            row["lang"],
            tokenizer.version,
            len(encode(row["text"])),
            len(row["text"].encode()),
        )
        for row in sample_documents
    )


def test_incremental_totals_match_full_recompute(spark, lake):
    rng = random.Random(4)
    totals = TokenTotals(lake)
    corpus = []

    def generate_rows(n_rows):
        column_values = (
            ["web", "books", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 7, 10**12],
            [0, 30],
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]

    for batch in range(3):
        rng.shuffle(corpus)
        inserted, deleted, before_update = generate_rows(30), corpus[:15], corpus[15:25]
        after_update = generate_rows(len(before_update))
        inserts_df, deletes_df, *update_dfs = (
            create_df(spark, COUNTS_SCHEMA, rows)
            for rows in (inserted, deleted, before_update, after_update)
        )
        assert totals.commit(
            f"batch {batch}", inserts_df, deletes_df, tuple(update_dfs)
        )
        assert not TokenTotals(lake).commit("batch 0", inserts_df)
        corpus = corpus[25:] + inserted + after_update
        assert sort_rows(totals.read().collect()) == aggregate_counts(corpus)
    totals.commit("withdraw all", deleted=create_df(spark, COUNTS_SCHEMA, corpus))
    assert totals.read().collect() == []


@pytest.mark.parametrize("table", [DELTAS, TOTALS], ids=["deltas", "totals"])
def test_retry_after_commit_crash_applies_batch_exactly_once(spark, lake, table):
    rows = [("web", "en", "v1", 5, 20)]
    with crash_before_publishing(table):
        TokenTotals(lake).commit("first", create_df(spark, COUNTS_SCHEMA, rows))
    assert TokenTotals(lake).commit("first", create_df(spark, COUNTS_SCHEMA, rows)) == (
        table == DELTAS
    )
    assert (
        sort_rows(TokenTotals(lake).read().collect())
        == sort_rows(lake.read(TOTALS).collect())
        == aggregate_counts(rows)
    )


def test_records_empty_batch_but_not_invalid_batch(spark, lake):
    totals = TokenTotals(lake)
    counts_df = create_df(spark, COUNTS_SCHEMA, [("web", "en", "v1", 5, 20)])
    assert totals.commit("empty") and not totals.commit("empty", counts_df)
    with pytest.raises(ValueError, match="never added"):
        totals.commit("next", deleted=counts_df)
    assert totals.read().collect() == []
    assert totals.commit("next", counts_df)
