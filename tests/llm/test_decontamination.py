import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from wakeline.llm.decontamination import WuManber, drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split_words(text):
    return tuple(WORD.findall((text or "").encode().lower().decode()))


def brute_force_contamination(rows, items, ngram_size=10):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), bool(hit_positions), sorted(
            str(item) for item in matched_ids - {None}
        )


def findings(spark, rows, items, **options):
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items), **options
    )
    return sort_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
        ).collect()
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 5_000)
    patterns = np.unique(rng.integers(0, 2, (40, length)), axis=0)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    windows = (tuple(symbols[start : start + length]) for start in range(len(symbols)))
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert expected
    assert sorted(zip(*WuManber(patterns).search(symbols), strict=True)) == expected


@pytest.mark.parametrize("bytes_per_pass", [10**6, 250])
def test_single_and_multi_pass_match_brute_force(spark, many_tasks, bytes_per_pass):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice("aBé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(n_words))
        for item_id, n_words in enumerate([5, 6, 7, 9, 10, 11, 30, 40, 50, 60, 70], 5)
    ]
    rows = [(doc_id, generate_text(rng.randrange(400))) for doc_id in range(150)]
    assert findings(spark, rows, items, bytes_per_pass=bytes_per_pass) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text_suffix = " ".join(generate_prose("long", 200_000).split()[-12:])
    items = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "WORD"),
            (4, "two words"),
            (None, "école"),
        ],
        *[
            (10, long_text_suffix),
            (9, long_text_suffix),
            (9, long_text_suffix),
            (11, generate_prose("twice", 70)),
        ],
    ]
    assert findings(spark, make_edge_case_rows(), items) == sort_rows(
        brute_force_contamination(make_edge_case_rows(), items)
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, ["one two three four five", "six seven eight nine ten"]
    ).coalesce(1)
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "one two three four five six seven eight nine ten")],
    )
    assert drop_contaminated(docs, benchmark).count() == 2


def test_span_offsets_match_contaminated_text(spark):
    text = "Déjà vu 🙂: Red, green — and BLUE! Then red green — and blue"
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "red green — and blue")])
    result = find_contamination(documents(spark, [text]), benchmark).first()
    assert [text[span.start_char : span.end_char] for span in result.spans] == [
        "Red, green — and BLUE",
        "red green — and blue",
    ]
    assert [(span.start_word, span.end_word) for span in result.spans] == [
        (3, 8),
        (9, 14),
    ]


def test_empty_tables(spark):
    assert findings(spark, [], [(1, "some words")]) == []
    assert findings(spark, ["some words"], []) == [(0, 2, 0, False, [])]


def test_conflicting_columns_are_overwritten_by_search_and_preserved_by_filter(spark):
    docs = with_conflicting_columns(documents(spark, ["a leak", "clean"]))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "leak")])
    result_df = find_contamination(docs, with_conflicting_columns(benchmark))
    assert sort_rows(result_df.select("contaminated", "score").collect()) == [
        (False, "own score"),
        (True, "own score"),
    ]
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 1").collect()
    )
