"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from wakeline.llm import queries
from wakeline.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    unescape,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PIPE_TEMPLATE = ChatTemplate("<|start|>", "<|says|>", "<|end|>", ("assistant", "tool"))


def group_conversations(rows):
    conversations = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    return conversations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_formats_conversation_with_loss_spans(spark):
    rows = [(1, 1, "assistant", "Ça va </turn> \\o/"), (1, 0, "user", "Hé")]
    (result,) = format_conversations(create_df(spark, TURNS_SCHEMA, rows)).collect()
    assert (
        result.formatted
        == "<turn>user<text>Hé</turn>\n<turn>assistant<text>Ça va <\\/turn> \\\\o/</turn>\n"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "Ça va <\\/turn> \\\\o/"
    ]
    assert (result.conv_id, result.part, result.n_turns, result.is_whole) == (
        1,
        0,
        2,
        True,
    )


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_escaping_prevents_turn_injection_via_role_or_text(spark, many_tasks, template):
    rng = random.Random(1)
    fragments = [*template.markers, *"<>/|\\\né🙂", "turn", "end|>", "### Assistant: "]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = [
        "user",
        "assistant",
        "assistant",
        "tool",
        generate_fuzz_text(),
        generate_fuzz_text(),
        generate_fuzz_text(),
    ]
    rows = [
        (turn % 37, turn, rng.choice(roles), generate_fuzz_text())
        for turn in range(1_500)
    ]
    formatted = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), template
    ).collect()
    expected = group_conversations(rows)
    assert {row.conv_id: template.parse(row.formatted) for row in formatted} == expected
    for row in formatted:
        loss_texts = [
            unescape(row.formatted[start:end]) for start, end in row.loss_spans
        ]
        assert loss_texts == [
            text
            for role, text in expected[row.conv_id]
            if role in template.trained_roles
        ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        *(
            (1, turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 400_000)])
        ),
        *[
            (2, None, "user", "last"),
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, 0, None, "z"),
        ],
        *[
            (None, 1, "assistant", "of"),
            (None, 0, "user", "no conversation"),
            (3, None, None, None),
        ],
    ]
    digests = digest_conversations(
        format_conversations(
            with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows))
        )
    )
    assert sort_rows(digests.drop("formatted_chars").collect()) == sort_rows(
        expected_digests(rows)
    )


def test_splitting_by_turn_count_preserves_digests(spark, many_tasks):
    rows = [
        *((1, turn, "assistant", f"answer {turn}") for turn in range(250)),
        *[(None, None, "user", "again")] * 230,
        *((2, turn * 10**9, "user", "short") for turn in range(100)),
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows)
    parts = format_conversations(turns, turns_per_part=100)
    assert sort_rows(parts.select("conv_id", "part", "n_turns").collect()) == sort_rows(
        [
            (1, 0, 100),
            (1, 1, 100),
            (1, 2, 50),
            (None, 0, 100),
            (None, 1, 100),
            (None, 2, 30),
            (2, 0, 100),
        ]
    )
    digests = digest_conversations(parts).collect()
    assert sort_rows(digests) == sort_rows(
        digest_conversations(format_conversations(turns)).collect()
    )
    assert sort_rows(row[:-1] for row in digests) == sort_rows(expected_digests(rows))


def test_splitting_by_byte_size_preserves_digests(spark, many_tasks):
    rows = [
        *((1, turn, "assistant", f"{turn}é" * 150) for turn in range(5)),
        *[
            (2, 0, "user", "Go on."),
            (2, 1, "assistant", "on and " * 500),
            (3, 0, "user", "short"),
        ],
        *[(4, None, None, None)] * 7,
    ]
    parts = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), turns_per_part=6, bytes_per_part=1_000
    )
    assert sort_rows(parts.select("conv_id", "part", "n_turns").collect()) == sort_rows(
        [
            (1, 0, 2),
            (1, 1, 2),
            (1, 2, 1),
            (2, 0, 1),
            (2, 1, 1),
            (3, 0, 1),
            (4, 0, 6),
            (4, 1, 1),
        ]
    )
    assert sort_rows(
        digest_conversations(parts).drop("formatted_chars").collect()
    ) == sort_rows(expected_digests(rows))


def test_formats_all_turns_in_sample_dataset(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/conversations.parquet").collect()
    formatted = queries.formatted_conversations(spark, sample_dir).collect()
    assert {
        row.conv_id: ChatTemplate().parse(row.formatted) for row in formatted
    } == group_conversations(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("opening", ["", "#", "##", "<t<", "a\\b", "<text>", "<text> "])
def test_rejects_markers_that_cannot_be_escaped(opening):
    with pytest.raises(ValueError, match="could be confused"):
        ChatTemplate(opening=opening)
