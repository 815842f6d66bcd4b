"""Synthetic documents for the tests."""

import random

from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "word",
    "Two WORDS",
    "...!?",
    "nul\x00inside and a trailing space ",
    "ÉCOLE école İstanbul straße ΣΊΣΥΦΟΣ",
    "no\u00a0break\u2003em space\u0085next line\u2028separator",
    "漢字だけの文 🙂🙂 e\u0301",
    "line\r\nline\r\n\nline\r\n \n \n",
    "it's <|endoftext|> they'll",
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score Predicted kept distance n_words contaminated spans item_ids fingerprint component_id matches licenses
    length piece offset ids shard n_tokens tokenizer count group row document identity payload content part words x0
    _salt odd.name
""".split()

_SYLLABLES = "ba de ki lo mu na po ra si tu ve xo zan mir tol".split()


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words, averaging about 60 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [51, 3, 5, 1], k=n_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators, strict=True)).rstrip(
            " ,.\n"
        )
        + "."
    )


def documents(spark, rows):
    """Create a DataFrame from texts (using the index as `doc_id`) or `(doc_id, text[, lang, source])` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows_with_ids],
    )


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, and with null, duplicate and boundary ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_prose("long", 200_000)),
        (None, generate_prose("unnamed", 80)),
        (101, generate_prose("twice", 70)),
        (101, generate_prose("twice", 70)),
        (101, generate_prose("same id", 60)),
        (-(2**63), generate_prose("least", 60), None, None),
        (2**63 - 1, generate_prose("greatest", 60), None, "web"),
    ]


def with_conflicting_columns(df):
    extra_columns = [
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, create_map(lit("a"), lit(1)).alias("metadata")
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
