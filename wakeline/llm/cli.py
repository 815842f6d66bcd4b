"""Run a corpus operator on a Parquet table and write the result to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import (
    chat,
    decontamination,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    token_store,
    warc,
)
from wakeline.llm.tokens import END_OF_DOCUMENT, Tokenizer
from wakeline.session import build_session
from wakeline.sources.lake import Lake

_OPTIONS = {
    "--benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "--window-words": {"type": int, "default": decontamination.WINDOW_WORDS},
    "--tokenizer": {
        "help": "a tokenizers file; by default byte_bpe_50k.json in $TOKENIZER_DIR"
    },
    "--end-id": {
        "type": int,
        "default": END_OF_DOCUMENT,
        "help": "the token that ends every document",
    },
    "--capacity": {
        "type": int,
        "default": packing.SEQUENCE_LENGTH,
        "help": "tokens per sequence",
    },
    "--batch-id": {
        "required": True,
        "help": "a batch with an id that has been committed is passed over",
    },
    "--replaces": {
        "help": "a Parquet table of the documents that this batch deletes or revises"
    },
    "--labels": {"required": True, "help": "a Parquet table of doc_id and quality"},
    "--max-training-rows": {
        "type": int,
        "default": quality_classifier.MAX_TRAINING_ROWS,
    },
    "--model": {"required": True, "help": "a file that train-quality has written"},
    "--min-score": {"type": float, "default": quality_classifier.MIN_SCORE},
    "--max-distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "bits in which near copies may differ",
    },
    "--drop": {
        "action": "store_true",
        "help": "write the documents that stay instead of a verdict on each",
    },
}

Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("train-quality", "--labels", "--max-training-rows")
def _train_quality(documents: DataFrame, run: argparse.Namespace) -> None:
    """Train a quality model on labelled documents and save it to a single file."""
    spark = documents.sparkSession
    model = quality_classifier.train_quality_model(
        documents, spark.read.parquet(run.labels), run.max_training_rows
    )
    quality_classifier.save_quality_model(spark, model, run.output)


@_register_command("score-quality", "--model", "--min-score", "--drop")
def _score_quality(documents: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Score documents with a quality model."""
    transform = (
        quality_classifier.drop_low_quality
        if run.drop
        else quality_classifier.classify_quality
    )
    return transform(
        documents,
        quality_classifier.load_quality_model(documents.sparkSession, run.model),
        run.min_score,
    )


@_register_command("outliers", "--drop")
def _detect_outliers(documents: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Detect documents that are outliers for their language and source."""
    return (
        quality_rules.drop_outliers if run.drop else quality_rules.apply_quality_rules
    )(documents)


@_register_command("near-duplicates", "--max-distance", "--drop")
def _find_near_duplicates(documents: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Group near-duplicate documents."""
    transform = (
        simhash.drop_near_duplicates if run.drop else simhash.near_duplicate_groups
    )
    return transform(documents, max_distance=run.max_distance)


@_register_command("contamination", "--benchmark", "--window-words", "--drop")
def _detect_contamination(documents: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Find benchmark passages in documents."""
    transform = (
        decontamination.drop_contaminated
        if run.drop
        else decontamination.find_contamination
    )
    return transform(
        documents, documents.sparkSession.read.parquet(run.benchmark), run.window_words
    )


@_register_command("licenses")
def _licenses(documents: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Detect the licenses declared in documents."""
    return licenses.scan_licenses(documents)


@_register_command("chat")
def _format_chat(turns: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Format conversations as training text with a loss mask."""
    return chat.format_conversations(turns)


@_register_command("pack", "--tokenizer", "--end-id", "--capacity")
def _pack(documents: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Pack documents into training sequences."""
    pieces = packing.split_into_pieces(
        documents, _load_tokenizer(run), run.capacity, run.end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, run.capacity))


@_register_command("count-tokens", "--tokenizer", "--batch-id", "--replaces")
def _count_tokens(documents: DataFrame, run: argparse.Namespace) -> None:
    """Add a batch of documents to the token totals of the lake at OUTPUT, and show the totals."""
    spark = documents.sparkSession
    tokenizer = _load_tokenizer(run)
    replaced_counts = (
        token_counts.count_tokens(spark.read.parquet(run.replaces), tokenizer)
        if run.replaces
        else None
    )
    totals = token_counts.TokenTotals(Lake(spark, run.output))
    totals.commit(
        run.batch_id, token_counts.count_tokens(documents, tokenizer), replaced_counts
    )
    totals.read().orderBy("n_tokens", ascending=False).show(100, truncate=False)


@_register_command("store-tokens", "--tokenizer", "--end-id")
def _store_tokens(documents: DataFrame, run: argparse.Namespace) -> None:
    """Tokenize documents and write the token IDs to a token store."""
    token_store.write_token_store(
        documents, run.output, _load_tokenizer(run), run.end_id
    )


@_register_command("write-warc")
def _write_warc(pages: DataFrame, run: argparse.Namespace) -> None:
    """Write pages to WARC files."""
    warc.archive_pages(pages, run.output)


@_register_command("read-warc")
def _read_warc(archives: DataFrame, run: argparse.Namespace) -> DataFrame:
    """Read the WARC files whose URIs are in the `file` column into a table of chunks."""
    return warc.read_chunks(archives)


def _load_tokenizer(run: argparse.Namespace) -> Tokenizer:
    return Tokenizer(SparkSession.active(), run.tokenizer)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wakeline.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = _COMMANDS[args.command][0](spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
