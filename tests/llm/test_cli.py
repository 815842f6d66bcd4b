import pytest

from tests.llm.corpus import documents, generate_prose
from tests.support import create_df
from wakeline import Lake
from wakeline.llm.cli import main
from wakeline.llm.token_counts import TokenTotals
from wakeline.llm.token_store import read_token_store
from wakeline.llm.warc import list_archives


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `@name` to `tmp_path/name` and returns a Parquet reader for those paths."""
    texts = [
        (
            generate_prose(doc_id, 80)
            if doc_id < 30
            else generate_prose(doc_id, 80).upper()
        )
        for doc_id in range(40)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents")

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return lambda name: spark.read.parquet(f"{tmp_path}/{name}")

    return run_command


def test_end_to_end_from_labels_to_packed_sequences(spark, tmp_path, run, encode):
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(40)]
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels"
    )
    create_df(
        spark, "item_id bigint, text string", [(1, generate_prose(0, 80))]
    ).write.parquet(f"{tmp_path}/benchmark")
    run("train-quality @documents @model.json --labels @labels")
    run("score-quality @documents @good --model @model.json --drop")
    run("contamination @good @clean --benchmark @benchmark --drop")
    lengths = [
        row.n_tokens
        for row in run("pack @clean @sequences --capacity 512")("sequences").collect()
    ]
    assert max(lengths) <= 512 and sum(lengths) == sum(
        len(encode(generate_prose(doc_id, 80))) + 1 for doc_id in range(1, 30)
    )


def test_count_tokens_is_idempotent_and_matches_token_store(spark, tmp_path, run):
    for _ in range(2):
        run("count-tokens @documents @lake --batch-id first")
    run("store-tokens @documents @store")
    (totals,) = TokenTotals(Lake(spark, tmp_path / "lake")).read().collect()
    assert (
        sum(
            row.n_tokens - 1
            for row in read_token_store(spark, tmp_path / "store").collect()
        )
        == totals.n_tokens
    )


def test_warc_round_trip_returns_pages_as_chunks(spark, tmp_path, run):
    pages = create_df(
        spark,
        "page_id bigint, url string, html string",
        [(1, "https://example.org/", "made up")],
    )
    pages.write.parquet(f"{tmp_path}/pages")
    run("write-warc @pages @crawl")
    list_archives(spark, tmp_path / "crawl").write.parquet(f"{tmp_path}/files")
    assert run("read-warc @files @chunks")("chunks").first().data == b"made up"
