import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from wakeline.scratch import materialize

QUESTION = generate_prose("question", 30)


def generate_low_quality_text(seed):
    return generate_prose(seed, 150).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus in which documents 0-99 are clean and each of the rest fails exactly one stage's filter."""
    rows = [
        *((doc_id, generate_prose(doc_id, 100 + 10 * doc_id)) for doc_id in range(100)),
        *(
            (doc_id, generate_low_quality_text(doc_id))
            for doc_id in range(1_000, 1_040)
        ),
        (200, generate_prose(200, 49)),
        (300, generate_prose(99, 1_090) + " Indeed."),
        (400, f"{generate_prose(400, 200)} {QUESTION}"),
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in [*range(100), *range(1_000, 1_030)]
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", [(1, QUESTION)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def run_stages(spark, docs, sf_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        yield docs


def test_each_stage_drops_only_expected_documents(spark, folder):
    stage_outputs = run_stages(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    ids_per_stage = [
        {row.doc_id for row in docs.select("doc_id").collect()}
        for docs in stage_outputs
    ]
    assert [ids ^ set(range(100)) for ids in ids_per_stage] == [
        {200, 300, 400},
        {300, 400},
        {400},
        set(),
        set(),
    ]


def test_run_packs_all_tokens_of_clean_documents(spark, folder, encode):
    lengths = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length").collect()
    )
    assert dict(lengths) == {
        doc_id: len(encode(generate_prose(doc_id, 100 + 10 * doc_id))) + 1
        for doc_id in range(100)
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_schema_and_edge_case_values(spark, folder, stage):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = stage(spark, docs, folder)
    input_rows = docs.collect()
    output_rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes
    assert all(row in input_rows for row in output_rows) and {None, 100, 101} <= {
        row.doc_id for row in output_rows
    }


def test_all_stages_handle_empty_input(spark, folder):
    assert [
        docs.count() for docs in run_stages(spark, documents(spark, []), folder)
    ] == [0] * 5
