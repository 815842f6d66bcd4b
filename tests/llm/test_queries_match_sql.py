import duckdb
import pytest

from tests.llm.corpus import sort_rows
from wakeline.llm import queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["benchmark_contamination", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sort_rows(result_df.collect()) == sort_rows(expected.fetchall())
