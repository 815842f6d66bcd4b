"""Expose every report and job as a function of `(spark, data_dir)`, where `data_dir` is a `Dataset` directory.

Queries that write use their own scratch lake and never modify the dataset. To retain the output tables,
call the job in `plans`, `streaming` or `models` with a persistent `Lake`.
"""

from importlib import resources


def read_query_sql(name: str) -> str:
    """Return a query's equivalent DuckDB SQL, which reads from views named after the dataset's tables."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def list_sql_query_names() -> list[str]:
    files = resources.files(__name__).joinpath("sql").iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )
