"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, isnotnull, min_by, struct, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in col_names]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return min_by(
        value_col, when(isnotnull(value_col), struct(-F.col(count_col), value_col))
    )
