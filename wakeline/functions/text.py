"""Column expressions for normalizing nulls, whitespace and case in strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, trim, upper

from wakeline.functions.columns import ColumnOrName

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def blank_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def null_if_blank(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove Unicode whitespace from both ends; `trim` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def normalize_identifier(text: ColumnOrName) -> Column:
    """Trim and uppercase an aircraft registration or type. Return null if the result is empty."""
    return null_if_blank(upper(trim(text)))
