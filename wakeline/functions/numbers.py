"""Column expressions for parsing, rounding and formatting doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nanvl, when

from wakeline.functions.columns import ColumnOrName, as_column

# Stricter than a cast, which also accepts 'nan', 'inf', '900d' and hexadecimal floats.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# One required decimal place, plus enough optional ones to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def to_number(value: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double. Return null for invalid values such as 'ground'."""
    text = as_column(value).cast("string")
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return when(
        text.rlike(_DECIMAL_PATTERN), null_if_nan(text.try_cast("double") % math.inf)
    )


def null_if_nan(value: ColumnOrName) -> Column:
    """Replace NaN with null, since `max` ranks NaN highest and databases reject it."""
    return nanvl(value, lit(None))


def round_hundredths(value: ColumnOrName) -> Column:
    """Round a double's exact binary value to two decimal places, ties to even, matching Python's `round`.

    Spark's `round` and `bround` use the decimal string representation instead, so they treat 0.075 as a tie.
    """
    return call_function("format_number", value, lit("0.00")).cast("double")


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no scientific notation."""
    return call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT))
