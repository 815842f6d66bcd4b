"""Strictly typed JSON parsing: a value of the wrong JSON type becomes null without affecting other fields.

A layout maps each key of an object to its value kind, or to the layout of a nested object.
Two parsing paths produce the same raw representation. `from_json` is fast and detects type mismatches,
except that it coerces any value to a string; `coercion_pattern` matches the documents where that would
happen. Parsing through variants is slow, but type-checks each value individually.

Expressions are built as SQL strings because a record has over fifty keys and each Column API call
is a round trip to the JVM.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import schema_of_variant, substring, when

from wakeline.functions.columns import ColumnOrName

Layout = Mapping[str, "str | Layout"]


class _Kind(NamedTuple):
    raw_type: str
    variant_to_raw: str = "{0}"
    raw_to_typed: str = "{0}"
    # Regex matching the start of a value that `from_json` would silently coerce.
    coerced: str | None = None


def _cast_if(type_predicate: str, target_type: str) -> str:
    return f"CASE WHEN schema_of_variant({{0}}) {type_predicate} THEN try_cast({{0}} AS {target_type}) END"


_STRING = _cast_if("= 'STRING'", "string")

# A key containing a Unicode-escaped ASCII character could decode to any key.
_ESCAPED_KEY_PATTERN = r"\w*\\u00[3-7]"

# An 'object' is kept as a JSON string, and a 'number or string' as a string for `to_number` to parse. An
# 'unreliable integer' is equivalent to an 'integer'. It is slightly slower, but `from_json` accepts any value for it.
_KINDS = {
    "number": _Kind(
        "double", variant_to_raw=_cast_if("NOT IN ('STRING', 'BOOLEAN')", "double")
    ),
    "integer": _Kind("bigint", variant_to_raw=_cast_if("= 'BIGINT'", "bigint")),
    "unreliable integer": _Kind(
        "variant", raw_to_typed=_cast_if("= 'BIGINT'", "bigint")
    ),
    "number or string": _Kind("variant", raw_to_typed="try_cast({0} AS string)"),
    "string": _Kind("string", variant_to_raw=_STRING, coerced=r'[^"n\s]'),
    "object": _Kind("variant", raw_to_typed=_cast_if("LIKE 'OBJECT%'", "string")),
    "string array": _Kind(
        "array<string>",
        variant_to_raw=f"transform(try_cast({{0}} AS array<variant>), item -> {_STRING.format('item')})",
        coerced=r'\[(?:[\s,]|null|"(?:[^"\\]|\\.)*")*[^"n\s,\]]',
    ),
}


def raw_type(kind: str | Layout) -> str:
    """Return the DDL type string to pass to `from_json`."""
    if isinstance(kind, str):
        return _KINDS[kind].raw_type
    return _struct_type({key: raw_type(field_kind) for key, field_kind in kind.items()})


def coercion_pattern(layout: Layout) -> str:
    """Build a regex that matches JSON in which one of the layout's string fields holds a non-string value."""
    keys_by_pattern = defaultdict(list)
    for key, kind in _iter_leaf_fields(layout):
        if value_pattern := _KINDS[kind].coerced:
            keys_by_pattern[value_pattern].append(re.escape(key))
    field_patterns = [
        rf'(?:{"|".join(keys)})"\s*:\s*{value_pattern}'
        for value_pattern, keys in keys_by_pattern.items()
    ]
    return '"(?:{})'.format("|".join([*field_patterns, _ESCAPED_KEY_PATTERN]))


def members_type(keys: Iterable[str]) -> str:
    """Return the struct type that splits a variant object into one variant per key in a single pass."""
    return _struct_type(dict.fromkeys(keys, "variant"))


def raw_members_sql(struct_expr: str, layout: Layout) -> str:
    """Build SQL that converts a struct of `members_type(layout)` to `raw_type(layout)`."""
    return _struct_sql(
        struct_expr,
        {key: _raw_sql(f"{struct_expr}.`{key}`", kind) for key, kind in layout.items()},
    )


def typed_fields(raw_col: str, layout: Layout) -> list[Column]:
    """Extract one typed column per key from a struct column of `raw_type(layout)`."""
    return [
        F.expr(f"{_typed_sql(f'{raw_col}.`{key}`', kind)} AS `{key}`")
        for key, kind in layout.items()
    ]


def cast_variant(variant_expr: str, kind: str | Layout) -> Column:
    """Cast a variant SQL expression to the given kind."""
    return F.expr(_typed_sql(_raw_sql(variant_expr, kind), kind))


def type_tag(variant: ColumnOrName) -> Column:
    """Return the prefix of a variant's type name, a low-cardinality grouping key that `json_kind` can decode."""
    return substring(schema_of_variant(variant), 1, 3)


def json_kind(tag: Column) -> Column:
    """Map a `type_tag` to its JSON type name."""
    return (
        when(tag == "STR", "string")
        .when(tag == "BOO", "boolean")
        .when(tag == "ARR", "array")
        .when(tag == "OBJ", "object")
        .when(tag == "VOI", "null")
        .otherwise("number")
    )


def _iter_leaf_fields(layout: Layout) -> Iterator[tuple[str, str]]:
    for key, kind in layout.items():
        yield from [(key, kind)] if isinstance(kind, str) else _iter_leaf_fields(kind)


def _raw_sql(variant_expr: str, kind: str | Layout) -> str:
    if isinstance(kind, str):
        return _KINDS[kind].variant_to_raw.format(variant_expr)
    return raw_members_sql(f"try_cast({variant_expr} AS {members_type(kind)})", kind)


def _typed_sql(raw_expr: str, kind: str | Layout) -> str:
    if isinstance(kind, str):
        return _KINDS[kind].raw_to_typed.format(raw_expr)
    return _struct_sql(
        raw_expr,
        {
            key: _typed_sql(f"{raw_expr}.`{key}`", field_kind)
            for key, field_kind in kind.items()
        },
    )


def _struct_type(field_types: Mapping[str, str]) -> str:
    return "struct<{}>".format(
        ", ".join(f"`{key}`: {field_type}" for key, field_type in field_types.items())
    )


def _struct_sql(source_expr: str, field_exprs: Mapping[str, str]) -> str:
    fields_sql = ", ".join(f"{expr} AS `{key}`" for key, expr in field_exprs.items())
    return f"CASE WHEN {source_expr} IS NOT NULL THEN struct({fields_sql}) END"
