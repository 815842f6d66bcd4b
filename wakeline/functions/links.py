"""Column expressions for extracting and resolving links in HTML pages."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.file_names import url_path
from wakeline.functions.text import strip

# Also match comments, scripts and other tags, so that anchors embedded in them are skipped.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_MARKUP_PATTERN = (
    r"(?is)<(?:!--(?:-?>|.*?(?:--!?>|\z))"
    r"|(script|style|textarea|title)[\s/>].*?(?:</\1|\z)"
    rf"|a([\s/]{_ATTRIBUTES_PATTERN})>"
    rf"|[a-z]{_ATTRIBUTES_PATTERN}>)"
)

# Skips whole attributes up to the first href, then captures its value without quotes.
_HREF_PATTERN = (
    r"""(?is)\A(?:[\s/]++|(?!href(?![^\s/=]))[^\s/][^\s/=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?+)*+"""
    r"""href\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""
)

# In an attribute, a named character reference requires a semicolon if it could otherwise be a query parameter.
_CHAR_REFERENCE_PATTERN = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+(?:;|(?![a-zA-Z0-9=])))"
)

_ORIGIN_PATTERN = r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?"

# Maps each relative link prefix to a regex for the part of the page URL to prepend.
_BASE_URL_PATTERNS = {
    "//": r"\A[^:]*:",
    "/": _ORIGIN_PATTERN,
    "?": r"\A[^?#]*",
    "#": r"\A[^#]*",
}


def anchor_hrefs(page_html: ColumnOrName) -> Column:
    """Extract the still-escaped href of each `a` element in document order, or '' where it has none."""
    attributes = array_remove(
        regexp_extract_all(page_html, lit(_MARKUP_PATTERN), 2), ""
    )
    return transform(attributes, lambda text: regexp_extract(text, _HREF_PATTERN, 1))


def unescape_attribute(text: ColumnOrName) -> Column:
    """Decode HTML character references. Only the rare values containing '&' are sent to the Python UDF."""
    text = as_column(text)
    return coalesce(
        arrow_udf(_unescape, StringType())(when(text.contains("&"), text)), text
    )


def resolve_url(page_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve `href` against `page_url` to an absolute URL, as a browser would."""
    href = strip(href)
    absolute_url = when(href.rlike(r"\A[a-zA-Z][a-zA-Z0-9+.-]*:"), href)
    for prefix, base_pattern in _BASE_URL_PATTERNS.items():
        absolute_url = absolute_url.when(
            href.startswith(prefix),
            concat(regexp_extract(page_url, base_pattern, 0), href),
        )
    directory_url = regexp_extract(
        page_url, rf"(?>{_ORIGIN_PATTERN})(?:[^?#]*(?=/))?", 0
    )
    absolute_url = absolute_url.otherwise(concat(directory_url, lit("/"), href))
    # Transforming a one-element array binds the URL to a lambda variable, so it is evaluated only once.
    return transform(array(absolute_url), _remove_dot_segments)[0]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_replace(path, r"/[^/]*\z", "")
        return (
            when(segment == ".", path)
            .when(segment == "..", parent)
            .otherwise(concat_ws("/", path, segment))
        )

    segments = split(
        substr(regexp_replace(url_path(url), r"/\.\.?\z", "$0/"), lit(2)), "/"
    )
    origin, query = regexp_extract(url, _ORIGIN_PATTERN, 0), regexp_extract(
        url, r"(?s)[?#].*", 0
    )
    return when(
        url.contains("/."),
        concat(origin, aggregate(segments, lit(""), apply_segment), query),
    ).otherwise(url)


def _unescape(texts: pa.Array) -> pa.Array:
    decoded = [
        text
        and _CHAR_REFERENCE_PATTERN.sub(lambda match: html.unescape(match[0]), text)
        for text in texts.to_pylist()
    ]
    return pa.array(decoded, texts.type)
