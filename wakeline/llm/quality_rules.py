"""Filter out documents whose text statistics are outliers for their language and source.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    char_length,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from wakeline.llm.frames import other_columns
from wakeline.llm.robust_covariance import (
    MAX_BROADCAST_BYTES,
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from wakeline.operators.lookup import Lookup
from wakeline.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
RESULT_COLUMNS = ("base_failed", "kept", "distance")

# Feature expressions and their minimum standard deviations, which apply even if a group has zero variance.
COORDINATES = {
    "ln(word_chars / n_words)": 0.05,
    "log1p(n_symbols / n_words)": 0.03,
    "log1p(n_dup_lines / n_lines)": 0.1,
    "log1p(n_repeat_words / n_words)": 0.1,
}

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    A document fails the base rules if it has fewer than `min_words` words or over `max_repeat_percent` of them
    are repeated. The rest are grouped by language and source, and the `support` fraction of each group is assumed
    to be inliers. A document is rejected if its distance from them has a tail probability below `false_alarm_rate`
    under a normal distribution. Groups smaller than `min_group_size` fall back to the language-level estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    false_alarm_rate: float = 1e-4
    min_group_size: int = 20
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate documents (`doc_id`, `text`, `lang`, `source`) and return `columns` (default: all) plus:

    - `n_words`, the word count after splitting on ASCII whitespace, and `word_chars`, their total length;
    - `n_symbols`, the number of characters from `#*$%&|<>`;
    - `n_lines`, the number of non-blank lines, and `n_dup_lines`, how many of them duplicate an earlier one;
    - `n_repeat_words`, the number of words covered by trigrams that occur more than once;
    - `base_failed`, whether the document is too short or too repetitive;
    - `distance`, the robust Mahalanobis distance of documents that pass the base rules, and `kept`.

    A null or empty text has no words and fails. A null `lang` or `source` is grouped like any other value. If
    even the language has too few documents for an estimate, `distance` is null and only the base rules
    apply. Duplicate rows are each counted, and identical documents in a group get the same result
    regardless of their ids. Existing columns with the same name as an added column are replaced.
    """
    selected = documents if columns is None else documents.select(*columns)
    passthrough = struct(
        *other_columns(selected, [*STATISTIC_COLUMNS, *RESULT_COLUMNS])
    )
    return _apply_quality_rules(documents, passthrough, rules).select(
        "document.*", *STATISTIC_COLUMNS, *RESULT_COLUMNS
    )


def drop_outliers(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `apply_quality_rules`, with their columns unchanged."""
    group = _group_key(col("lang"), col("source"), whole_language=False).alias("group")
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"), group)
    rejected = (
        _apply_quality_rules(documents, row_key, rules)
        .filter("NOT kept")
        .select(col("document").alias("identity"))
    )
    keyed = documents.select(row_key.alias("identity"), struct("*").alias("document"))
    return keyed.join(
        materialize(rejected.distinct(), "outliers"), "identity", "left_anti"
    ).select("document.*")


def _apply_quality_rules(
    documents: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    texts = documents.select(
        passthrough.alias("document"),
        _group_key(col("lang"), col("source"), whole_language=False).alias("group"),
        xxhash64("doc_id").alias("row_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats = materialize(_with_statistics(texts), "statistics")
    stats = stats.withColumn(
        "base_failed", (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    )
    scaled_exprs = [
        f"{feature} / {min_stddev}D" for feature, min_stddev in COORDINATES.items()
    ]
    points = stats.selectExpr(
        "*",
        *(
            f"if(base_failed, NULL, {x}) AS x{axis}"
            for axis, x in enumerate(scaled_exprs)
        ),
    )

    estimator = MinimumCovarianceDeterminant(
        len(COORDINATES), rules.support, rules.max_broadcast_bytes
    )
    estimates = _fit_group_estimates(
        estimator, points.filter("NOT base_failed").drop("document"), rules
    )
    max_distance = (
        chi_square_quantile(1 - rules.false_alarm_rate, len(COORDINATES)) ** 0.5
    )
    return (
        estimates.attach_to(points, "left", row_id="row_id")
        .withColumn("distance", sqrt(estimator.squared_distance()))
        .withColumn(
            "kept",
            ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True)),
        )
    )


def _group_key(lang: Column, source: Column, whole_language: bool) -> Column:
    return struct(
        lang.cast("string").alias("lang"),
        source.cast("string").alias("source"),
        lit(whole_language).alias("whole_language"),
    )


def _fit_group_estimates(
    estimator: MinimumCovarianceDeterminant, points: DataFrame, rules: QualityRules
) -> Lookup:
    """Fit an estimate per language and source, falling back to the language-level estimate for small groups."""
    language_key = _group_key(col("group.lang"), lit(None), whole_language=True)
    fits = estimator.fit(
        points.withColumn("group", explode(F.array("group", language_key)))
    )
    is_reliable = col("n") >= rules.min_group_size
    is_language = col("group.whole_language")
    language_fits = Lookup(
        fits.filter(is_reliable & is_language), ["group"], rules.max_broadcast_bytes
    )
    small_groups = fits.filter(~is_reliable).select(
        col("group").alias("small"), language_key.alias("group")
    )
    fallback_fits = (
        language_fits.attach_to(small_groups, row_id="small")
        .drop("group")
        .withColumnRenamed("small", "group")
    )
    return Lookup(
        fits.filter(is_reliable).unionByName(fallback_fits),
        ["group"],
        rules.max_broadcast_bytes,
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with its statistics columns.

    Each array is computed in its own projection and referenced at least twice in the next. This stops Catalyst
    from inlining it into a lambda, where it would be recomputed for every element.
    """
    words = array_remove(split("text", f"[{_WHITE_SPACE}]"), "")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]"))
    n_symbols = octet_length("text") - octet_length(
        regexp_replace("text", f"[{_SYMBOLS}]+", "")
    )
    with_counts = (
        df.withColumn("text", make_valid_utf8("text"))
        .withColumns({"words": words, "lines": lines, "n_symbols": n_symbols})
        .withColumns(
            {
                "n_words": size("words"),
                "word_chars": char_length(array_join("words", "")),
                "n_lines": size("lines"),
                "n_dup_lines": size("lines") - size(array_distinct("lines")),
            }
        )
    )
    passthrough_cols = [name for name in df.columns if name != "text"]
    return _with_repeat_words(with_counts).select(
        *passthrough_cols, *(col(name).cast("bigint") for name in STATISTIC_COLUMNS)
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Integers are much cheaper to sort than strings, so candidates are
    first found by sorting bigints that each pack a 32-bit n-gram hash and its start position.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            get("words", (start + offset).cast("int"))
            for offset in range(_WINDOW_WORDS)
        ]

    def pack_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1)
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("spelling"), start.alias("start")
        )

    def count_covered_words(start: Column, index: Column) -> Column:
        return least(get("starts", index + 1) - start, lit(_WINDOW_WORDS))

    n_ngrams = size("words") - _WINDOW_WORDS + 1
    candidates = _filter_adjacent_duplicates(
        "hashed", lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_adjacent_duplicates("spelled", lambda ngram: ngram["spelling"])
    n_covered = aggregate(
        transform("starts", count_covered_words),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return (
        df.withColumn(
            "hashed", sort_array(transform(array_repeat(lit(0), n_ngrams), pack_ngram))
        )
        .withColumn("spelled", sort_array(transform(candidates, unpack_ngram)))
        .withColumn("starts", sort_array(repeated["start"]))
        .withColumn("n_repeat_words", n_covered)
    )


def _filter_adjacent_duplicates(array: str, key: Callable[[Column], Column]) -> Column:
    def has_adjacent_duplicate(element: Column, index: Column) -> Column:
        return (key(element) == key(get(array, index - 1))) | (
            key(element) == key(get(array, index + 1))
        )

    return F.filter(array, has_adjacent_duplicate)
