"""Sketches of the observations for approximate cardinality, percentile, frequency and membership queries."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    pmod,
    trim,
    xxhash64,
)

from wakeline.functions.numbers import to_number
from wakeline.reports.fleet import select_with_icao
from wakeline.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14

# A percentile's rank error is at most the number of values divided by this.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p99": 0.99}

IDENTIFIER_FIELDS = ["hex", "flight", "squawk"]
FREQUENT_ONE_IN = 500

# Blocked Bloom filter: each key sets five bits of a single 64-bit word, for about 0.3% false positives.
_ADDRESSES_PER_WORD = 3
_BITS_PER_ADDRESS = 5


def aircraft_sketches(observations: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the observed addresses per feed and day."""
    # Hash first so that the empty address is counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("icao"), HLL_LOG2_REGISTERS)
    addresses = select_with_icao(observations, "feed", "batch_day").distinct()
    return addresses.groupBy("feed", "batch_day").agg(sketch.alias("sketch"))


def distinct_aircraft_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per feed and day, per feed, per day and overall from `aircraft_sketches`."""
    level = get(lit(["feed_day", "feed", "day", "all"]), grouping_id().cast("int"))
    return (
        sketches.cube("feed", "batch_day")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_aircraft"),
        )
        .select("level", "feed", "batch_day", "approx_aircraft")
    )


def type_envelopes(observations: DataFrame) -> DataFrame:
    """Estimate altitude and speed percentiles per aircraft type. Unlike a maximum, they are robust to outliers."""
    percentiles = percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        observations.filter(col("t") != "")
        .select(
            col("t").alias("type"),
            to_number("alt_baro").alias("altitude"),
            to_number("gs").alias("speed"),
        )
        .unpivot("type", ["altitude", "speed"], "measure", "value")
        .filter(isnotnull("value"))
        .groupBy("type", "measure")
        .agg(count("*").alias("n_values"), percentiles.alias("found"))
        .select(
            "*",
            *(
                col("found")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
        .drop("found")
    )


def frequent_identifiers(
    observations: DataFrame, inverse_support: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find addresses, callsigns and squawks that make up at least 1 / `inverse_support` of their field's values.

    Cardinality is only about the number of flights, and counts are partially aggregated before the shuffle.
    A sketch would save little, so `approx_count` is actually exact.
    """
    counts = (
        observations.unpivot([], IDENTIFIER_FIELDS, "field", "padded")
        .groupBy("field", trim("padded").alias("value"))
        .agg(count("*").alias("approx_count"))
        .filter(col("value") != "")
    )
    totals = counts.groupBy("field").agg(F.sum("approx_count").alias("n_total"))
    return counts.join(broadcast(totals), "field").filter(
        col("approx_count") * inverse_support >= col("n_total")
    )


def seen_address_filter(observations: DataFrame) -> DataFrame:
    """Build a Bloom filter of lowercased addresses as a table of 64-bit words, so it need not fit on one node."""
    addresses = materialize(select_with_icao(observations).distinct(), "seen-addresses")
    n_words = max(1, math.ceil(addresses.count() / _ADDRESSES_PER_WORD))
    return (
        _with_bloom_filter_bits(
            addresses.select(lower("icao").alias("icao")), lit(n_words)
        )
        .groupBy("word_no")
        .agg(bit_or("bits").alias("word"), lit(n_words).cast("bigint").alias("n_words"))
    )


def maybe_seen(registry_history: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each registered address against the Bloom filter. False positives are possible; false negatives are not."""
    addresses = registry_history.select(lower("icao").alias("icao")).distinct()
    has_all_bits = col("word").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    return (
        _with_bloom_filter_bits(addresses, bloom_filter.agg(F.max("n_words")).scalar())
        .join(bloom_filter, "word_no", "left")
        .select("icao", has_all_bits.alias("maybe_seen"))
    )


def _with_bloom_filter_bits(addresses: DataFrame, n_words: Column) -> DataFrame:
    bits = [
        expr(f"shiftleft(1L, int(xxhash64(icao, {seed}) & 63))")
        for seed in range(_BITS_PER_ADDRESS)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return addresses.withColumns(
        {"word_no": pmod(xxhash64("icao"), n_words), "bits": mask}
    )
