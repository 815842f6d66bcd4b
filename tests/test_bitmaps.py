import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.by_hand import group_by_key
from tests.support import MIDNIGHT, assert_rows, create_df
from wakeline.operators.bitmaps import count_distinct_steps

BOUNDARY_VALUES = [
    0.0,
    -0.0,
    1e-20,
    -1e-20,
    5.0,
    -5.0,
    315.0,
    320.0,
    MIDNIGHT,
    MIDNIGHT + 5,
    2.0**52,
    2.0**53,
    1e300,
    -1e300,
]
TIMES = [MIDNIGHT + 5 * n + offset for n in range(200) for offset in (0, 0.1, 4.999)]
TIMES += [
    ts
    for bound in BOUNDARY_VALUES
    for ts in (math.nextafter(bound, -math.inf), bound, math.nextafter(bound, math.inf))
]
IDS = [
    base + n for base in (-(2**63), -70, 2**52 - 70, 2**63 - 140) for n in range(140)
]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "kind, step, values",
    [("double", 5, TIMES), ("bigint", 1, IDS)],
    ids=["times", "ids"],
)
def test_counts_are_exact_for_regular_adjacent_and_extreme_values(
    spark, kind, step, values
):
    rng = random.Random(8)
    rows = [("all", value) for value in values] + [
        (rng.choice(["a", None]), rng.choice(values)) for _ in range(1_500)
    ]
    input_df = create_df(spark, f"key string, value {kind}", rows).withColumn(
        "n_rows", lit(1)
    )
    counts_df = count_distinct_steps(
        input_df, ["key"], "value", step, "n", [F.sum("n_rows").alias("n_rows")]
    )
    assert_rows(
        counts_df,
        [
            (key, len(set(group)), len(group))
            for key, group in group_by_key(rows).items()
        ],
    )
