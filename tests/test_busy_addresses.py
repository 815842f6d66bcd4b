"""Skewed joins must distribute a hot ICAO address across partitions when broadcasting is not possible."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import MIDNIGHT, create_df, create_observations_df
from wakeline import schemas
from wakeline.operators.keyed import find_orphan_rows
from wakeline.reports.flights import leg_co2

pytestmark = pytest.mark.usefixtures("many_tasks")

HOT_KEY = "000001"


def collect_with_partition_id(df):
    return df.withColumn("task", spark_partition_id()).toPandas()


def test_find_orphan_rows_distributes_hot_key_across_partitions(spark):
    foreign_keys = [*[HOT_KEY] * 400, "known", "unknown", None]
    child_df = create_df(spark, "n int, icao string", enumerate(foreign_keys))
    orphans = collect_with_partition_id(
        find_orphan_rows(
            child_df,
            create_df(spark, "icao string", [("known",), ("known",), (None,)]),
            "icao",
        )
    )
    assert sorted(orphans.n) == [*range(400), 401]
    assert orphans.task.value_counts().max() < len(orphans) / 3


def test_fuel_rate_join_distributes_hot_key_across_partitions(spark):
    altitudes = ["900", "900", "ground"] * 200
    observations = [
        {"hex": HOT_KEY, "ts": MIDNIGHT + 5 * step, "alt_baro": altitude}
        for step, altitude in enumerate(altitudes)
    ]
    aircraft_df = create_df(
        spark, schemas.AIRCRAFT, [{"icao": HOT_KEY, "type": "C172"}]
    )
    rates_df = create_df(
        spark, schemas.FUEL_RATES, [{"aircraft_type": "C172", "galph": 9.0}]
    )
    legs = collect_with_partition_id(
        leg_co2(create_observations_df(spark, observations), aircraft_df, rates_df)
    )
    assert len(legs) == 200 and (legs.co2 > 0).all()
    assert legs.task.value_counts().max() < len(legs) / 3
