"""Check that each query with a SQL equivalent returns the same columns, types and rows as that SQL."""

import pytest

from tests.support import assert_matches_sql
from wakeline.operators import lookup
from wakeline.queries import list_sql_query_names, read_query_sql
from wakeline.queries.catalog import QUERIES


@pytest.mark.parametrize("name", list_sql_query_names())
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, read_query_sql(name))


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "aircraft_co2",
        "aircraft_identities",
        "aircraft_positions",
        "aircraft_statistics",
        "airframe_identity_groups",
        "emergency_episodes",
        "list_aircraft",
        "route_counts",
        "speed_altitude_fit",
        "stream_traffic_near_emergency",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_HASHES", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, read_query_sql(name)
    )
