"""Check physical plans for performance problems that results on small datasets would not reveal."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import FEBRUARY
from wakeline.plans.positions import import_positions
from wakeline.queries.catalog import QUERIES
from wakeline.reports.lookups import count_positions
from wakeline.sources.dataset import TABLE_SCHEMAS
from wakeline.sources.lake import POSITIONS


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{awkward_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables_and_uses_only_equi_joins(
    spark, empty_dir, plan_of, name
):
    result = QUERIES[name](spark, empty_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result)
    )
    assert len(result.collect()) == {
        "snapshot_manifest": 17_280,
        "monthly_backfill": 24,
    }.get(name, 0)


def test_fleet_co2_prunes_columns_and_pushes_down_filters_without_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["fleet_co2"](spark, sample_dir))
    assert (
        "PushedFilters: [IsNotNull(hex), IsNotNull(ts)], ReadSchema: struct<ts:double,hex:string>"
        in plan
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["fleet_co2", "co2_by_owner", "aircraft_statistics", "identity_conflicts"]
)
def test_growing_tables_are_broadcast_only_below_threshold(
    spark, sample_dir, plan_of, configure, name
):
    assert "BroadcastHashJoin" in plan_of(QUERIES[name](spark, sample_dir))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan_of(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["flight_legs", "emergency_episodes", "position_jumps", "close_encounters"]
)
def test_plan_scans_observations_at_most_once(spark, sample_dir, plan_of, name):
    result = QUERIES[name](spark, sample_dir)
    result.collect()
    assert (
        plan_of(result).split("== Initial Plan ==")[0].count("observations.parquet")
        <= 1
    )


def test_filters_do_not_duplicate_file_parsing(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["read_snapshots"](spark, sample_dir).filter("now > 0"))
    assert [
        plan.count(step) for step in ("ArrowEvalPython", "from_json(", "parseJson(")
    ] == [1, 1, 1]


def test_lookup_prunes_partitions_and_pushes_down_filters(awkward, lake, plan_of):
    import_positions(awkward.table("stored_positions"), lake)
    plan = plan_of(count_positions(lake.read(POSITIONS), "a1b2c3", FEBRUARY))
    assert re.search(r"PartitionFilters: \[[^\]]*id_day#\d+ = 2024-02-01", plan)
    assert "EqualTo(icao,a1b2c3)" in plan and "GreaterThanOrEqual(ts," in plan
