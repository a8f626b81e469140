"""Test that the reports' skew-handling plans return the same rows as their default plans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators import ordered
from fleetlake.reports import REPORTS
from fleetlake.schemas import SILVER_EVENT_SCHEMA
from tests.awkward import write_edge_case_dataset
from tests.builders import add_to_dataset, make_event, make_station
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.work import measured

HOT_KEY_EVENT_COUNT = 300_000


@pytest.fixture
def crowded_dir(spark, tmp_path, monkeypatch):
    """Write the edge-case dataset, lowering the skew threshold so its hot bus and retries trigger it."""
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 20)
    return write_edge_case_dataset(tmp_path, seed=5)


@pytest.mark.parametrize(
    "name",
    [
        "bus_daily_summary",
        "harsh_brake_context",
        "incident_episodes",
        "lateness_profile",
        "silver_compaction",
        "speed_change",
        "stream_off_route_alerts",
    ],
)
def test_skew_plan_matches_sql_definition(spark, crowded_dir, name):
    assert_matches_definition(REPORTS[name](spark, crowded_dir), name, crowded_dir)


def test_map_matching_skew_plan_matches_default_plan(spark, crowded_dir, monkeypatch):
    skew_result = REPORTS["map_matching"](spark, crowded_dir).toArrow()
    events = run_sql_definition("unique_events", crowded_dir)
    assert sorted(skew_result["event_id"].to_pylist()) == sorted(
        events["event_id"].to_pylist()
    )
    monkeypatch.undo()
    assert_same_rows(skew_result, REPORTS["map_matching"](spark, crowded_dir))


@pytest.fixture(scope="module")
def stuck_clock_dir(spark, tmp_path_factory):
    """Write a dataset for a frozen device whose events all share one location and timestamp."""
    data_dir = add_to_dataset(
        tmp_path_factory.mktemp("stuck"), stations=[make_station(0)]
    )
    constant_columns = {name: F.lit(value) for name, value in make_event().items()}
    acceleration = F.when(F.col("id") % 100 == 0, -4.0).otherwise(0.0)
    varying_columns = {
        "event_id": F.md5(F.col("id").cast("string")),
        "acceleration_ms2": acceleration,
    }
    events_df = (
        spark.range(HOT_KEY_EVENT_COUNT)
        .withColumns(constant_columns | varying_columns)
        .to(StructType.fromDDL(SILVER_EVENT_SCHEMA))
    )
    events_df.write.parquet(f"{data_dir}/bus_events.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("silver_compaction", HOT_KEY_EVENT_COUNT),
        ("harsh_brake_context", HOT_KEY_EVENT_COUNT // 100),
        ("near_miss_candidates", 0),
    ],
)
def test_stuck_clock_keeps_tasks_within_twice_mean_partition_size(
    spark, stuck_clock_dir, tmp_path, name, rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with measured(spark, tmp_path / "log") as metrics:
        assert REPORTS[name](session, stuck_clock_dir).toArrow().num_rows == rows
    mean_partition_rows = HOT_KEY_EVENT_COUNT / int(
        session.conf.get("spark.sql.shuffle.partitions")
    )
    assert metrics.fullest_task() <= 2 * mean_partition_rows
