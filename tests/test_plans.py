"""Tests of the scans, shuffles and joins in physical plans, as a proxy for cost on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.operators.live import decode_live_events
from fleetlake.operators.payloads import decode_valid_events
from fleetlake.plans.lake.gold import compute_route_metrics
from fleetlake.plans.lake.silver import compact_silver, compact_events
from fleetlake.plans.network.positions import label_history
from fleetlake.plans.quality.sensors import find_frozen_runs
from fleetlake.plans.safety.braking import speeds_around_brakes
from fleetlake.plans.service.fleet import summarize_days
from fleetlake.plans.serving.status import backfill_status, get_latest_rows, seed_status
from fleetlake.plans.serving.windows import (
    compute_arrival_time_metrics,
    compute_event_time_metrics,
)
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources.dataset import Dataset
from tests.compare import assert_matches_definition, get_physical_plan

# HotSpot does not JIT-compile methods with more bytecode than this, however often they run.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def data(spark, sample_dir):
    """Return the sample dataset in a session with AQE disabled, so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Dataset(session, sample_dir)


def get_shuffle_keys(df):
    """Return the first partitioning key of each shuffle in the plan, from last shuffle to first."""
    return re.findall(
        r"- Exchange \w+partitioning\((\w+)", "- " + get_physical_plan(df)
    )


def disable_auto_broadcast(data):
    data.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_validation_parses_json_in_one_plan_node_without_shuffle(data):
    events_df = decode_valid_events(data.records).select("event_id", "event_ts")
    from_json_nodes = [
        line
        for line in get_physical_plan(events_df).splitlines()
        if "from_json" in line
    ]
    assert len(from_json_nodes) == 1 and "Generate" in from_json_nodes[0]
    assert "ReadSchema: struct<msg_value:binary>" in get_physical_plan(events_df)
    assert get_shuffle_keys(events_df) == []


def test_gold_reads_five_columns_and_shuffles_only_partial_aggregates(data):
    gold_df = compute_route_metrics(data.events, data.stations)
    read_schema = "next_station:bigint,lat:double,lon:double,speed_kmh:double,acceleration_ms2:double"
    assert f"ReadSchema: struct<{read_schema}>" in get_physical_plan(gold_df)
    assert "PushedFilters: [IsNotNull(next_station)]" in get_physical_plan(gold_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        gold_df
    ) and "partial_avg" in get_physical_plan(gold_df)
    assert get_shuffle_keys(gold_df) == ["route_id"]


def test_station_join_falls_back_to_shuffle_when_too_large_to_broadcast(
    data, sample_dir
):
    disable_auto_broadcast(data)
    gold_df = compute_route_metrics(data.events, data.stations)
    assert "Broadcast" not in get_physical_plan(gold_df)
    assert_matches_definition(gold_df, "gold_route_metrics", sample_dir)


def test_window_metrics_use_one_shuffle(data):
    assert get_shuffle_keys(compute_event_time_metrics(data.events, data.stations)) == [
        "bus_id"
    ]
    assert get_shuffle_keys(
        compute_arrival_time_metrics(data.records, data.stations)
    ) == ["bus_id"]


def test_get_latest_rows_applies_window_group_limit_before_shuffle(data):
    latest_df = get_latest_rows(data.status, 3)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(latest_df)
    )


@pytest.mark.parametrize("report", [summarize_days, find_frozen_runs])
def test_event_ordering_needs_no_extra_shuffle_for_deduplication(data, report):
    assert "event_id" not in get_shuffle_keys(report(data.events))


def test_compaction_and_brake_context_shuffle_history_once(data):
    assert get_shuffle_keys(compact_events(data.events)) == ["event_date"]
    assert get_shuffle_keys(speeds_around_brakes(data.events, data.stations)) == [
        "bus_id"
    ]


def test_compacted_history_supports_partition_pruning_and_skips_deduplication(
    data, sample_dir
):
    table = Warehouse.temporary(data.spark).table(names.SILVER_BY_DAY)
    compact_silver(data.silver, table)
    labelled_df = label_history(table.read(), data.stations)
    assert get_shuffle_keys(labelled_df) == []
    assert_matches_definition(labelled_df, "classify_events", sample_dir)
    single_day_df = table.read().filter(F.col("event_date") == "2025-03-04")
    assert re.search(
        r"PartitionFilters: \[.*= 2025-03-04", get_physical_plan(single_day_df)
    )


def test_backfill_shuffles_history_by_key_only_once(data, monkeypatch):
    disable_auto_broadcast(data)
    status_table = Warehouse.temporary(data.spark).table(names.STATUS)
    appended_dfs = []
    seed_status(data.status_snapshot, status_table)
    monkeypatch.setattr(Table, "append", lambda _, df: appended_dfs.append(df))
    backfill_status(data.silver, data.stations, status_table)
    # Expect one shuffle for the event history and one for the keys already in the table.
    assert get_shuffle_keys(appended_dfs[0]).count("bus_id") == 2


def test_per_record_codegen_methods_stay_below_jit_limit(data, capsys):
    decode_valid_events(data.records).explain("codegen")
    decode_live_events(data.records, data.stations).explain("codegen")
    compute_arrival_time_metrics(data.records, data.stations).explain("codegen")
    compute_route_metrics(data.events, data.stations).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT_BYTES
