"""Test that batch boundaries, batch order, restarts and failed writes do not affect streaming results."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from fleetlake import names
from fleetlake.jobs import JOBS
from fleetlake.operators.window_metrics import METRIC_COLUMNS
from fleetlake.plans.serving.status import read_status
from fleetlake.plans.serving.windows import read_metrics
from fleetlake.schemas import ARRIVAL_ORDER, STATUS_COLUMNS
from fleetlake.sinks import accumulating
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.parquet import TopicArchive
from fleetlake.streaming.monitor import start_monitor, start_status
from fleetlake.streaming.overspeed_alerts import read_overspeed_alerts
from fleetlake.streaming.run import StreamRun, await_queries
from fleetlake.streaming.store_feed import start_store_feed
from tests.awkward import generate_edge_case_records, build_edge_case_stations
from tests.builders import (
    add_to_dataset,
    timestamp_at,
    make_event,
    make_payload,
    record,
    make_station,
)
from tests.compare import assert_same_rows, run_sql_definition, collect_rows

# Each job's output tables, mapped to the SQL definitions their final contents must match.
JOB_OUTPUTS = {
    "bronze": {names.BRONZE: "bronze_ingest"},
    "classify": {names.CLASSIFIED_EVENTS: "realtime_classify"},
    "dead-letters": {names.DEAD_LETTERS: "realtime_dead_letters"},
    "monitor": {
        names.STATUS: "live_status",
        names.WINDOW_METRICS: "realtime_window_metrics",
    },
    "event-time-metrics": {names.EVENT_TIME_METRICS: "stream_event_time_metrics"},
    "fleet-board": {names.FLEET_BOARD: "stream_fleet_board"},
    "sessions": {names.BUS_SESSIONS: "stream_bus_sessions"},
    "silver-feed": {names.SILVER_FEED: "stream_silver_dedup"},
    "route-activity": {names.ROUTE_ACTIVITY: "stream_route_activity"},
    "overspeed-alerts": {names.OVERSPEED_ALERTS: "stream_overspeed_alerts"},
    "off-route-alerts": {names.OFF_ROUTE_ALERTS: "stream_off_route_alerts"},
    "brake-pattern": {names.BRAKES_AFTER_OVERSPEED: "stream_brake_after_overspeed"},
}

# Readers for merge-on-read tables.
READERS = {
    names.STATUS: read_status,
    names.WINDOW_METRICS: read_metrics,
    names.EVENT_TIME_METRICS: read_metrics,
    names.OVERSPEED_ALERTS: read_overspeed_alerts,
}


class JobHarness:
    """Run a single job with an isolated topic, tables and checkpoint."""

    def __init__(self, spark, folder, name, stations=(make_station(0),)):
        self.folder, self.name = folder, name
        self.data = Dataset(spark, add_to_dataset(folder, stations=stations))
        self.topic = TopicArchive(spark, self.data.topic.path, files_per_batch=1)
        self.warehouse = Warehouse.temporary(spark)
        self.run = StreamRun(self.warehouse.checkpoint(name))

    def publish(self, *batches):
        for records in batches:
            add_to_dataset(self.folder, bus_raw_events=records)

    def drain(self, *batches):
        self.publish(*batches)
        job = JOBS[self.name]
        job_kwargs = {
            role: self.warehouse.table(name) for role, name in job.writes.items()
        }
        if job.takes("stations"):
            job_kwargs["stations"] = self.data.stations
        if job.reads:
            job_kwargs["silver"] = self.data.silver
        queries = job.function(topic=self.topic, run=self.run, **job_kwargs)
        await_queries(*(queries if isinstance(queries, list) else [queries]))

    def read(self, table_name):
        return READERS.get(table_name, Table.read)(self.warehouse.table(table_name))

    def check(self):
        for table_name, definition in JOB_OUTPUTS[self.name].items():
            expected = run_sql_definition(definition, self.data.location)
            assert expected.num_rows
            assert_same_rows(
                self.read(table_name).select(expected.column_names), expected
            )


class FaultInjector:
    """Inject a mid-write failure into the next append and next partition overwrite of selected tables."""

    def __init__(self, monkeypatch):
        self._armed, self._lock = set(), threading.Lock()
        original_append = Table.append
        original_overwrite = Table.overwrite_partitions

        def faulty_append(table, df):
            if self._fires(table, "append"):
                original_append(table, df.limit(df.count() // 2))
                raise OSError("made-up failure half-way through an append")
            original_append(table, df)

        def faulty_overwrite(table, df, partition, values):
            if values and self._fires(table, "rewrite"):
                table.empty_partition(partition, values[0])
                raise OSError(
                    "made-up failure between dropping a partition and replacing it"
                )
            original_overwrite(table, df, partition, values)

        monkeypatch.setattr(Table, "append", faulty_append)
        monkeypatch.setattr(Table, "overwrite_partitions", faulty_overwrite)

    def arm(self, tables):
        with self._lock:
            self._armed |= {
                (t.name, operation)
                for t in tables
                for operation in ("append", "rewrite")
            }

    def _fires(self, table, operation):
        with self._lock:
            should_fail = (table.name, operation) in self._armed
            self._armed.discard((table.name, operation))
        return should_fail


def run_rough(harness, saboteur):
    """Run the job on batches that overlap in time, newest first, restarting after each injected failure."""
    rng = random.Random(2)
    records = generate_edge_case_records(rng, [], per_bus=60)
    batches = [[], [], []]
    for index, row in enumerate(records):
        batches[
            rng.choice([0, 0, 2] if index > len(records) / 2 else [1, 1, 2])
        ].append(row)
    harness.drain(batches[0])
    saboteur.arm(map(harness.warehouse.table, JOBS[harness.name].writes.values()))
    harness.publish(*batches[1:])
    failure_count = 0
    while True:
        try:
            harness.drain()
            return failure_count
        except StreamingQueryException as error:
            assert "made-up failure" in str(error)
            failure_count += 1


@pytest.fixture(scope="module")
def rough_runs(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        fault_injector = FaultInjector(monkeypatch)
        runs = {}
        for name in JOB_OUTPUTS:
            harness = JobHarness(
                spark, tmp_path_factory.mktemp(name), name, build_edge_case_stations()
            )
            runs[name] = harness, pool.submit(run_rough, harness, fault_injector)
        yield runs


def make_event_record(seconds, **fields):
    return record(make_payload(make_event(seconds, **fields)), seconds)


@pytest.mark.parametrize("name", ["monitor", "fleet-board"])
def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path, name):
    harness = JobHarness(spark, tmp_path, name)
    harness.run = StreamRun(str(tmp_path / "checkpoint"))
    harness.drain([make_event_record(0)], [make_event_record(1)])
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    harness.drain([make_event_record(2)])
    harness.check()


def test_replay_from_new_checkpoint_is_rejected_for_metrics_but_allowed_for_status(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, "monitor")
    harness.drain(
        [make_event_record(0.0005, speed_kmh=2.0)],
        [make_event_record(0, speed_kmh=1.0)],
    )
    harness.run = StreamRun(harness.warehouse.checkpoint("again"))
    with pytest.raises(ValueError, match="already holds rows"):
        harness.drain()
    status_table = harness.warehouse.table(names.STATUS)
    await_queries(
        start_status(harness.topic, harness.data.stations, status_table, harness.run)
    )
    assert_same_rows(
        read_status(status_table).select("event_ts", "speed_kmh"),
        [(timestamp_at(0), 2.0)],
    )


class FakeKeyValueTable:
    """In-memory fake of a key-value table that upserts on write."""

    transactional = True

    def __init__(self, columns):
        self.columns, self.rows = columns, {}

    def append(self, df):
        for row in collect_rows(df.select(*self.columns)):
            values = tuple(row.values())
            self.rows[values[:2]] = values


def test_upsert_store_matches_sql_definitions(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "store-feed", build_edge_case_stations())
    status_table = FakeKeyValueTable(STATUS_COLUMNS)
    metrics_table = FakeKeyValueTable(METRIC_COLUMNS)
    records = sorted(
        generate_edge_case_records(random.Random(3), []), key=itemgetter(*ARRIVAL_ORDER)
    )
    job_args = (
        harness.topic,
        harness.data.stations,
        status_table,
        metrics_table,
        harness.run,
    )
    for batch in (
        [make_event_record(30 * 86400, next_station=2)],
        records[:333],
        records[333:],
    ):
        harness.publish(batch)
        await_queries(start_store_feed(*job_args, upserts_on_write=True))
    with pytest.raises(ValueError, match="confirm that the store upserts"):
        start_store_feed(*job_args)
    for table, definition in (
        (status_table, "live_status"),
        (metrics_table, "realtime_window_metrics"),
    ):
        assert_same_rows(
            run_sql_definition(definition, harness.data.location), table.rows.values()
        )
    with pytest.raises(ValueError, match="plain files"):
        harness.drain()


def test_bronze_rejects_new_checkpoint_to_avoid_data_loss(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "bronze")
    harness.drain([make_event_record(0)])
    harness.run = StreamRun(harness.warehouse.checkpoint("again"))
    with pytest.raises(ValueError, match="already holds rows"):
        harness.drain([make_event_record(1)])


def test_continuous_run_processes_records_until_stopped(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "monitor")
    harness.publish([make_event_record(0), record("made-up noise")])
    tables = map(harness.warehouse.table, (names.STATUS, names.WINDOW_METRICS))
    run = StreamRun(harness.run.checkpoint, continuous=True)
    query = start_monitor(harness.topic, harness.data.stations, *tables, run)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    harness.drain([make_event_record(1)])
    harness.check()


def test_off_route_alert_is_raised_cleared_and_retracted(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "off-route-alerts")

    def process_and_read_alerts(*records):
        harness.drain(records)
        alerts_df = harness.read(names.OFF_ROUTE_ALERTS)
        return alerts_df.select(
            "started_ts", "raised_ts", "cleared_ts", "off_route_count"
        )

    week_s = 7 * 86400
    assert_same_rows(
        process_and_read_alerts(
            make_event_record(0, lat=11.0), make_event_record(10, lat=11.0)
        ),
        [],
    )
    assert_same_rows(
        process_and_read_alerts(make_event_record(week_s, lat=11.0)),
        [(timestamp_at(0), timestamp_at(week_s), None, 3)],
    )
    assert_same_rows(
        process_and_read_alerts(make_event_record(week_s + 5)),
        [(timestamp_at(0), timestamp_at(week_s), timestamp_at(week_s + 5), 3)],
    )
    assert_same_rows(process_and_read_alerts(make_event_record(5)), [])


def test_late_record_splits_off_route_alert(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "off-route-alerts")
    harness.drain(
        [make_event_record(10 * n, lat=11.0) for n in range(12)],
        [make_event_record(65), make_event_record(55, lat=11.0)],
    )
    alerts_df = harness.read(names.OFF_ROUTE_ALERTS)
    assert_same_rows(
        alerts_df.select("started_ts", "raised_ts", "cleared_ts", "off_route_count"),
        [
            (timestamp_at(0), timestamp_at(20), timestamp_at(65), 8),
            (timestamp_at(70), timestamp_at(90), None, 5),
        ],
    )


def test_arrival_board_tracks_bus_and_reverts_when_visits_merge(spark, tmp_path):
    loop_stations = [make_station(n, lat=10.0 + n) for n in range(3)]
    harness = JobHarness(spark, tmp_path, "arrival-board", loop_stations)
    stops = [{"next_station": n, "lat": 10.0 + n} for n in range(3)]
    add_to_dataset(
        tmp_path, bus_events=[make_event(100 * n, **stops[n % 3]) for n in range(4)]
    )

    def process_and_read_board(*records):
        harness.drain(records)
        return harness.read(names.ARRIVAL_BOARD).select(
            "station_no", "arrival_ts", "expected_s"
        )

    assert_same_rows(
        process_and_read_board(
            make_event_record(0),
            make_event_record(50, **stops[1]),
            make_event_record(240),
        ),
        [(1, timestamp_at(240), 100.0), (2, timestamp_at(240), 200.0)],
    )
    assert_same_rows(
        process_and_read_board(make_event_record(120)),
        [(2, timestamp_at(50), 100.0), (0, timestamp_at(50), 200.0)],
    )


def test_merging_sessions_across_midnight_removes_stale_session(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "sessions")
    midnight = 12 * 3600
    harness.drain(
        [make_event_record(midnight - 120), make_event_record(midnight + 120)]
    )
    assert harness.read(names.BUS_SESSIONS).count() == 2
    harness.drain([make_event_record(midnight)])
    assert_same_rows(
        harness.read(names.BUS_SESSIONS).drop("end_date"),
        [(1, timestamp_at(midnight - 120), timestamp_at(midnight + 120), 3)],
    )


def test_clock_skewed_events_are_quarantined_and_late_data_is_accepted(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "event-time-metrics")
    day_s = 86400
    future_payload = make_payload(make_event(9_000_000))
    no_seconds_payload = make_payload(make_event(), timestamp="2025-03-04T10:00Z")
    harness.drain(
        [make_event_record(9 * day_s), record(future_payload, 3000)],
        [make_event_record(2 * day_s)],
        [make_event_record(0), make_event_record(1)],
    )
    harness.drain([make_event_record(2), record(no_seconds_payload)])
    assert_same_rows(
        harness.read(names.EVENT_TIME_METRICS).select("window_ts", "total_events"),
        [
            (timestamp_at(30), 3),
            (timestamp_at(2 * day_s + 30), 1),
            (timestamp_at(9 * day_s + 30), 1),
        ],
    )
    quarantined_df = harness.read(names.UNTIMELY_EVENTS).select("event_ts")
    assert_same_rows(
        quarantined_df, [(timestamp_at(9_000_000),), (timestamp_at(-7200),)]
    )


def test_compaction_preserves_totals_despite_write_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(accumulating, "FOLD_AFTER_APPENDS", 2)
    monkeypatch.setattr(accumulating, "FOLD_CHECK_BATCHES", 1)
    harness = JobHarness(spark, tmp_path, "monitor", build_edge_case_stations())
    assert run_rough(harness, FaultInjector(monkeypatch)) == 4
    harness.check()


def test_compacted_hourly_partition_has_one_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(accumulating, "FOLD_AFTER_APPENDS", 3)
    monkeypatch.setattr(accumulating, "FOLD_CHECK_BATCHES", 1)
    harness = JobHarness(spark, tmp_path, "window-metrics")
    metrics_table = harness.warehouse.table(names.WINDOW_METRICS)
    harness.drain([make_event_record(0)], [make_event_record(1)])
    assert_same_rows(metrics_table.read().select("total_events"), [(1,), (1,)])
    harness.drain([make_event_record(2)])
    assert_same_rows(metrics_table.read().select("total_events"), [(3,)])
