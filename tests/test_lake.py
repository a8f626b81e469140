"""Tests that batch jobs are idempotent and rewrite only the affected data."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.plans.lake import gold, recovery, refresh, replay, silver
from fleetlake.plans.serving.retention import archive_expired
from fleetlake.plans.serving.status import backfill_status, seed_status
from fleetlake.schemas import RECORD_KEY, STATUS_COLUMNS
from fleetlake.scratch import StoragePath
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources.dataset import Dataset
from fleetlake.streaming.run import StreamRun, await_queries
from tests.awkward import write_edge_case_dataset
from tests.builders import (
    add_to_dataset,
    timestamp_at,
    make_event,
    make_payload,
    record,
    make_station,
)
from tests.compare import assert_matches_definition, assert_same_rows

SECONDS_PER_DAY = 86400


@pytest.fixture
def data(spark, tmp_path):
    return Dataset(spark, write_edge_case_dataset(tmp_path / "data", seed=4))


def test_refresh_recovers_from_interruption_at_any_layer(data, warehouse, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    for layer in ("rebuild_silver", "rebuild_gold"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, layer, interrupt)
            refresh.refresh_lake(data.topic, data.stations, warehouse)
        add_to_dataset(
            Path(data.location),
            bus_raw_events=[record(make_payload(make_event(next_station=2)))],
        )
    for _ in range(2):
        refresh.refresh_lake(data.topic, data.stations, warehouse)

    events_df = warehouse.table(names.SILVER).read()
    rebuilt_df = events_df.drop("processed_at", *RECORD_KEY)
    assert events_df.select("processed_at").distinct().count() == 1
    assert_matches_definition(
        warehouse.table(names.BRONZE).read(), "bronze_ingest", data.location
    )
    assert_matches_definition(rebuilt_df, "silver_rebuild", data.location)
    assert_matches_definition(
        warehouse.table(names.GOLD).read(), "lake_refresh", data.location
    )


def test_rebuilds_leave_no_stale_rows(spark, data, warehouse, tmp_path):
    tables = {
        "bus_raw_events": [record(None)],
        "bus_events": [make_event()],
        "stations": [make_station(0)],
    }
    small_dataset = Dataset(spark, add_to_dataset(tmp_path / "little", **tables))
    targets = [
        warehouse.table(n) for n in (names.QUARANTINE, names.SILVER_BY_DAY, names.GOLD)
    ]
    for source in (data, small_dataset):
        silver.quarantine_rejects(source.topic, targets[0])
        silver.compact_silver(source.silver, targets[1])
        gold.rebuild_gold(source.silver, source.stations, targets[2])
    assert [table.read().count() for table in targets] == [1, 1, 1]


def test_merge_into_compacted_table_inserts_each_event_once(data, warehouse):
    table = warehouse.table(names.SILVER_BY_DAY)
    silver.compact_silver(data.silver, table)
    first_run_ts = timestamp_at(1)
    second_run_ts = timestamp_at(2)
    for processed_at in (first_run_ts, second_run_ts):
        fresh_run = StreamRun(warehouse.checkpoint(f"merge-{processed_at.second}"))
        await_queries(
            silver.start_silver_merge(data.topic, table, fresh_run, processed_at)
        )
    events_df = table.read()
    assert events_df.count() == events_df.select("event_id").distinct().count()
    assert events_df.filter(F.col("processed_at") == first_run_ts).count() > 0
    assert events_df.filter(F.col("processed_at") == second_run_ts).count() == 0
    assert events_df.filter("event_date IS NULL OR source_topic IS NULL").count() == 0


def refresh_daily_gold(data, topic, warehouse, checkpoint):
    gold_table, arrivals_table = map(
        warehouse.table, (names.DAILY_GOLD, names.GOLD_ARRIVALS)
    )
    run = StreamRun(warehouse.checkpoint(checkpoint))
    await_queries(
        gold.start_daily_gold_refresh(
            data.silver, topic, data.stations, gold_table, arrivals_table, run
        )
    )
    return gold_table.read().select("total_events")


def test_daily_refresh_retains_events_expired_from_topic(spark, warehouse, tmp_path):
    data = Dataset(
        spark,
        add_to_dataset(tmp_path, stations=[make_station(0)], bus_events=[make_event()]),
    )
    for name, record_count, expected_total in (("earlier", 2, 3), ("later", 1, 4)):
        duplicates = [
            record(make_payload(make_event(event_id="same")))
            for _ in range(record_count)
        ]
        topic = Dataset(
            spark, add_to_dataset(tmp_path / name, bus_raw_events=duplicates)
        ).topic
        assert_same_rows(
            refresh_daily_gold(data, topic, warehouse, name), [(expected_total,)]
        )


def test_failed_rebuild_preserves_existing_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="failing_")
    unpartitioned, partitioned, precreated = map(
        warehouse.table, ("silver.flat", "silver.by_day", "gold.declared")
    )
    precreated.create("id bigint, day bigint")
    original_df = spark.range(4).withColumn("day", F.col("id") % 2)
    failing_df = original_df.filter(
        F.when(F.col("id") == 3, F.raise_error("made-up failure")).isNull()
    )
    writers = {
        unpartitioned: unpartitioned.replace,
        partitioned: partial(partitioned.replace, partition="day"),
    }
    for table, write in (writers | {precreated: precreated.overwrite}).items():
        write(original_df)
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
        assert_same_rows(table.read(), original_df)
        write(original_df.filter("id = 1"))
        assert_same_rows(table.read(), [(1, 1)])
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "by_day",
        "declared",
        "flat",
    ]


def test_failed_swap_preserves_new_rows_and_reports_staging_path(
    spark, tmp_path, monkeypatch
):
    def fail_move(*_):
        raise OSError("made-up failure")

    table = Warehouse(spark, str(tmp_path), prefix="swapping_").table("silver.flat")
    table.replace(spark.range(4))
    monkeypatch.setattr(StoragePath, "move_contents_to", fail_move)
    with pytest.raises(OSError, match="made-up failure") as exc_info:
        table.replace(spark.range(2))
    (staging_dir,) = tmp_path.glob("silver/flat-new-*")
    assert exc_info.value.__notes__[0].endswith(staging_dir.name)
    assert_same_rows(spark.read.parquet(str(staging_dir)), [(0,), (1,)])


def test_table_properties_are_set_on_create_and_replace(spark, tmp_path):
    properties = {"write.merge.mode": "merge-on-read"}
    warehouse = Warehouse(
        spark, str(tmp_path), prefix="described_", properties=properties
    )
    created = warehouse.table("gold.created")
    replaced = warehouse.table("gold.replaced")
    created.create("id bigint")
    replaced.replace(spark.range(1))
    for table in (created, replaced):
        actual_properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()
        )
        assert (
            actual_properties.items()
            >= (properties | {"write.format.default": "parquet"}).items()
        )


def test_daily_refresh_rewrites_only_partitions_with_new_events(
    spark, warehouse, tmp_path
):
    late_event = make_event(SECONDS_PER_DAY)
    unmatched_event = make_event(0, next_station=5)
    new_event = make_event(3 * SECONDS_PER_DAY)
    data_dir = add_to_dataset(
        tmp_path,
        stations=[make_station(0)],
        bus_events=[
            make_event(0),
            make_event(SECONDS_PER_DAY),
            make_event(2 * SECONDS_PER_DAY),
        ],
        bus_raw_events=[
            record(make_payload(row))
            for row in (late_event, unmatched_event, new_event)
        ],
    )
    data = Dataset(spark, data_dir)
    table = warehouse.table(names.DAILY_GOLD)
    gold.build_daily_gold(
        data.silver, data.stations, table, warehouse.table(names.GOLD_ARRIVALS)
    )
    original_files = set(table.read().inputFiles())
    for checkpoint in ("first", "from the start again"):
        refresh_daily_gold(data, data.topic, warehouse, checkpoint)

    daily_df = table.read().select(
        F.dayofmonth("event_date"), "total_events", "refreshed"
    )
    assert_same_rows(
        daily_df, [(4, 1, False), (5, 2, True), (6, 1, False), (7, 1, True)]
    )
    unchanged_partitions = {
        Path(file).parent.name
        for file in original_files & set(table.read().inputFiles())
    }
    assert unchanged_partitions == {"event_date=2025-03-04", "event_date=2025-03-06"}


def test_seed_and_backfill_are_idempotent(data, warehouse):
    status_table = warehouse.table(names.STATUS)
    for _ in range(2):
        seed_status(data.status_snapshot, status_table)
        backfill_status(data.silver, data.stations, status_table)
    status_df = status_table.read().select(*STATUS_COLUMNS, "backfilled")
    assert_matches_definition(status_df, "status_backfill", data.location)


def test_backfill_killed_before_commit_adds_no_duplicates_on_rerun(data, tmp_path):
    warehouse = Warehouse(data.spark, str(tmp_path), prefix="killed_")
    backfill_status(data.silver, data.stations, warehouse.table("serving.whole"))
    # Simulate the output left by a completed task whose job never committed.
    orphaned_task_dir = tmp_path / "serving/rerun/_temporary/0/task_0001_m_000000"
    shutil.copytree(tmp_path / "serving/whole", orphaned_task_dir)
    backfill_status(data.silver, data.stations, warehouse.table("serving.rerun"))
    assert_same_rows(
        *(warehouse.table(f"serving.{name}").read() for name in ("rerun", "whole"))
    )


def test_retention_recovers_from_failed_partition_overwrite_at_earlier_cutoff(
    spark, warehouse, tmp_path, monkeypatch
):
    def drop_partition_and_fail(table, _, partition, values):
        table.empty_partition(partition, values[0])
        raise OSError("made-up failure between dropping a partition and replacing it")

    rows = [make_event(seconds) for seconds in (0, 10, 20, 30)] + [
        make_event(5, bus_id=2)
    ]
    status_table = warehouse.table(names.STATUS)
    archive_table = warehouse.table(names.STATUS_ARCHIVE)
    data = Dataset(spark, add_to_dataset(tmp_path, bus_realtime_status=rows))
    seed_status(data.status_snapshot, status_table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", drop_partition_and_fail)
        archive_expired(status_table, archive_table, timestamp_at(10))
    for _ in range(2):
        archive_expired(status_table, archive_table, timestamp_at(20))
    assert_same_rows(
        archive_table.read().select("event_ts"),
        [(timestamp_at(0),), (timestamp_at(10),)],
    )
    assert_same_rows(
        status_table.read().select("event_ts"),
        [(timestamp_at(5),), (timestamp_at(20),), (timestamp_at(30),)],
    )


def test_recovery_inserts_event_once_and_quarantines_unrecoverable_records(
    spark, warehouse, tmp_path
):
    records = [
        record(f"[{make_payload(make_event(event_id='bundled'))}]"),
        record("made-up noise"),
    ]
    topic = Dataset(spark, add_to_dataset(tmp_path, bus_raw_events=records)).topic
    silver_table = warehouse.table(names.SILVER)
    quarantine_table = warehouse.table(names.QUARANTINE)
    assert [
        recovery.recover_quarantined(topic, silver_table, quarantine_table).count()
        for _ in "12"
    ] == [1, 0]
    assert_same_rows(silver_table.read().select("event_id"), [("bundled",)])
    assert_same_rows(quarantine_table.read().select("msg_value"), [("made-up noise",)])


def test_export_fails_if_output_directory_exists(data):
    with pytest.raises(AnalysisException, match="already exists"):
        replay.export_messages(data.silver, data.location)


def test_file_backed_tables_persist_independently_of_catalog(spark, tmp_path):
    root = str(tmp_path / "it's a lake")
    first, second = (
        Warehouse(spark, root, prefix=p).table("gold.t") for p in ("old_", "new_")
    )
    first.create("id bigint, day int", partition="day")
    first.append(spark.range(3).withColumn("day", F.col("id") % 2))
    assert second.read().count() == 3
    second.create("id bigint, day int", partition="day")
    second.empty_partition("day", "0")
    assert_same_rows(second.read(), [(1, 1)])


def test_replace_rejects_dataframe_read_from_target_table(spark, tmp_path):
    root = str(tmp_path / "a lake")
    first, second = (
        Warehouse(spark, root, prefix=p).table("gold.t") for p in ("one_", "two_")
    )
    first.replace(spark.range(3))
    with pytest.raises(ValueError, match="read from it"):
        second.replace(second.read())
    assert second.read().count() == 3


def test_table_requires_namespace_and_file_backed_table_requires_location(spark):
    with pytest.raises(ValueError, match="namespace"):
        Table(spark, "events", "/lake/events")
    with pytest.raises(ValueError, match="location"):
        Table(spark, "silver.events")
    assert (
        Warehouse(spark, "/lake", "iceberg", "main.").table("silver.events").location
        is None
    )
