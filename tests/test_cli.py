"""Test the CLI using the shared Spark session."""

import inspect
import json
import uuid

import pytest

from fleetlake import cli, names
from fleetlake.reports import REPORTS
from fleetlake.sinks.tables import Warehouse
from tests.builders import (
    add_to_dataset,
    make_event,
    make_payload,
    record,
    make_station,
)
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Reuse the test session with a unique table prefix per command to simulate a fresh catalog."""

    def make_unregistered_warehouse(_, root, *__):
        return Warehouse(spark, root, prefix=f"cli_{uuid.uuid4().hex}_")

    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setattr(cli, "Warehouse", make_unregistered_warehouse)


def test_medallion_layers_run_in_sequence_with_station_file(spark, tmp_path):
    payloads = [
        make_payload(make_event(speed_kmh=speed)) for speed in (60.0, 70.0, -1.0)
    ]
    add_to_dataset(tmp_path, bus_raw_events=map(record, payloads))
    (tmp_path / "stations.json").write_text(json.dumps([make_station(0)]))
    topic_path = f"{tmp_path}/bus_raw_events.parquet"
    warehouse_args = ["--warehouse", f"{tmp_path}/lake"]

    cli.main(["bronze", *warehouse_args, "--topic", topic_path])
    cli.main(["silver", *warehouse_args])
    cli.main(
        [
            "gold",
            *warehouse_args,
            "--stations",
            f"{tmp_path}/stations.json",
            "--gold",
            "gold.mine",
        ]
    )
    cli.main(["quarantine", *warehouse_args, "--bronze", topic_path])

    gold_df = spark.read.parquet(f"{tmp_path}/lake/gold/mine")
    assert_same_rows(gold_df, [("R1", "Z1", "HIGH", 65.0, 2, 2, 0)])
    rejected_df = spark.read.parquet(f"{tmp_path}/lake/silver/rejected_records")
    assert_same_rows(rejected_df.select("reason"), [("speed",)])


def test_downstream_jobs_and_reports_require_only_warehouse(spark, tmp_path):
    payloads = [make_payload(make_event(speed_kmh=speed)) for speed in (60.0, 20.0)]
    data_dir = add_to_dataset(
        tmp_path, bus_raw_events=map(record, payloads), stations=[make_station(0)]
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/lake"]

    cli.main(
        ["stations", *warehouse_args, "--stations", f"{data_dir}/stations.parquet"]
    )
    cli.main(
        ["refresh", *warehouse_args, "--topic", f"{data_dir}/bus_raw_events.parquet"]
    )
    cli.main(["monitor", *warehouse_args, "--topic", names.BRONZE])
    for report in ("driver_scorecard", "latest_status"):
        cli.main(
            ["report", report, *warehouse_args, "--output", f"{tmp_path}/{report}"]
        )

    scorecard_df = spark.read.parquet(f"{tmp_path}/driver_scorecard")
    assert_same_rows(scorecard_df.select("total_events", "overspeed_count"), [(2, 1)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/latest_status").select("speed_kmh"), [(20.0,)]
    )


def test_lake_jobs_reuse_tables_from_previous_runs(spark, tmp_path):
    data_dir = add_to_dataset(tmp_path, stations=[make_station(0)])
    warehouse_args = ["--warehouse", f"{data_dir}/lake"]
    topic_args = ["--topic", f"{data_dir}/bus_raw_events.parquet"]
    cli.main(
        ["stations", *warehouse_args, "--stations", f"{data_dir}/stations.parquet"]
    )

    def append_event_and_run(*commands):
        add_to_dataset(tmp_path, bus_raw_events=[record(make_payload(make_event()))])
        for name, *extra_args in map(str.split, commands):
            cli.main(
                [
                    name,
                    *warehouse_args,
                    *extra_args,
                    *(topic_args if cli.JOBS[name].takes("topic") else []),
                ]
            )

    for _ in range(2):
        append_event_and_run("refresh", "silver-compact", "sketches", "daily-gold")
    append_event_and_run("silver-merge", f"silver-merge --silver {names.SILVER_BY_DAY}")
    for table in ("bus_events", "bus_events_by_day"):
        assert spark.read.parquet(f"{data_dir}/lake/silver/{table}").count() == 3


def test_daily_refresh_does_not_double_count_records_already_in_silver(spark, tmp_path):
    duplicates = [record(make_payload(make_event(event_id="same"))) for _ in range(3)]
    data_dir = add_to_dataset(
        tmp_path, stations=[make_station(0)], bus_raw_events=duplicates
    )
    warehouse_args = ["--warehouse", f"{data_dir}/lake"]
    topic_args = ["--topic", f"{data_dir}/bus_raw_events.parquet"]
    cli.main(
        ["stations", *warehouse_args, "--stations", f"{data_dir}/stations.parquet"]
    )

    def run_and_get_total(*commands):
        for name in commands:
            cli.main(
                [
                    name,
                    *warehouse_args,
                    *(topic_args if cli.JOBS[name].takes("topic") else []),
                ]
            )
        return spark.read.parquet(f"{data_dir}/lake/gold/daily_route_metrics").first()[
            "total_events"
        ]

    assert run_and_get_total("refresh", "daily-gold", "daily-gold-refresh") == 3
    add_to_dataset(tmp_path, bus_raw_events=[record(make_payload(make_event()))])
    assert (
        run_and_get_total("daily-gold-refresh") == run_and_get_total("daily-gold") == 4
    )
    assert run_and_get_total("refresh", "daily-gold") == 4


def test_export_writes_files_but_publish_requires_kafka(spark, tmp_path):
    data_dir = add_to_dataset(tmp_path, bus_events=[make_event(event_id="only")] * 2)
    source_args = [
        "--warehouse",
        data_dir,
        "--silver",
        f"{data_dir}/bus_events.parquet",
    ]
    cli.main(["export", *source_args, "--folder", f"{data_dir}/messages"])
    lines = spark.read.text(f"{data_dir}/messages").collect()
    assert [json.loads(line["value"])["event_id"] for line in lines] == ["only"]
    with pytest.raises(SystemExit, match="only be published to Kafka"):
        cli.main(["publish", *source_args, "--topic", f"{data_dir}/messages"])


def test_missing_table_error_includes_table_name(tmp_path):
    with pytest.raises(SystemExit, match="no table .*network.stations yet"):
        cli.main(["gold", "--warehouse", str(tmp_path)])


def test_rejects_duplicate_station_numbers(tmp_path):
    data_dir = add_to_dataset(tmp_path, stations=[make_station(0), make_station(0)])
    with pytest.raises(SystemExit, match="2 stations but 1 distinct"):
        cli.main(
            [
                "stations",
                "--warehouse",
                data_dir,
                "--stations",
                f"{data_dir}/stations.parquet",
            ]
        )


def test_report_command_writes_output_or_prints_preview(spark, tmp_path, capsys):
    data_args = ["--data", add_to_dataset(tmp_path, stations=[make_station(0)])]
    cli.main(["report", "route_points", *data_args, "--output", f"{tmp_path}/points"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/points"), [(0, 0, 10**7, 2 * 10**7, 1)]
    )
    cli.main(["report", "route_points", *data_args])
    assert "point_count" in capsys.readouterr().out


def test_every_report_is_listed_with_a_summary(capsys):
    cli.main(["reports"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(REPORTS)


@pytest.mark.parametrize("name", cli.JOBS)
def test_required_job_parameters_have_cli_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    usage = capsys.readouterr().out
    for parameter in inspect.signature(cli.JOBS[name].function).parameters.values():
        flag = (
            "checkpoint"
            if parameter.name == "run"
            else parameter.name.replace("_", "-")
        )
        assert f"--{flag}" in usage or parameter.default is not parameter.empty
