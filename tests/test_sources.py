"""Tests for station files, the Kafka record schema and shared scratch storage."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.scratch import StoragePath, materialize, get_checkpoint_root
from fleetlake.sources.kafka import KafkaTopic, as_topic_records
from fleetlake.sources.parquet import TopicArchive
from fleetlake.sources.route_documents import read_station_file
from tests.compare import collect_rows


def test_stations_are_numbered_by_array_index(spark, tmp_path):
    first_station = {
        "name": "Añil",
        "lat": 1,
        "lon": 2.5,
        "previous": [{"lat": 0.5, "lon": "x"}, 3],
    }
    path = tmp_path / "stations.json"
    path.write_text(
        f'[{json.dumps(first_station)},\nnull, {{"max_speed": 1, "max_speed": 45, "x": 0}}]'
    )
    stations_df = read_station_file(spark, str(path))
    assert (
        stations_df.dtypes == spark.createDataFrame([], schemas.STATION_SCHEMA).dtypes
    )
    rows = collect_rows(stations_df.orderBy("station_no"))
    assert [(r["station_no"], r["name"], r["lat"], r["max_speed"]) for r in rows] == [
        (0, "Añil", 1.0, None),
        (1, None, None, None),
        (2, None, None, 45.0),
    ]
    assert rows[0]["previous"] == [
        {"lat": 0.5, "lon": None},
        {"lat": None, "lon": None},
    ]


def test_truncated_station_file_is_rejected(spark, tmp_path):
    path = tmp_path / "stations.json"
    path.write_text('[{"name": "A"}, {"na')
    with pytest.raises(ValueError, match="complete JSON array"):
        read_station_file(spark, str(path))


def test_kafka_rows_are_converted_to_topic_record_schema(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int"""
    records_df = as_topic_records(spark.createDataFrame([], kafka_schema))
    assert records_df.schema == StructType.fromDDL(schemas.TOPIC_RECORD_SCHEMA)
    assert KafkaTopic(
        spark, "broker:9092", options={"minPartitions": "8"}
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "bus_raw_events",
        "startingOffsets": "earliest",
        "minPartitions": "8",
    }


def test_kafka_writer_options_use_configured_topic(spark):
    options = KafkaTopic(spark, "broker:9092", "replay").writer_options()
    assert options == {"kafka.bootstrap.servers": "broker:9092", "topic": "replay"}


def test_small_single_file_archive_is_partitioned_without_losing_rows(spark, data_root):
    path = str(data_root / "sf0.1" / "bus_raw_events.parquet")
    records_df = TopicArchive(spark, path).read()
    num_partitions = records_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions > 1 or spark.sparkContext.defaultParallelism <= 2
    assert records_df.count() == spark.read.parquet(path).count()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = str(StoragePath(spark, get_checkpoint_root(spark)))
    assert files and all(
        str(StoragePath(spark, file)).startswith(root) for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_storage_path_only_deletes_directories_it_created(spark, tmp_path):
    StoragePath(spark, str(tmp_path / "mine")).create_folder().discard()
    StoragePath(spark, str(tmp_path)).create_folder().discard()
    assert tmp_path.exists() and not (tmp_path / "mine").exists()
