"""Builders for small test tables. All rows, IDs and messages are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake import schemas

START = datetime(2025, 3, 4, 12, 0, tzinfo=UTC)
NAN = float("nan")

TABLE_SCHEMAS = {
    "bus_raw_events": schemas.TOPIC_RECORD_SCHEMA,
    "bus_events": schemas.SILVER_EVENT_SCHEMA,
    "bus_realtime_status": schemas.STATUS_SCHEMA,
    "stations": schemas.STATION_SCHEMA,
    "route_documents": schemas.ROUTE_DOCUMENT_SCHEMA,
}

_id_counter = itertools.count()


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_station(number: int, lat=10.0, lon=20.0, previous=(), **fields) -> dict:
    points = (
        None
        if previous is None
        else [p and {"lat": p[0], "lon": p[1]} for p in previous]
    )
    defaults = {
        "name": f"Stop {number}",
        "max_speed": 50.0,
        "route_id": "R1",
        "zone_id": "Z1",
    }
    return (
        {"station_no": number, "lat": lat, "lon": lon, "previous": points}
        | defaults
        | fields
    )


def make_event(seconds: float = 0, **fields) -> dict:
    """Build a valid, normal event located at ``make_station(0)``, with ``fields`` as overrides."""
    return {
        "event_id": f"event-{next(_id_counter):08}",
        "bus_id": 1,
        "driver_id": 1,
        "next_station": 0,
        "lat": 10.0,
        "lon": 20.0,
        "speed_kmh": 30.0,
        "acceleration_ms2": 0.0,
        "ingestion_ts": timestamp_at(seconds + 1),
        "event_ts": timestamp_at(seconds),
        "processed_at": START,
        "source_topic": schemas.TOPIC_NAME,
    } | fields


def make_payload(row: dict, **fields) -> str:
    """Serialize a ``make_event`` row as a vehicle's JSON payload, with ``fields`` as overrides."""
    timestamps = {"timestamp": row["event_ts"], "ingestion_ts": row["ingestion_ts"]}
    values = row | {
        name: value and value.isoformat() for name, value in timestamps.items()
    }
    return json.dumps({name: values[name] for name in schemas.PAYLOAD_FIELDS} | fields)


def record(payload: str | bytes | None, seconds: float = 0, **fields) -> dict:
    return {
        "msg_offset": next(_id_counter),
        "msg_partition": 0,
        "topic": schemas.TOPIC_NAME,
        "msg_ts": timestamp_at(seconds),
        "msg_key": None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    } | fields


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.SILVER_EVENT_SCHEMA)


def make_stations_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.STATION_SCHEMA)


def make_records_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.TOPIC_RECORD_SCHEMA)


def add_to_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table and return the dataset directory."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            path / f"{next(_id_counter):08}.parquet",
        )
    return str(folder)
