"""Dispatcher fleet board: one row per bus, where late events never overwrite newer readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.rules import NORMAL, has_event_type
from fleetlake.operators.live import decode_live_events
from fleetlake.schemas import ARRIVAL_ORDER
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

BOARD_SHARDS = 4
BOARD_SCHEMA = """
    bus_id bigint, event_ts timestamp, driver_id bigint, next_station bigint,
    lat double, lon double, speed_kmh double, event_type string,
    last_incident_ts timestamp, last_heard_ts timestamp, total_events bigint, shard int
"""
_DISPLAY_COLUMNS = (
    "driver_id",
    "next_station",
    "lat",
    "lon",
    "speed_kmh",
    "event_type",
)


def build_board_rows(events: DataFrame) -> DataFrame:
    """Return each bus's latest reading and running totals. Streaming state is one row per bus."""
    bus_stats = events.groupBy("bus_id").agg(
        F.max(F.struct("event_ts", *ARRIVAL_ORDER, *_DISPLAY_COLUMNS)).alias("newest"),
        F.max(F.when(~has_event_type(NORMAL), F.col("event_ts"))).alias(
            "last_incident_ts"
        ),
        F.max("msg_ts").alias("last_heard_ts"),
        F.count("*").alias("total_events"),
    )
    latest_columns = [f"newest.{name}" for name in ("event_ts", *_DISPLAY_COLUMNS)]
    return bus_stats.select(
        "bus_id", *latest_columns, "last_incident_ts", "last_heard_ts", "total_events"
    )


def start_fleet_board(
    topic: Topic, stations: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert one row into ``target`` for each bus with events in the micro-batch."""
    shard = F.pmod(F.hash("bus_id"), F.lit(BOARD_SHARDS))
    board_table = KeyedTable(target, BOARD_SCHEMA, ["bus_id"], "shard", shard)
    return run.for_each_batch(
        build_board_rows(decode_live_events(topic.stream(), stations)),
        board_table.upsert,
        "update",
    )


def stream_fleet_board(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's latest position, last incident time and last message time."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.FLEET_BOARD)
    run = StreamRun(warehouse.checkpoint("fleet-board"))
    await_queries(start_fleet_board(dataset.topic, dataset.stations, target, run))
    return target.read().drop("shard")
