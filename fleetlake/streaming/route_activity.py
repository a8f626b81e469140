"""Live traffic metrics per route over five-minute tumbling windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import HOUR, period_end, period_index, utc_date
from fleetlake.functions.numeric import finite_or_null
from fleetlake.functions.rules import NORMAL, has_event_type
from fleetlake.operators.live import decode_live_events
from fleetlake.operators.rows import anti_join_stored
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

ACTIVITY_WINDOW_SECONDS = 300
ACTIVITY_SCHEMA = """
    route_id string, window_ts timestamp, bus_count bigint, total_events bigint,
    incident_count bigint, avg_speed double, speed_sum double, speed_count bigint, window_date date
"""
PRESENCE_SCHEMA = (
    "route_id string, window_ts timestamp, bus_id bigint, window_hour bigint"
)

_WINDOW_KEY = ("route_id", "window_ts")
_PRESENCE_KEY = (*_WINDOW_KEY, "bus_id")
_TOTAL_COLUMNS = (
    "bus_count",
    "total_events",
    "incident_count",
    "speed_sum",
    "speed_count",
)


def start_route_activity(
    topic: Topic, stations: DataFrame, target: Table, presence: Table, run: StreamRun
) -> StreamingQuery:
    """Merge each batch into the per-route five-minute window totals in ``target``.

    ``presence`` has a row for every bus already counted in a window. This keeps the distinct bus
    count exact without collecting all of a busy route's bus IDs into a single value.
    """
    activity_table = KeyedTable(
        target, ACTIVITY_SCHEMA, _WINDOW_KEY, "window_date", utc_date("window_ts")
    )
    presence_table = KeyedTable(
        presence,
        PRESENCE_SCHEMA,
        _PRESENCE_KEY,
        "window_hour",
        period_index("window_ts", HOUR),
    )
    run.check_owns(target, presence)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        bus_totals = stage.once("buses", _aggregate_bus_totals(events))
        new_buses = stage.once(
            "newcomers",
            anti_join_stored(
                bus_totals.select(*_PRESENCE_KEY),
                presence_table.stored_beside(bus_totals),
                _PRESENCE_KEY,
            ),
        )
        partial_totals = bus_totals.withColumn("bus_count", F.lit(0)).unionByName(
            new_buses.withColumn("bus_count", F.lit(1)), allowMissingColumns=True
        )
        activity_table.upsert(_combine(partial_totals), stage, combine=_combine)
        presence_table.append(new_buses, stage)

    events = decode_live_events(topic.stream(), stations)
    projected_events = events.select(
        "route_id", "bus_id", "msg_ts", "event_type", "speed_kmh"
    )
    return run.for_each_batch(projected_events, write_batch)


def stream_route_activity(spark: SparkSession, location: Location) -> DataFrame:
    """Return the bus count, average speed and incident count per route and five-minute window."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.ROUTE_ACTIVITY)
    presence = warehouse.table(names.ROUTE_PRESENCE)
    run = StreamRun(warehouse.checkpoint("route-activity"))
    await_queries(
        start_route_activity(dataset.topic, dataset.stations, target, presence, run)
    )
    return target.read().drop("speed_sum", "speed_count", "window_date")


def _aggregate_bus_totals(events: DataFrame) -> DataFrame:
    valid_speed = F.when(F.col("speed_kmh") >= 0, finite_or_null("speed_kmh"))
    windowed_events = events.withColumn(
        "window_ts", period_end("msg_ts", ACTIVITY_WINDOW_SECONDS)
    )
    return windowed_events.groupBy(*_PRESENCE_KEY).agg(
        F.count("*").alias("total_events"),
        F.count_if(~has_event_type(NORMAL)).alias("incident_count"),
        F.sum(valid_speed).alias("speed_sum"),
        F.count(valid_speed).alias("speed_count"),
    )


def _combine(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return totals.withColumn("avg_speed", F.try_divide("speed_sum", "speed_count"))
