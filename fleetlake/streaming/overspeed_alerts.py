"""Raise alerts for drivers who speed repeatedly within a five-minute window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import HOUR, MINUTE, period_index, period_start
from fleetlake.functions.rules import OVERSPEED, has_event_type
from fleetlake.operators.live import decode_live_events
from fleetlake.sinks.accumulating import AccumulatingTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source, Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

ALERT_WINDOW = "5 minutes"
ALERT_THRESHOLD = 5

_WINDOW_KEY = ("driver_id", "window_ts")
_BASE_SCHEMA = """
    driver_id bigint, window_ts timestamp,
    overspeed_count bigint, total_events bigint, top_excess_kmh double
"""


def aggregate_driver_windows(events: DataFrame) -> DataFrame:
    """Aggregate overspeed metrics per driver over arrival-time windows that slide by one minute.

    Events are pre-aggregated by minute, so only those aggregates are replicated across the five
    overlapping windows.
    """
    excess_kmh = F.when(
        has_event_type(OVERSPEED), F.col("speed_kmh") - F.col("max_speed")
    )
    minute_totals = events.groupBy(
        "driver_id", period_start("msg_ts", MINUTE).alias("minute")
    ).agg(
        F.count_if(has_event_type(OVERSPEED)).alias("overspeed_count"),
        F.count("*").alias("total_events"),
        F.max(excess_kmh).alias("top_excess_kmh"),
    )
    window = F.window("minute", ALERT_WINDOW, "1 minute")
    return _combine(minute_totals.withColumn("window_ts", window["end"]))


def start_overspeed_alerts(
    topic: Topic, stations: DataFrame, target: Table, tallies: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain all window totals in ``tallies``, and those that reach the threshold in ``target``.

    Totals never decrease, so an alert can be updated but is never retracted.
    """
    table_args = (
        f"{_BASE_SCHEMA}, window_hour bigint",
        _WINDOW_KEY,
        "window_hour",
        period_index("window_ts", HOUR),
    )
    totals_table = AccumulatingTable(
        tallies, *table_args, _combine, file_order=["window_ts"]
    )
    alerts_table = AccumulatingTable(target, *table_args, _get_latest_totals)
    run.check_owns(tallies)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        batch_totals = stage.once("windows", aggregate_driver_windows(events))
        totals_table.add(batch_totals, stage)
        current_totals = totals_table.current(batch_totals, "window_ts")
        alerts_table.add(
            current_totals.filter(F.col("overspeed_count") >= ALERT_THRESHOLD), stage
        )

    events = decode_live_events(topic.stream(), stations)
    projected_events = events.select(
        "driver_id", "msg_ts", "event_type", "speed_kmh", "max_speed"
    )
    return run.for_each_batch(projected_events, write_batch)


def read_overspeed_alerts(table: Source) -> DataFrame:
    """Return the latest alert for each driver and window."""
    return _get_latest_totals(table.read())


def stream_overspeed_alerts(spark: SparkSession, location: Location) -> DataFrame:
    """Return the sliding five-minute windows where a driver has at least five overspeed events."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.OVERSPEED_ALERTS)
    totals_table = warehouse.table(names.DRIVER_WINDOWS)
    run = StreamRun(warehouse.checkpoint("overspeed-alerts"))
    await_queries(
        start_overspeed_alerts(
            dataset.topic, dataset.stations, target, totals_table, run
        )
    )
    return read_overspeed_alerts(target)


def _combine(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_WINDOW_KEY).agg(
        F.sum("overspeed_count").alias("overspeed_count"),
        F.sum("total_events").alias("total_events"),
        F.max("top_excess_kmh").alias("top_excess_kmh"),
    )


def _get_latest_totals(versions: DataFrame) -> DataFrame:
    total_columns = ("overspeed_count", "total_events", "top_excess_kmh")
    return versions.groupBy(*_WINDOW_KEY).agg(
        *(F.max(name).alias(name) for name in total_columns)
    )
