"""The window metrics table, and the same metrics recomputed from the lake."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.clock import HOUR, period_index
from fleetlake.operators.live import decode_live_events
from fleetlake.operators.stations import label_events
from fleetlake.operators.window_metrics import (
    METRIC_COLUMNS,
    SPEED_SUM_TYPES,
    WINDOW_KEY,
    combine_windows,
    compute_window_metrics,
)
from fleetlake.sinks.accumulating import AccumulatingTable
from fleetlake.sinks.tables import Table
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location

METRICS_SCHEMA = f"""
    bus_id bigint, window_ts timestamp, avg_speed double,
    overspeed_count bigint, harsh_brake_count bigint, off_route_count bigint, total_events bigint,
    {", ".join(f"{name} {dtype}" for name, dtype in SPEED_SUM_TYPES.items())},
    emitted_at timestamp, window_hour bigint
"""


def open_metrics_table(table: Table) -> AccumulatingTable:
    window_hour = period_index("window_ts", HOUR)
    return AccumulatingTable(
        table, METRICS_SCHEMA, WINDOW_KEY, "window_hour", window_hour, combine_windows
    )


def read_metrics(table: Source) -> DataFrame:
    """Read the totals per bus and window. Filters on either key are pushed down."""
    return combine_windows(table.read()).select(*METRIC_COLUMNS)


def compute_event_time_metrics(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute event-time window metrics for events at known stations, including duplicates."""
    return compute_window_metrics(label_events(events, stations), "event_ts").select(
        *METRIC_COLUMNS
    )


def compute_arrival_time_metrics(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute arrival-time window metrics for valid records (the live job's expected output)."""
    return compute_window_metrics(
        decode_live_events(records, stations), "msg_ts"
    ).select(*METRIC_COLUMNS)


def bus_window_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Return mean speed and incident counts per bus and 30-second window of the event history."""
    dataset = Dataset(spark, location)
    return compute_event_time_metrics(dataset.events, dataset.stations)


def arrival_window_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Recompute the live 30-second metrics from raw records for validation or recovery."""
    dataset = Dataset(spark, location)
    return compute_arrival_time_metrics(dataset.records, dataset.stations)
