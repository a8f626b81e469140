"""Live monitor: one labelled event stream that feeds the status and window metrics tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.rules import summed_label_counts
from fleetlake.operators.live import last_written, decode_live_events
from fleetlake.operators.window_metrics import compute_window_metrics
from fleetlake.plans.serving.status import (
    open_status_table,
    read_status,
    seed_status,
    to_status_rows,
)
from fleetlake.plans.serving.windows import open_metrics_table, read_metrics
from fleetlake.schemas import ARRIVAL_ORDER, STATUS_COLUMNS
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import BatchWriter, StreamRun, await_queries


def start_monitor(
    topic: Topic, stations: DataFrame, status: Table, metrics: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert valid records into ``status`` and their arrival-time window totals into ``metrics``.

    Both sinks share one query, so they start and stop together and each record is parsed
    only once.
    """
    writers = _make_status_writer(status), _make_metrics_writer(metrics, run)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        events = stage.once("events", events)
        for writer in writers:
            writer(events, stage)

    return run.for_each_batch(_stream_labelled_events(topic, stations), write_batch)


def start_status(
    topic: Topic, stations: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert every valid record into ``target``, keyed by bus and millisecond timestamp.

    The last record written to the topic wins, regardless of delivery order or redelivery.
    """
    return run.for_each_batch(
        _stream_labelled_events(topic, stations), _make_status_writer(target)
    )


def start_window_metrics(
    topic: Topic, stations: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Aggregate valid records into ``target`` by bus and 30-second arrival-time window.

    Running totals are stored in the table rather than in streaming state, so late records are
    never dropped and no state has to be held in memory.
    """
    return run.for_each_batch(
        _stream_labelled_events(topic, stations), _make_metrics_writer(target, run)
    )


def summarize_buses(status: DataFrame, metrics: DataFrame) -> DataFrame:
    """Summarize the status and window metrics tables per bus."""
    status_summary = status.groupBy("bus_id").agg(
        F.count("*").alias("status_rows"),
        F.max("event_ts").alias("last_event_ts"),
        F.max_by("event_type", "event_ts").alias("last_event_type"),
    )
    metrics_summary = metrics.groupBy("bus_id").agg(
        F.count("*").alias("window_rows"), *summed_label_counts()
    )
    return status_summary.join(metrics_summary, "bus_id", "full")


def realtime_status(spark: SparkSession, location: Location) -> DataFrame:
    """Return the status snapshot with every valid live event upserted into it."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    status = warehouse.table(names.STATUS)
    seed_status(dataset.status_snapshot, status)
    run = StreamRun(warehouse.checkpoint("status"))
    await_queries(start_status(dataset.topic, dataset.stations, status, run))
    return read_status(status)


def realtime_window_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Return mean speed and incident counts per bus and 30-second arrival-time window."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    metrics = warehouse.table(names.WINDOW_METRICS)
    run = StreamRun(warehouse.checkpoint("window-metrics"))
    await_queries(start_window_metrics(dataset.topic, dataset.stations, metrics, run))
    return read_metrics(metrics)


def realtime_monitor(spark: SparkSession, location: Location) -> DataFrame:
    """Run the monitor to completion and return a per-bus summary of both serving tables."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    status = warehouse.table(names.STATUS)
    metrics = warehouse.table(names.WINDOW_METRICS)
    run = StreamRun(warehouse.checkpoint("monitor"))
    await_queries(start_monitor(dataset.topic, dataset.stations, status, metrics, run))
    return summarize_buses(read_status(status), read_metrics(metrics))


def _stream_labelled_events(topic: Topic, stations: DataFrame) -> DataFrame:
    return decode_live_events(topic.stream(), stations).select(
        *STATUS_COLUMNS, *ARRIVAL_ORDER
    )


def _make_status_writer(target: Table) -> BatchWriter:
    table = open_status_table(target)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        table.add(last_written(to_status_rows(events)), stage)

    return write_batch


def _make_metrics_writer(target: Table, run: StreamRun) -> BatchWriter:
    table = open_metrics_table(target)
    run.check_owns(target)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        table.add(compute_window_metrics(events, "msg_ts"), stage)

    return write_batch
