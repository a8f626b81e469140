"""Live monitor for stores that upsert by primary key on write, such as Cassandra."""

import zlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.errors import SetupError
from fleetlake.operators.live import last_written, decode_live_events
from fleetlake.operators.window_metrics import compute_window_metrics
from fleetlake.plans.serving.status import to_status_rows
from fleetlake.plans.serving.windows import open_metrics_table
from fleetlake.schemas import ARRIVAL_ORDER, STATUS_COLUMNS
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.streaming.run import StreamRun


def start_store_feed(
    topic: Topic,
    stations: DataFrame,
    status: Table,
    metrics: Table,
    run: StreamRun,
    upserts_on_write: bool = False,
) -> StreamingQuery:
    """Write status rows and window metrics to a store that upserts by primary key.

    Spark cannot distinguish such a store from an append-only table, so the caller must confirm it
    with ``upserts_on_write``. Both tables must exist, keyed by ``bus_id`` and ``event_ts`` or
    ``window_ts``. Rows are projected and cast to each table's schema.

    Neither table is read, so status rows are last-write-wins across batches. Window totals are
    stored as plain files alongside the checkpoint, and late records are never dropped from them.
    """
    if not (status.transactional and metrics.transactional):
        raise SetupError(
            "plain files do not upsert on write; use the monitor job for them"
        )
    if not upserts_on_write:
        raise SetupError(
            "confirm that the store upserts on write, or use the monitor job"
        )
    prefix = f"feed_{zlib.crc32(run.checkpoint.encode()):08x}_"
    state_table = Warehouse(stations.sparkSession, run.checkpoint, prefix=prefix).table(
        "totals.windows"
    )
    totals_table = open_metrics_table(state_table)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        events = stage.once("events", events)
        status.append(last_written(to_status_rows(events)))
        batch_metrics = stage.once("windows", compute_window_metrics(events, "msg_ts"))
        totals_table.add(batch_metrics, stage)
        metrics.append(totals_table.current(batch_metrics, "window_ts"))

    classified_events = decode_live_events(topic.stream(), stations).select(
        *STATUS_COLUMNS, *ARRIVAL_ORDER
    )
    return run.for_each_batch(classified_events, write_batch)
