"""Window metrics by event time (the vehicle's clock), updated as late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.operators.live import is_within_clock_tolerance, decode_live_events
from fleetlake.operators.payloads import decode
from fleetlake.operators.window_metrics import compute_window_metrics
from fleetlake.plans.serving.windows import open_metrics_table, read_metrics
from fleetlake.schemas import ARRIVAL_ORDER, STATUS_COLUMNS
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries


def start_event_time_metrics(
    topic: Topic, stations: DataFrame, metrics: Table, set_aside: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Aggregate records within clock tolerance into ``metrics``; append the rest to ``set_aside``.

    The tolerance check uses only the record's event and message timestamps. There is no watermark:
    totals are stored in the table, so a window is updated however late a record is delivered.
    """
    metrics_table = open_metrics_table(metrics)
    metrics_run = run.branch("metrics")
    metrics_run.check_owns(metrics)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        metrics_table.add(compute_window_metrics(events, "event_ts"), stage)

    records = topic.stream()
    in_tolerance = (
        decode_live_events(records, stations)
        .filter(is_within_clock_tolerance())
        .select(*STATUS_COLUMNS)
    )
    # The second query reads the topic independently, so pre-filter before decoding full payloads.
    out_of_tolerance = decode(records, ["event_ts"]).filter(
        ~is_within_clock_tolerance().eqNullSafe(True)
    )
    out_of_tolerance = decode_live_events(
        out_of_tolerance.select(*records.columns), stations
    ).filter(~is_within_clock_tolerance())
    out_of_tolerance = out_of_tolerance.select(*ARRIVAL_ORDER, *STATUS_COLUMNS)
    return [
        metrics_run.for_each_batch(in_tolerance, write_batch),
        run.branch("set-aside").append_to(set_aside, out_of_tolerance),
    ]


def stream_event_time_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Return 30-second event-time metrics per bus, excluding records outside clock tolerance."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    metrics = warehouse.table(names.EVENT_TIME_METRICS)
    quarantine = warehouse.table(names.UNTIMELY_EVENTS)
    run = StreamRun(warehouse.checkpoint("event-time-metrics"))
    await_queries(
        *start_event_time_metrics(
            dataset.topic, dataset.stations, metrics, quarantine, run
        )
    )
    return read_metrics(metrics)
