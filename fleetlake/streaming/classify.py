"""First streaming stage: classify valid records and route the rest to a dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.operators.live import get_dead_letters, decode_live_events
from fleetlake.schemas import MEASUREMENT_COLUMNS, RECORD_KEY
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries


def start_classification(
    topic: Topic, stations: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Append every valid record to ``target`` with its label."""
    labelled = decode_live_events(topic.stream(), stations).select(
        *RECORD_KEY,
        "bus_id",
        "driver_id",
        *MEASUREMENT_COLUMNS,
        "event_type",
        "event_ts"
    )
    return run.append_to(target, labelled)


def start_dead_letters(
    topic: Topic, stations: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Append every invalid record to ``target`` for inspection and replay."""
    return run.append_to(target, get_dead_letters(topic.stream(), stations))


def realtime_classify(spark: SparkSession, location: Location) -> DataFrame:
    """Return each live event labelled as off route, overspeed, harsh brake or normal."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.CLASSIFIED_EVENTS)
    run = StreamRun(warehouse.checkpoint("classify"))
    await_queries(start_classification(dataset.topic, dataset.stations, target, run))
    return target.read()


def realtime_dead_letters(spark: SparkSession, location: Location) -> DataFrame:
    """Return the live messages that cannot be classified, with their rejection reasons."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.DEAD_LETTERS)
    run = StreamRun(warehouse.checkpoint("dead-letters"))
    await_queries(start_dead_letters(dataset.topic, dataset.stations, target, run))
    return target.read()
