"""Stream valid, deduplicated events directly from the topic into a silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import HOUR, hour_partition, period_start
from fleetlake.operators.payloads import decode_valid_events
from fleetlake.operators.rows import semi_join_null_safe
from fleetlake.plans.lake.silver import add_lineage_columns
from fleetlake.schemas import ARRIVAL_ORDER, EVENT_COLUMNS, SILVER_EVENT_SCHEMA
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

FEED_SCHEMA = f"{SILVER_EVENT_SCHEMA}, msg_ts timestamp, msg_partition int, msg_offset bigint, event_hour bigint"


def start_silver_feed(topic: Topic, target: Table, run: StreamRun) -> StreamingQuery:
    """Deduplicate events by ID, storing the earliest valid record in arrival order.

    Streaming state holds each ID's first arrival and is never evicted, so a single lookup detects
    a duplicate however late it arrives. The table is normally appended to without being read. The
    exception is an earlier record delivered out of order, which replaces the stored row in its
    hourly partition.
    """
    key_columns = ["event_id", "event_ts"]
    event_hour = hour_partition("event_ts")
    silver_table = KeyedTable(
        target,
        FEED_SCHEMA,
        key_columns,
        "event_hour",
        event_hour,
        ["bus_id", "event_ts"],
    )
    run.check_owns(target)
    arrival = F.struct(*ARRIVAL_ORDER)

    def write_batch(batch_df: DataFrame, stage: Stage) -> None:
        first_arrivals = stage.once(
            "winners", add_lineage_columns(_select_first_arrivals(batch_df))
        )
        replacement_keys = first_arrivals.filter("overtakes").select(
            "event_id", F.explode("hours").alias("event_ts")
        )
        superseded_rows = semi_join_null_safe(
            silver_table.stored_beside(replacement_keys), replacement_keys, ["event_id"]
        )
        silver_table.exchange(
            stage.once("beaten", superseded_rows), first_arrivals, stage
        )

    records = topic.stream()
    events = decode_valid_events(records).select(
        "event_id",
        F.struct(arrival.alias("arrival"), *EVENT_COLUMNS[1:]).alias("event"),
    )
    dedup_state = (
        decode_valid_events(records, ["event_id"])
        .groupBy("event_id")
        .agg(
            F.min(arrival).alias("first"),
            F.count("*").alias("records"),
            F.collect_set(period_start("event_ts", HOUR)).alias("hours"),
        )
    )
    return run.for_each_batch(
        events.unionByName(dedup_state, allowMissingColumns=True), write_batch, "update"
    )


def stream_silver_dedup(spark: SparkSession, location: Location) -> DataFrame:
    """Return the topic's valid events, deduplicated by event ID."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.SILVER_FEED)
    await_queries(
        start_silver_feed(
            dataset.topic, target, StreamRun(warehouse.checkpoint("silver-feed"))
        )
    )
    return target.read().select(*EVENT_COLUMNS)


def _select_first_arrivals(batch_df: DataFrame) -> DataFrame:
    """Return the events whose earliest record is in this batch.

    The ``overtakes`` column flags those that supersede a stored row.
    """
    return (
        batch_df.groupBy("event_id")
        .agg(
            *(F.min(name).alias(name) for name in ("event", "first", "hours")),
            (F.min("records") > F.count("event")).alias("overtakes"),
        )
        .filter(F.col("event.arrival") == F.col("first"))
        .select("event_id", "event.*", "first.*", "hours", "overtakes")
    )
