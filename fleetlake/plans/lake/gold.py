"""Gold layer: speed and incident metrics by route, zone and risk level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions import rules
from fleetlake.functions.clock import DAY, add_seconds, utc_date
from fleetlake.operators.payloads import decode_valid_events
from fleetlake.operators.rows import anti_join_stored
from fleetlake.operators.stations import join_stations, label_events
from fleetlake.schemas import MEASUREMENT_COLUMNS, RECORD_KEY
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import (
    Table,
    Warehouse,
    partition_filter,
    cluster_for_write,
    collect_partition_values,
)
from fleetlake.sources import Source, Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

GOLD_SCHEMA = """
    route_id string, zone string, risk_level string,
    avg_speed double, total_events bigint, overspeed_events bigint, harsh_brakes bigint
"""
DAILY_GOLD_SCHEMA = f"{GOLD_SCHEMA}, refreshed boolean, event_date date"
ARRIVALS_SCHEMA = """
    msg_partition int, msg_offset bigint, next_station bigint, event_ts timestamp,
    lat double, lon double, speed_kmh double, acceleration_ms2 double, event_date date
"""

_READING_COLUMNS = ("next_station", "event_ts", "event_date", *MEASUREMENT_COLUMNS)


def compute_route_metrics(
    events: DataFrame, stations: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate events at known stations into gold metrics, without deduplicating them."""
    return (
        label_events(events, stations)
        .withColumns({"zone": F.col("zone_id"), "risk_level": rules.risk_level()})
        .groupBy(*extra_keys, "route_id", "zone", "risk_level")
        .agg(
            F.avg("speed_kmh").alias("avg_speed"),
            F.count("*").alias("total_events"),
            F.count_if(rules.has_event_type(rules.OVERSPEED)).alias("overspeed_events"),
            F.count_if(rules.has_event_type(rules.HARSH_BRAKE)).alias("harsh_brakes"),
        )
    )


def rebuild_gold(silver: Source, stations: DataFrame, gold: Table) -> None:
    """Overwrite ``gold`` with metrics from all of ``silver``, creating the table if needed."""
    gold.create(GOLD_SCHEMA)
    gold.overwrite(compute_route_metrics(silver.read(), stations))


def build_daily_gold(
    silver: Source, stations: DataFrame, gold: Table, arrivals: Table
) -> None:
    """Write one ``gold`` partition for each day with events, creating the table if needed.

    Events come from ``silver`` and from the rows that earlier refreshes stored in ``arrivals``.
    """
    streamed_events = (
        _open_arrivals_table(arrivals).read() if arrivals.has_rows() else None
    )
    _write_daily_partitions(
        _merge_with_history(_dated(silver.read()), streamed_events),
        stations,
        gold,
        refreshed=False,
    )


def start_daily_gold_refresh(
    silver: Source,
    topic: Topic,
    stations: DataFrame,
    gold: Table,
    arrivals: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Recompute only the daily partitions affected by new topic records.

    Events are first stored in ``arrivals``, keyed by topic partition and offset, so they outlast
    the topic's retention and reprocessing is idempotent. Each day is computed from ``arrivals`` and
    ``silver``, counting records present in both once. Reads of ``silver`` use partition pruning if
    it is partitioned by ``event_date``, and file skipping on ``event_ts`` otherwise.
    """
    arrivals_table = _open_arrivals_table(arrivals)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        events = stage.once("events", events)
        arrivals_table.append(
            anti_join_stored(events, arrivals_table.stored_beside(events), RECORD_KEY)
        )
        if affected_dates := collect_partition_values(
            join_stations(events, stations), "event_date"
        ):
            first_day_ts, last_day_ts = (
                F.lit(f"{affected_dates[i]}T00:00:00Z").cast("timestamp_ltz")
                for i in (0, -1)
            )
            date_filter = partition_filter(events, "event_date", affected_dates)
            date_filter &= F.col("event_ts").between(
                first_day_ts, add_seconds(last_day_ts, DAY)
            )
            history = _dated(silver.read()).filter(date_filter)
            streamed_events = arrivals_table.read().filter(date_filter)
            _write_daily_partitions(
                _merge_with_history(history, streamed_events),
                stations,
                gold,
                refreshed=True,
            )

    valid_events = _dated(decode_valid_events(topic.stream(), _READING_COLUMNS))
    return run.for_each_batch(
        valid_events.select(*RECORD_KEY, *_READING_COLUMNS), write_batch
    )


def gold_route_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Build the gold table from the stored history and return it."""
    data = Dataset(spark, location)
    gold = Warehouse.temporary(spark).table(names.GOLD)
    rebuild_gold(data.silver, data.stations, gold)
    return gold.read()


def gold_daily_refresh(spark: SparkSession, location: Location) -> DataFrame:
    """Build the daily gold table from the history, refresh it from the topic and return it."""
    data = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    gold = warehouse.table(names.DAILY_GOLD)
    arrivals = warehouse.table(names.GOLD_ARRIVALS)
    build_daily_gold(data.silver, data.stations, gold, arrivals)
    run = StreamRun(warehouse.checkpoint("daily-gold-refresh"))
    await_queries(
        start_daily_gold_refresh(
            data.silver, data.topic, data.stations, gold, arrivals, run
        )
    )
    daily_metrics = gold.read()
    return daily_metrics.select("event_date", *daily_metrics.drop("event_date").columns)


def _open_arrivals_table(table: Table) -> KeyedTable:
    return KeyedTable(
        table, ARRIVALS_SCHEMA, RECORD_KEY, "event_date", utc_date("event_ts")
    )


def _merge_with_history(
    history: DataFrame, streamed_events: DataFrame | None
) -> DataFrame:
    """Union ``history`` with the streamed events whose ``RECORD_KEY`` it does not contain."""
    if streamed_events is None:
        return history
    if set(RECORD_KEY) <= set(history.columns):
        streamed_events = streamed_events.join(
            history.select(*RECORD_KEY), list(RECORD_KEY), "left_anti"
        )
    return history.select(*_READING_COLUMNS).unionByName(
        streamed_events.select(*_READING_COLUMNS)
    )


def _dated(events: DataFrame) -> DataFrame:
    if "event_date" in events.columns:
        return events
    return events.withColumn("event_date", utc_date("event_ts"))


def _write_daily_partitions(
    events: DataFrame, stations: DataFrame, gold: Table, refreshed: bool
) -> None:
    gold.create(DAILY_GOLD_SCHEMA, partition="event_date")
    daily_metrics = compute_route_metrics(events, stations, "event_date").withColumn(
        "refreshed", F.lit(refreshed)
    )
    gold.overwrite_partitions(
        cluster_for_write(daily_metrics, "event_date"), "event_date"
    )
