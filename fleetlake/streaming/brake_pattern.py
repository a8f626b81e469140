"""Streaming detection of overspeed followed by harsh braking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import HOUR, period_index, add_seconds, utc_date
from fleetlake.functions.rules import HARSH_BRAKE, OVERSPEED, has_event_type
from fleetlake.operators.live import is_within_clock_tolerance, decode_live_events
from fleetlake.operators.rows import filter_matching_buses, get_time_range
from fleetlake.operators.spans import BEFORE, aggregate_around_anchors
from fleetlake.schemas import RECORD_KEY
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

PATTERN_SECONDS = 15
MATCH_SCHEMA = """
    msg_partition int, msg_offset bigint, bus_id bigint, brake_ts timestamp,
    acceleration_ms2 double, overspeed_ts timestamp, top_speed double, brake_date date
"""
JOURNAL_SCHEMA = """
    msg_partition int, msg_offset bigint, bus_id bigint, event_ts timestamp, event_type string,
    speed_kmh double, acceleration_ms2 double, event_hour bigint
"""


def find_brakes_after_overspeed(incidents: DataFrame) -> DataFrame:
    """Return harsh brake events with an overspeed by the same bus in the preceding 15 seconds.

    Events are first aggregated by bus and timestamp, so duplicates add no rows to the sort.
    """
    event_key = ["bus_id", "event_ts"]
    per_timestamp = incidents.groupBy(*event_key).agg(
        F.bool_or(has_event_type(HARSH_BRAKE)).alias("brakes"),
        F.max(F.when(has_event_type(OVERSPEED), F.col("speed_kmh"))).alias("overspeed"),
    )
    lookback_stats = aggregate_around_anchors(
        per_timestamp,
        keys=["bus_id"],
        time="event_ts",
        seconds=PATTERN_SECONDS,
        is_anchor=F.col("brakes"),
        is_sample=F.col("overspeed").isNotNull(),
        measures={"ts": (F.max, "event_ts"), "speed": (F.max, "overspeed")},
        sides=[BEFORE],
    )
    return (
        incidents.filter(has_event_type(HARSH_BRAKE))
        .join(lookback_stats.filter(F.col("before_count") > 0), event_key)
        .withColumnsRenamed(
            {
                "event_ts": "brake_ts",
                "before_ts": "overspeed_ts",
                "before_speed": "top_speed",
            }
        )
    )


def start_brake_pattern(
    topic: Topic, stations: DataFrame, target: Table, journal: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert a match into ``target`` as soon as both of its events have arrived, in either order.

    ``journal`` stores overspeed and harsh brake events, partitioned by hour. Each micro-batch
    scans it over the batch's event-time range, extended by ``PATTERN_SECONDS`` on both sides.
    """
    hour = period_index("event_ts", HOUR)
    journal_table = KeyedTable(
        journal, JOURNAL_SCHEMA, RECORD_KEY, "event_hour", hour, ["event_ts"]
    )
    matches_table = KeyedTable(
        target, MATCH_SCHEMA, RECORD_KEY, "brake_date", utc_date("brake_ts")
    )
    run.check_owns(journal)

    def write_batch(incidents: DataFrame, stage: Stage) -> None:
        incidents = stage.once("incidents", incidents)
        journal_table.append(incidents, stage)
        min_ts, max_ts = get_time_range(incidents, "event_ts")
        start = add_seconds(min_ts, -PATTERN_SECONDS)
        end = add_seconds(max_ts, PATTERN_SECONDS)
        candidates = journal_table.read().filter(
            F.col("event_hour").between(
                period_index(start, HOUR), period_index(end, HOUR)
            )
            & F.col("event_ts").between(start, end)
        )
        matches = find_brakes_after_overspeed(
            filter_matching_buses(candidates, incidents)
        )
        matches_table.upsert(matches.filter(F.col("brake_ts") >= min_ts), stage)

    incidents = (
        decode_live_events(topic.stream(), stations)
        .filter(
            is_within_clock_tolerance()
            & (has_event_type(OVERSPEED) | has_event_type(HARSH_BRAKE))
        )
        .select(
            *RECORD_KEY,
            "bus_id",
            "event_ts",
            "event_type",
            "speed_kmh",
            "acceleration_ms2"
        )
    )
    return run.for_each_batch(incidents, write_batch)


def stream_brake_after_overspeed(spark: SparkSession, location: Location) -> DataFrame:
    """Return the live harsh brake events that follow an overspeed within 15 seconds."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.BRAKES_AFTER_OVERSPEED)
    journal = warehouse.table(names.DRIVING_INCIDENTS)
    run = StreamRun(warehouse.checkpoint("brake-pattern"))
    await_queries(
        start_brake_pattern(dataset.topic, dataset.stations, target, journal, run)
    )
    return target.read().drop("brake_date")
