"""Fleet utilization: daily bus summaries, per-minute snapshots and peak buses in service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.functions.numeric import floor_div
from fleetlake.operators.chains import preaggregate_spans, merge_spans
from fleetlake.operators.ordered import Ordering, with_running_aggregate
from fleetlake.operators.stations import join_stations
from fleetlake.operators.steps import with_previous_event, step_distance_m
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

MAX_STEP_SECONDS = 60
MAX_STEP_M = 500

# How long a bus's last reported position stays valid (exclusive upper bound).
PRESENCE_SECONDS = 300


def summarize_days(events: DataFrame) -> DataFrame:
    """Compute each bus's daily distance, time in service and time stationary.

    Only plausible steps count, so reporting gaps and position outliers do not inflate the totals.
    """
    is_plausible = F.col("step_m") <= MAX_STEP_M
    is_stationary = (F.col("speed_kmh") == 0) & (F.col("previous.speed_kmh") == 0)
    step_micros = clock.micros_between("previous.event_ts", "event_ts")

    def sum_where(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    columns = ("driver_id", "lat", "lon", "speed_kmh")
    return (
        with_previous_event(events, *columns, within_seconds=MAX_STEP_SECONDS)
        .withColumn("step_m", step_distance_m())
        .groupBy("bus_id", clock.utc_date("event_ts").alias("service_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("driver_id").alias("driver_count"),
            sum_where(F.col("step_m"), is_plausible).alias("distance_m"),
            (sum_where(step_micros, is_plausible) / clock.MICROS_PER_SECOND).alias(
                "service_s"
            ),
            (
                sum_where(step_micros, is_plausible & is_stationary)
                / clock.MICROS_PER_SECOND
            ).alias("standing_s"),
        )
    )


def snapshot_minutes(events: DataFrame) -> DataFrame:
    """Return each bus's latest reading as of every whole minute, excluding stale readings.

    Events are first reduced to the latest per bus and minute. Each is then forward-filled until
    it is superseded or goes stale, which avoids a cross join of buses and minutes.
    """
    minute_micros = clock.MINUTE * clock.MICROS_PER_SECOND
    ceil_minute = -floor_div(-F.unix_micros("event_ts"), minute_micros)
    snapshot_columns = ["event_id", "lat", "lon", "speed_kmh", "next_station"]
    latest = events.groupBy("bus_id", ceil_minute.alias("first_minute")).agg(
        F.max(F.struct("event_ts", *snapshot_columns)).alias("event")
    )
    # At most one row per minute, so window partitions stay small even if bus_id is skewed.
    superseded_minute = F.lead("first_minute").over(
        Window.partitionBy("bus_id").orderBy("first_minute")
    )
    expiry_minute = F.col("first_minute") + PRESENCE_SECONDS // clock.MINUTE
    return (
        latest.withColumn("last_minute", F.least(superseded_minute, expiry_minute) - 1)
        .withColumn("minute", F.explode(F.sequence("first_minute", "last_minute")))
        .withColumn("snapshot_ts", F.timestamp_seconds(F.col("minute") * clock.MINUTE))
        .select(
            "bus_id",
            "snapshot_ts",
            *(f"event.{name}" for name in snapshot_columns),
            clock.seconds_between("event.event_ts", "snapshot_ts").alias("age_s"),
        )
    )


def find_daily_peaks(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the peak number of concurrent buses per route and day, and when it was first reached.

    Uses a sweep line: each session of a bus on a route adds 1 at its start and subtracts 1 when it
    expires. The count only rises at a session start, so a day peaks there or at its first event.
    """
    route_events = join_stations(events, stations, "route_id").filter(
        F.col("route_id").isNotNull()
    )
    keys = ["route_id", "bus_id"]
    # Periods of this length never cross midnight, so each span falls on a single date.
    spans = materialize(
        preaggregate_spans(route_events, keys, "event_ts", PRESENCE_SECONDS)
    )
    day_starts = spans.groupBy(
        "route_id", clock.utc_date("start_ts").alias("service_date")
    ).agg(F.min("start_ts").alias("ts"), F.count_distinct("bus_id").alias("bus_count"))
    expiry_ts = clock.add_seconds("end_ts", PRESENCE_SECONDS)
    count_deltas = merge_spans(spans, keys, PRESENCE_SECONDS).select(
        "route_id",
        F.stack(F.lit(2), "start_ts", F.lit(1), expiry_ts, F.lit(-1)).alias(
            "ts", "change"
        ),
    )
    net_deltas = materialize(
        day_starts.withColumn("change", F.lit(0))
        .unionByName(count_deltas, allowMissingColumns=True)
        .groupBy("route_id", "ts")
        .agg(
            F.sum("change").alias("change"),
            (F.max("change") >= 0).alias("has_event"),
            F.max("bus_count").alias("bus_count"),
        )
    )
    active_bus_count = F.coalesce("before", F.lit(0)) + F.col("change")
    return (
        with_running_aggregate(
            net_deltas, Ordering.by_time(["route_id"], ["ts"]), F.col("change"), F.sum
        )
        .filter("has_event")
        .groupBy("route_id", clock.utc_date("ts").alias("service_date"))
        .agg(
            F.max(active_bus_count).alias("peak_buses"),
            F.min_by("ts", F.struct(-active_bus_count, "ts")).alias("peak_ts"),
            F.max("bus_count").alias("bus_count"),
        )
    )


def bus_daily_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's daily distance, time in service and time stationary."""
    return summarize_days(Dataset(spark, location).events)


def fleet_snapshots(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's last known position at every whole minute, for fleet map replay."""
    return snapshot_minutes(Dataset(spark, location).events)


def fleet_peak_in_service(spark: SparkSession, location: Location) -> DataFrame:
    """Return the daily peak number of buses in service per route, for fleet sizing."""
    dataset = Dataset(spark, location)
    return find_daily_peaks(dataset.events, dataset.stations)
