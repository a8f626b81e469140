"""Detect on-board unit faults: slow uploads, reporting gaps, position jumps and frozen readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import HOUR, period_start, seconds_between
from fleetlake.functions.numeric import is_finite
from fleetlake.operators.distribution import (
    count_where,
    percentile,
    build_cumulative_counts,
)
from fleetlake.operators.ordered import collapse_runs
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.steps import (
    with_previous_event,
    order_events_by_bus,
    step_distance_m,
)
from fleetlake.sources.dataset import Dataset, Location

MIN_REPORTING_GAP_SECONDS = 30
OUT_OF_SERVICE_SECONDS = 1800
MIN_JUMP_M = 500
MAX_PLAUSIBLE_KMH = 200
MIN_FROZEN_EVENTS = 5


def compute_hourly_latency(events: DataFrame) -> DataFrame:
    """Compute ingestion latency statistics, in seconds, for each hour of event time."""
    latencies = deduplicate_events(
        events,
        period_start("event_ts", HOUR).alias("hour_ts"),
        seconds_between("event_ts", "ingestion_ts").alias("latency_s"),
    )
    return (
        build_cumulative_counts(latencies, ["hour_ts"], "latency_s")
        .groupBy("hour_ts")
        .agg(
            count_where().alias("event_count"),
            count_where(F.col("value").isNull()).alias("unstamped_count"),
            count_where(F.col("value") < 0).alias("negative_count"),
            percentile(0.5).alias("p50_s"),
            percentile(0.95).alias("p95_s"),
            percentile(0.99).alias("p99_s"),
            F.max("value").alias("max_s"),
        )
    )


def find_reporting_gaps(events: DataFrame) -> DataFrame:
    """Find abnormally long gaps between a bus's events, excluding out-of-service periods."""
    gap = F.col("elapsed_s")
    return (
        with_previous_event(
            events, "lat", "lon", "next_station", within_seconds=OUT_OF_SERVICE_SECONDS
        )
        .filter(gap > MIN_REPORTING_GAP_SECONDS)
        .select(
            "bus_id",
            F.col("previous.event_ts").alias("start_ts"),
            F.col("event_ts").alias("end_ts"),
            gap.alias("gap_s"),
            F.col("previous.next_station").alias("station_before"),
            F.col("next_station").alias("station_after"),
            step_distance_m().alias("distance_m"),
        )
    )


def find_position_jumps(events: DataFrame) -> DataFrame:
    """Find events whose distance from the previous event implies an implausible speed."""
    distance = F.col("distance_m")
    return (
        with_previous_event(events, "lat", "lon")
        .withColumn("distance_m", step_distance_m())
        .filter(
            (distance > MIN_JUMP_M)
            & (distance * 3.6 > F.col("elapsed_s") * MAX_PLAUSIBLE_KMH)
        )
        .select(
            "event_id",
            "bus_id",
            "event_ts",
            F.col("previous.event_id").alias("previous_event_id"),
            "distance_m",
            "elapsed_s",
        )
    )


def find_frozen_runs(events: DataFrame) -> DataFrame:
    """Find runs of consecutive events with the same position and the same positive speed."""

    def is_same_reading(previous: Column, current: Column) -> Column:
        same_lat, same_lon, same_speed = (
            previous[name] == current[name] for name in ("lat", "lon", "speed_kmh")
        )
        return same_lat & same_lon & same_speed

    def is_moving(reading: Column) -> Column:
        return is_finite(reading["speed_kmh"]) & (reading["speed_kmh"] > 0)

    readings, ordering, _ = order_events_by_bus(events, "lat", "lon", "speed_kmh")
    return collapse_runs(
        readings, ordering, is_same_reading, is_moving, MIN_FROZEN_EVENTS
    ).select(
        F.col("first.event_id").alias("first_event_id"),
        "bus_id",
        F.col("first.event_ts").alias("start_ts"),
        F.col("last.event_ts").alias("end_ts"),
        F.col("row_count").alias("event_count"),
        "first.lat",
        "first.lon",
        "first.speed_kmh",
    )


def ingest_latency(spark: SparkSession, location: Location) -> DataFrame:
    """Report hourly latency from the vehicle to ingestion."""
    return compute_hourly_latency(Dataset(spark, location).events)


def signal_gaps(spark: SparkSession, location: Location) -> DataFrame:
    """Return reporting gaps for in-service buses and the distance moved during each gap."""
    return find_reporting_gaps(Dataset(spark, location).events)


def position_jumps(spark: SparkSession, location: Location) -> DataFrame:
    """Report physically impossible position jumps, which cause false off-route incidents."""
    return find_position_jumps(Dataset(spark, location).events)


def frozen_readings(spark: SparkSession, location: Location) -> DataFrame:
    """Report frozen units that repeatedly send the same reading."""
    return find_frozen_runs(Dataset(spark, location).events)
