"""Traffic speed and congestion metrics by station, route and time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.clock import period_start, add_seconds, utc_date, utc_hour
from fleetlake.functions.numeric import finite_or_null
from fleetlake.operators.chains import merge_spans
from fleetlake.operators.distribution import (
    count_where,
    percentile,
    build_cumulative_counts,
)
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import join_stations, label_events
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

FREE_FLOW_PERCENTILE = 0.85
SLOT_SECONDS = 300
MIN_SLOT_EVENTS = 3

# Floating-point tolerance, so a mean of exactly half the free-flow speed is not flagged.
SPEED_MARGIN = 1e-6

# The relative rank error of the quantile sketches is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PROFILE_QUANTILES = {"p15_speed": 0.15, "p50_speed": 0.5, "p85_speed": 0.85}


def compare_speeds_to_limits(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute exact speed percentiles and the over-limit share for moving buses per station."""
    moving_events = deduplicate_events(
        events.filter(rules.is_moving()), "next_station", "speed_kmh"
    )
    speed_counts = build_cumulative_counts(moving_events, ["next_station"], "speed_kmh")
    over_limit_count = F.sum(
        (F.col("value") > F.col("max_speed")).cast("int") * F.col("weight")
    )
    speed_stats = (
        join_stations(speed_counts, stations, "max_speed")
        .groupBy("station_no")
        .agg(
            count_where().alias("speed_count"),
            percentile(0.5).alias("p50_speed"),
            percentile(0.85).alias("p85_speed"),
            percentile(0.95).alias("p95_speed"),
            (over_limit_count / count_where()).alias("over_limit_share"),
        )
    )
    limits = stations.select("station_no", "max_speed")
    return limits.join(speed_stats, "station_no", "left").fillna(0, "speed_count")


def find_congestion(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Find runs of five-minute slots with a mean speed below half the station's free-flow speed."""
    moving_events = join_stations(events.filter(rules.is_moving()), stations)
    slot_start = period_start("event_ts", SLOT_SECONDS).alias("start_ts")
    speeds = materialize(
        deduplicate_events(moving_events, "station_no", slot_start, "speed_kmh").drop(
            "event_id"
        )
    )
    free_flow_speeds = (
        build_cumulative_counts(speeds, ["station_no"], "speed_kmh")
        .groupBy("station_no")
        .agg(percentile(FREE_FLOW_PERCENTILE).alias("free_flow_speed"))
    )
    mean_speed = F.col("speed_sum") / F.col("event_count")
    congested_slots = (
        speeds.groupBy("station_no", "start_ts")
        .agg(F.count("*").alias("event_count"), F.sum("speed_kmh").alias("speed_sum"))
        .filter(F.col("event_count") >= MIN_SLOT_EVENTS)
        .join(free_flow_speeds, "station_no")
        .filter(F.col("free_flow_speed") / 2 - mean_speed > SPEED_MARGIN)
        .withColumn("end_ts", add_seconds("start_ts", SLOT_SECONDS))
    )
    periods = merge_spans(
        congested_slots,
        ["station_no", "free_flow_speed"],
        0,
        ["event_count", "speed_sum"],
    )
    return periods.select(
        "station_no",
        "start_ts",
        "end_ts",
        "event_count",
        mean_speed.alias("avg_speed"),
        "free_flow_speed",
    )


def sketch_speed_profile(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute approximate speed quantiles per route and hour of day in a single pass."""
    quantiles = F.percentile_approx(
        "speed_kmh", list(PROFILE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_stations(events.filter(rules.is_moving()), stations, "route_id")
        .filter(F.col("route_id").isNotNull())
        .groupBy("route_id", utc_hour("event_ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("speed_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PROFILE_QUANTILES)
            ),
        )
    )


def roll_up_network(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate traffic and incident metrics over a cube of route, zone and day.

    ``rolled_up`` is a bitmask of the dimensions aggregated over: route (4), zone (2) and day (1).
    Events are pre-aggregated by bus, so the cube's eightfold expansion applies only to the totals.
    """
    labelled = deduplicate_events(
        label_events(events, stations),
        "route_id",
        "zone_id",
        "bus_id",
        "event_type",
        utc_date("event_ts").alias("event_date"),
        finite_or_null("speed_kmh").alias("speed"),
    )
    dimensions = ["route_id", "zone_id", "event_date"]
    bus_totals = labelled.groupBy(*dimensions, "bus_id").agg(
        *rules.label_counts(),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speeds"),
    )
    cube = bus_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *rules.summed_label_counts(),
        F.count_distinct("bus_id").alias("bus_count"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def station_speed_percentiles(spark: SparkSession, location: Location) -> DataFrame:
    """Return each station's speed percentiles alongside its speed limit."""
    dataset = Dataset(spark, location)
    return compare_speeds_to_limits(dataset.events, dataset.stations)


def congestion_periods(spark: SparkSession, location: Location) -> DataFrame:
    """Return periods when traffic towards a station ran below half its free-flow speed."""
    dataset = Dataset(spark, location)
    return find_congestion(dataset.events, dataset.stations)


def approx_speed_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Return approximate speed quantiles per route and hour of day."""
    dataset = Dataset(spark, location)
    return sketch_speed_profile(dataset.events, dataset.stations)


def network_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Return dashboard totals for every combination of route, zone and day."""
    dataset = Dataset(spark, location)
    return roll_up_network(dataset.events, dataset.stations)
