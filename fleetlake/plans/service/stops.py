"""Station metrics: arrivals, dwell times, headways and skipped stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between, utc_date, utc_hour
from fleetlake.operators.distribution import (
    count_where,
    mean,
    percentile,
    build_cumulative_counts,
)
from fleetlake.operators.ordered import Ordering, with_previous
from fleetlake.operators.stations import add_stop_numbers
from fleetlake.operators.visits import find_hops, find_station_visits
from fleetlake.sources.dataset import Dataset, Location

BUNCHING_THRESHOLD_SECONDS = 60
MAX_SKIPPED_STOPS = 3


def list_arrivals(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station visit with its route and event count."""
    visits = find_station_visits(events, stations, counted=True)
    return visits.join(stations.select("station_no", "route_id"), "station_no").select(
        "bus_id", "station_no", "arrival_ts", "departure_ts", "route_id", "event_count"
    )


def measure_dwell(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute dwell time statistics per station and hour of day."""
    visits = find_station_visits(events, stations).withColumn(
        "hour_of_day", utc_hour("arrival_ts")
    )
    keys = ["station_no", "hour_of_day"]
    return (
        build_cumulative_counts(
            visits, keys, seconds_between("arrival_ts", "departure_ts")
        )
        .groupBy(*keys)
        .agg(
            count_where().alias("visit_count"),
            mean().alias("mean_dwell_s"),
            percentile(0.9).alias("p90_dwell_s"),
            F.max("value").alias("max_dwell_s"),
        )
    )


def measure_headways(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute headway statistics and the expected passenger wait per station and day.

    A passenger arriving at a random time is more likely to arrive during a long headway than a
    short one, so the expected wait weights each headway by its own duration.
    """
    keys = ["station_no", "service_date"]
    arrivals = find_station_visits(events, stations).select(
        "station_no",
        "bus_id",
        "arrival_ts",
        utc_date("arrival_ts").alias("service_date"),
    )
    headway = seconds_between("previous.arrival_ts", "arrival_ts")
    return (
        with_previous(arrivals, Ordering.by_time(keys, ["arrival_ts", "bus_id"]))
        .filter(F.col("previous").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("headway_count"),
            F.avg(headway).alias("mean_headway_s"),
            F.max(headway).alias("max_headway_s"),
            F.count_if(headway < BUNCHING_THRESHOLD_SECONDS).alias("bunched_count"),
            F.try_divide(F.sum(headway**2), F.sum(headway) * 2).alias(
                "expected_wait_s"
            ),
        )
    )


def find_skipped_stops(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Find stops skipped between consecutive visits; more than three counts as a service break."""
    stops = add_stop_numbers(stations).select("route_id", "stop_no", "station_no")
    return (
        find_hops(events, stations)
        .filter(F.col("from_station") != F.col("to_station"))
        .filter(F.col("passed").between(1, MAX_SKIPPED_STOPS))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), "passed")))
        .withColumn(
            "stop_no", F.pmod(F.col("from_stop") + F.col("ahead"), "stop_count")
        )
        .join(stops, ["route_id", "stop_no"])
        .select(
            "bus_id", "from_station", "from_ts", "station_no", "to_station", "to_ts"
        )
    )


def station_arrivals(spark: SparkSession, location: Location) -> DataFrame:
    """Return the log of bus arrivals and departures at each station."""
    dataset = Dataset(spark, location)
    return list_arrivals(dataset.events, dataset.stations)


def station_dwell_times(spark: SparkSession, location: Location) -> DataFrame:
    """Return dwell time statistics per station and hour of day."""
    dataset = Dataset(spark, location)
    return measure_dwell(dataset.events, dataset.stations)


def station_headways(spark: SparkSession, location: Location) -> DataFrame:
    """Return headway, passenger wait and bunching metrics per station and day."""
    dataset = Dataset(spark, location)
    return measure_headways(dataset.events, dataset.stations)


def skipped_stations(spark: SparkSession, location: Location) -> DataFrame:
    """Return the stations that buses passed without a recorded stop."""
    dataset = Dataset(spark, location)
    return find_skipped_stops(dataset.events, dataset.stations)
