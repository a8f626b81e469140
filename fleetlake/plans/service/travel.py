"""Travel times between adjacent stations, per route lap and from the hub."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import HOUR, seconds_between
from fleetlake.functions.geo import great_circle_m
from fleetlake.operators.distribution import (
    count_where,
    mean,
    percentile,
    build_cumulative_counts,
)
from fleetlake.operators.graphs import shortest_paths
from fleetlake.operators.ordered import Ordering, with_running_aggregate
from fleetlake.operators.proximity import get_cell_id, get_nearby_cell_ids
from fleetlake.operators.visits import find_legs, find_route_visits
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

MAX_LAP_SECONDS = 7200
MAX_WALK_M = 150
WALKING_M_PER_S = 1.25


def measure_segments(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean, median and p90 arrival-to-arrival travel times between adjacent stations."""
    segment_keys = ["from_station", "to_station"]
    return (
        build_cumulative_counts(find_legs(events, stations), segment_keys, "travel_s")
        .groupBy(*segment_keys)
        .agg(
            count_where().alias("leg_count"),
            mean().alias("mean_s"),
            percentile(0.5).alias("median_s"),
            percentile(0.9).alias("p90_s"),
        )
    )


def split_into_laps(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Split each bus's visits into laps at the route's first station, with station coverage."""
    keys = ["bus_id", "route_id"]
    visits = materialize(
        find_route_visits(events, stations).filter(F.col("route_id").isNotNull())
    )
    terminal_arrival_ts = F.when(F.col("stop_no") == 0, F.col("arrival_ts"))
    by_arrival = Ordering.by_time(keys, ["arrival_ts", "stop_no"], HOUR)
    laps = (
        with_running_aggregate(visits, by_arrival, terminal_arrival_ts, F.max)
        .withColumn("start_ts", F.coalesce(terminal_arrival_ts, F.col("before")))
        .filter(F.col("start_ts").isNotNull())
        .groupBy(*keys, "start_ts", "stop_count")
        .agg(F.count_distinct("station_no").alias("stations_visited"))
    )
    # Terminal arrivals are minutes apart, so window partitions stay small even if bus_id is skewed.
    next_start = F.lead("start_ts").over(Window.partitionBy(*keys).orderBy("start_ts"))
    return (
        laps.withColumn("end_ts", next_start)
        .select(
            *keys,
            "start_ts",
            "end_ts",
            seconds_between("start_ts", "end_ts").alias("lap_s"),
            "stations_visited",
            (F.col("stations_visited") == F.col("stop_count")).alias("complete"),
        )
        .filter(F.col("lap_s") <= MAX_LAP_SECONDS)
    )


def build_walking_edges(stations: DataFrame) -> DataFrame:
    """Build edges (``source``, ``target``, ``cost`` in seconds) for walkable station pairs."""
    cell_m = MAX_WALK_M * 2
    station_coords = stations.select("station_no", "lat", "lon").dropna()
    sources = station_coords.withColumnRenamed("station_no", "source").withColumn(
        "cell", F.explode(get_nearby_cell_ids("lat", "lon", MAX_WALK_M, cell_m))
    )
    targets = station_coords.toDF("target", "to_lat", "to_lon").withColumn(
        "cell", get_cell_id("to_lat", "to_lon", cell_m)
    )
    distance = great_circle_m("lat", "lon", "to_lat", "to_lon")
    return (
        sources.join(targets, "cell")
        .filter((F.col("source") != F.col("target")) & (distance <= MAX_WALK_M))
        .select("source", "target", (distance / WALKING_M_PER_S).alias("cost"))
    )


def compute_times_from_hub(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute shortest travel times from the first station, using median ride times and walks."""
    ride_edges = measure_segments(events, stations).select(
        F.col("from_station").alias("source"),
        F.col("to_station").alias("target"),
        F.col("median_s").alias("cost"),
    )
    hub = stations.agg(F.min("station_no").alias("node")).dropna()
    travel_times = shortest_paths(
        ride_edges.unionByName(build_walking_edges(stations)), hub
    )
    return stations.select("station_no").join(
        travel_times.toDF("station_no", "travel_s"), "station_no", "left"
    )


def segment_travel_times(spark: SparkSession, location: Location) -> DataFrame:
    """Return mean, median and p90 travel times between adjacent stations."""
    dataset = Dataset(spark, location)
    return measure_segments(dataset.events, dataset.stations)


def route_laps(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's route laps, with their duration and completeness."""
    dataset = Dataset(spark, location)
    return split_into_laps(dataset.events, dataset.stations)


def hub_travel_times(spark: SparkSession, location: Location) -> DataFrame:
    """Return the shortest travel time from the central hub to each station."""
    dataset = Dataset(spark, location)
    return compute_times_from_hub(dataset.events, dataset.stations)
