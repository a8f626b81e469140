"""Match event positions against the route points in the station list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import (
    haversine_to_metres,
    great_circle_m,
    haversine,
    to_microdegrees,
)
from fleetlake.functions.rules import OFF_ROUTE, has_event_type
from fleetlake.operators.proximity import (
    get_cell_id,
    get_nearby_cell_ids,
    select_nearest,
)
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import (
    station_points,
    label_events,
    explode_station_points,
)
from fleetlake.sources.dataset import Dataset, Location

MATCH_RADIUS_M = 100


def list_points(stations: DataFrame) -> DataFrame:
    """List route points in microdegrees. Point 0 is the station; the rest are approach points."""
    points = stations.select("station_no", station_points().alias("points"))
    return points.select("*", F.posexplode("points").alias("point_no", "point")).select(
        "station_no",
        "point_no",
        to_microdegrees("point.lat").alias("lat_e6"),
        to_microdegrees("point.lon").alias("lon_e6"),
        F.size("points").alias("point_count"),
    )


def label_history(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate events and add station attributes and a label, all null for unknown stations."""
    labelled = label_events(events, stations, keep_unknown=True)
    return deduplicate_events(
        labelled, "bus_id", "event_ts", "route_id", "zone_id", "max_speed", "event_type"
    )


def with_route_distance(
    events: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated off-route events with ``distance_m`` to their station's nearest point.

    The distance is null if the station has no points.
    """
    off_route = label_events(events, stations).filter(has_event_type(OFF_ROUTE))
    off_route = deduplicate_events(off_route, "next_station", "lat", "lon", *columns)
    points = explode_station_points(stations).withColumnRenamed(
        "station_no", "next_station"
    )
    min_haversine = F.min(haversine("lat", "lon", "point_lat", "point_lon"))
    return (
        off_route.join(points, "next_station", "left")
        .groupBy(*off_route.columns)
        .agg(haversine_to_metres(min_haversine).alias("distance_m"))
    )


def match_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Match off-route and unknown-station events to the station with the nearest route point.

    Each point is replicated to every grid cell within ``MATCH_RADIUS_M``, so each event joins on
    a single cell.
    """
    labelled = label_events(events, stations, keep_unknown=True)
    unmatched = labelled.filter(
        F.col("event_type").isNull() | has_event_type(OFF_ROUTE)
    )
    unmatched = deduplicate_events(unmatched, "next_station", "lat", "lon")
    cell_size_m = MATCH_RADIUS_M * 2
    points = explode_station_points(stations).select(
        "station_no",
        "point_lat",
        "point_lon",
        F.explode(
            get_nearby_cell_ids("point_lat", "point_lon", MATCH_RADIUS_M, cell_size_m)
        ).alias("cell"),
    )
    distance = great_circle_m("lat", "lon", "point_lat", "point_lon")
    join_condition = (F.col("home") == F.col("cell")) & (distance <= MATCH_RADIUS_M)
    candidates = (
        unmatched.withColumn("home", get_cell_id("lat", "lon", cell_size_m))
        .join(points, join_condition, "left")
        .select(
            "event_id",
            "next_station",
            F.col("station_no").alias("matched_station"),
            distance.alias("distance_m"),
        )
    )
    return select_nearest(candidates, "event_id", tie_break="matched_station")


def route_points(spark: SparkSession, location: Location) -> DataFrame:
    """List the on-route points for each station."""
    return list_points(Dataset(spark, location).stations)


def classify_events(spark: SparkSession, location: Location) -> DataFrame:
    """Label historical events using the same rules as the live job."""
    data = Dataset(spark, location)
    return label_history(data.events, data.stations)


def off_route_events(spark: SparkSession, location: Location) -> DataFrame:
    """Report off-route events and their distance to the nearest point of their station."""
    data = Dataset(spark, location)
    off_route = with_route_distance(data.events, data.stations, "bus_id", "event_ts")
    return off_route.select(
        "event_id", "bus_id", "next_station", "event_ts", "distance_m"
    )


def nearest_station_match(spark: SparkSession, location: Location) -> DataFrame:
    """Find the nearest station for off-route events and those with a missing or unknown station."""
    data = Dataset(spark, location)
    return match_stations(data.events, data.stations)
