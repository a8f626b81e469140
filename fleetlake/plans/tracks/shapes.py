"""Infer a corrected station list from the GPS tracks of buses approaching each station.

Support is counted in trips rather than events, so that a high-frequency or stuck device gets no
extra weight, and a detour taken by only some trips does not change the route.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, seconds_between
from fleetlake.functions.geo import great_circle_m, grid_cell, position_key
from fleetlake.functions.rules import is_moving
from fleetlake.operators.chains import preaggregate_spans, with_session_start
from fleetlake.operators.stations import (
    station_points,
    join_stations,
    on_route_position_keys,
)
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

TRIP_GAP_SECONDS = 120
MIN_STATION_TRIPS = 10
MAX_APPROACH_M = 3000

# Minimum share of a station's trips needed to add a new point or to keep an existing one.
MIN_SHARE_TO_ADD = 0.2
MIN_SHARE_TO_KEEP = 0.05

# Noisy positions are pooled by grid cell. A pool this close to a higher-ranked site is dropped.
POOL_SIZE_E6 = 100
POOL_RADIUS_M = 12

# A pool whose centroid is this close to an existing point snaps to it instead of moving it.
CONFIRMATION_RADIUS_M = 5


def propose_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station list with inferred approach points in driving order and change counts.

    A missing station position is inferred from where buses stop. ``verdict`` is CORRECTED,
    CONFIRMED, or TOO_FEW_TRIPS (station left unchanged). The result can be used as ``stations``.
    """
    trip_positions = materialize(
        _extract_trip_positions(join_stations(events, stations))
    )
    trip_counts = trip_positions.groupBy("station_no").agg(
        F.count_distinct("trip").alias("trip_count")
    )
    stations_with_counts = materialize(
        stations.join(trip_counts, "station_no", "left").fillna(0, "trip_count")
    )

    def count_missing_from(points: Column, others: Column) -> Column:
        return F.array_size(
            F.array_except(
                F.transform(points, _point_key), F.transform(others, _point_key)
            )
        )

    existing = F.coalesce("previous", F.array())
    proposed = F.coalesce(F.when(F.array_size("learnt") > 0, F.col("learnt")), existing)
    num_added = count_missing_from(proposed, existing)
    num_removed = count_missing_from(existing, proposed)
    should_fill_position = (F.col("lat").isNull() | F.col("lon").isNull()) & F.col(
        "stop"
    ).isNotNull()
    verdict = (
        F.when(F.col("trip_count") < MIN_STATION_TRIPS, "TOO_FEW_TRIPS")
        .when((num_added + num_removed > 0) | should_fill_position, "CORRECTED")
        .otherwise("CONFIRMED")
    )
    corrections = {
        "lat": F.when(should_fill_position, F.col("stop.lat")).otherwise(F.col("lat")),
        "lon": F.when(should_fill_position, F.col("stop.lon")).otherwise(F.col("lon")),
        "previous": F.when(num_added + num_removed > 0, proposed).otherwise(
            F.col("previous")
        ),
        "points_added": num_added,
        "points_removed": num_removed,
        "verdict": verdict,
    }
    return (
        stations_with_counts.join(
            _learn_points(trip_positions, stations_with_counts), "station_no", "left"
        )
        .withColumns(corrections)
        .drop("learnt", "stop")
    )


def route_shape_inference(spark: SparkSession, location: Location) -> DataFrame:
    """Propose a station list whose approach points follow the observed bus tracks."""
    dataset = Dataset(spark, location)
    return propose_stations(dataset.events, dataset.stations)


def _extract_trip_positions(events: DataFrame) -> DataFrame:
    """Return the distinct positions of each trip to a station, with driving seconds remaining."""
    keys = ["bus_id", "station_no"]
    last_moved_ts = F.max(F.when(is_moving(), F.col("event_ts"))).alias("moved_ts")
    spans = preaggregate_spans(
        events, keys, "event_ts", TRIP_GAP_SECONDS, last_moved_ts
    )
    trips = with_session_start(spans, keys, TRIP_GAP_SECONDS).select(
        *keys,
        "period",
        F.xxhash64("bus_id", "chain_ts").alias("trip"),
        F.max("moved_ts").over(Window.partitionBy(*keys, "chain_ts")).alias("moved_ts"),
    )
    return (
        events.filter(is_moving() | (F.col("speed_kmh") == 0))
        .withColumn("period", period_index("event_ts", TRIP_GAP_SECONDS))
        .join(trips, [*keys, "period"])
        .withColumns(
            {
                "position": position_key(),
                "moving": is_moving(),
                **grid_cell(POOL_SIZE_E6),
            }
        )
        .groupBy("station_no", "trip", "moving", "cell_y", "cell_x", "position")
        .agg(
            F.floor(F.max(seconds_between("event_ts", "moved_ts"))).alias(
                "seconds_left"
            )
        )
    )


def _aggregate_sites(trip_positions: DataFrame, is_exact: bool) -> DataFrame:
    """Compute the trip count, centroid and mean seconds remaining per exact position or pool."""
    site_keys = ["position"] if is_exact else ["cell_y", "cell_x"]
    centroid = [
        (F.rint(F.sum(f"position.{axis}_e6") / F.count("*")) / 1e6).alias(axis)
        for axis in ("lat", "lon")
    ]
    sites = trip_positions.groupBy("station_no", "moving", *site_keys).agg(
        F.count_distinct("trip").alias("trips"),
        F.struct(*centroid).alias("point"),
        F.avg("seconds_left").alias("seconds_left"),
    )
    return sites.drop(*site_keys).withColumn("is_exact", F.lit(is_exact))


def _learn_points(trip_positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Infer each station's well-supported approach points (``learnt``) and its usual ``stop``."""
    point = F.col("point")
    is_exact = F.col("is_exact")
    share = F.col("trips") / F.col("trip_count")
    is_existing = is_exact & F.array_contains("route_keys", _point_key(point))
    is_too_far = _distance_m(F.struct("lat", "lon"), point) > MAX_APPROACH_M
    # A new point must exceed the threshold by one standard error, to guard against small samples.
    share_lower_bound = share - F.sqrt("trips") / F.col("trip_count")
    can_add = (share_lower_bound >= MIN_SHARE_TO_ADD) & ~is_too_far.eqNullSafe(True)
    confirmed_points = F.filter(
        station_points(),
        lambda existing: _distance_m(existing, point) <= CONFIRMATION_RADIUS_M,
    )
    # Struct field order defines the ranking: exact positions above pools, then by trip count.
    site = F.struct("is_exact", "trips", "point", "seconds_left")
    supported_sites = (
        _aggregate_sites(trip_positions, is_exact=True)
        .unionByName(_aggregate_sites(trip_positions, is_exact=False))
        .join(stations.withColumn("route_keys", on_route_position_keys()), "station_no")
        .filter(F.col("trip_count") >= MIN_STATION_TRIPS)
        .filter((is_existing & (share >= MIN_SHARE_TO_KEEP)) | can_add)
        .withColumn(
            "point", F.coalesce(F.when(~is_exact, F.get(confirmed_points, 0)), point)
        )
        .groupBy("station_no", position_key().alias("own_key"))
        .agg(
            # Safe to collect: the trip share thresholds leave only dozens of sites per station.
            F.collect_list(F.when(F.col("moving"), site)).alias("sites"),
            F.max(F.when(~F.col("moving"), site))["point"].alias("stop"),
        )
    )
    return supported_sites.select(
        "station_no", "stop", _approach_points().alias("learnt")
    )


def _approach_points() -> Column:
    """Return the points of ``sites`` in driving order.

    The station's own position and pools near a higher-ranked site are excluded.
    """

    def should_keep(site: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            return (other > site) & (
                _distance_m(site["point"], other["point"]) <= POOL_RADIUS_M
            )

        is_station_position = _point_key(site["point"]) == F.col("own_key")
        return ~is_station_position & (
            site["is_exact"] | ~F.exists("sites", is_suppressed_by)
        )

    def with_sort_key(site: Column) -> Column:
        return F.struct(site["seconds_left"], site["point"].alias("point"))

    return F.sort_array(
        F.transform(F.filter("sites", should_keep), with_sort_key), asc=False
    )["point"]


def _point_key(point: Column) -> Column:
    return position_key(point["lat"], point["lon"])


def _distance_m(a: Column, b: Column) -> Column:
    return great_circle_m(a["lat"], a["lon"], b["lat"], b["lon"])
