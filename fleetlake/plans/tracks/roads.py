"""Route polylines built from the points in the station list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import (
    METRES_PER_DEGREE,
    project_onto_segment,
    great_circle_m,
)
from fleetlake.operators.proximity import get_cell_id, get_nearby_cell_ids
from fleetlake.operators.stations import explode_station_points
from fleetlake.scratch import materialize

# Consecutive points farther apart than this indicate a gap in the station list, not a road.
MAX_LINK_M = 1000
MAX_SEGMENT_M = 50


def build_road_segments(stations: DataFrame) -> DataFrame:
    """Split every route into straight segments of at most ``MAX_SEGMENT_M``, in driving order.

    A route follows each station's approach points as listed, then the station's position, and
    closes into a loop of length ``loop_m``. ``start_m`` is the distance along that loop. A station
    with no route forms its own ``line``, unless it is numbered between two stations of one route.
    """
    lines = _infer_missing_routes(stations).select(
        "station_no",
        F.col("route_id").isNotNull().alias("is_loop"),
        F.when(F.col("route_id").isNull(), F.col("station_no"))
        .otherwise(F.min("station_no").over(Window.partitionBy("route_id")))
        .alias("line"),
    )
    line_window = Window.partitionBy("line").orderBy(
        "station_no", F.col("point_no") == 0, "point_no"
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end = F.struct(F.col("point_lat").alias("lat"), F.col("point_lon").alias("lon"))
    start = F.coalesce(
        F.lag(end).over(line_window),
        F.when(F.col("is_loop"), F.last(end).over(full_window)),
        end,
    )
    length = great_circle_m("start.lat", "start.lon", "end.lat", "end.lon")
    links = (
        explode_station_points(stations)
        .join(lines, "station_no")
        .withColumns({"start": start, "end": end})
        .withColumns(
            {
                "end_m": F.sum(length).over(line_window),
                "loop_m": F.sum(length).over(full_window),
            }
        )
        .filter(length <= MAX_LINK_M)
        .withColumn("parts", F.greatest(F.ceil(length / MAX_SEGMENT_M), F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )

    def segment_delta(axis: str) -> Column:
        return (F.col(f"end.{axis}") - F.col(f"start.{axis}")) / F.col("parts")

    return links.select(
        "station_no",
        "line",
        "loop_m",
        (F.col("end_m") - length + length * F.col("part") / F.col("parts")).alias(
            "start_m"
        ),
        (length / F.col("parts")).alias("length_m"),
        (F.col("start.lat") + segment_delta("lat") * F.col("part")).alias("start_lat"),
        (F.col("start.lon") + segment_delta("lon") * F.col("part")).alias("start_lon"),
        segment_delta("lat").alias("step_lat"),
        segment_delta("lon").alias("step_lon"),
    )


def find_nearby_roads(
    positions: DataFrame, stations: DataFrame, max_distance_m: float
) -> DataFrame:
    """For each distinct ``lat`` and ``lon``, find the nearest point on every nearby approach.

    ``roads`` has at most one entry per station, sorted by ``station_no``, so its size is bounded.
    Positions with no road within ``max_distance_m`` are dropped.
    """

    def interpolate(axis: str, fraction: Column | float) -> Column:
        return F.col(f"start_{axis}") + F.col(f"step_{axis}") * fraction

    def to_metres(delta_lat: Column, delta_lon: Column) -> tuple[Column, Column]:
        return (
            delta_lon * F.col("lon_scale") * METRES_PER_DEGREE,
            delta_lat * METRES_PER_DEGREE,
        )

    radius_m = max_distance_m + MAX_SEGMENT_M / 2
    cells = get_nearby_cell_ids(
        interpolate("lat", 0.5), interpolate("lon", 0.5), radius_m, 2 * radius_m
    )
    indexed_segments = materialize(
        build_road_segments(stations).select(
            "*",
            F.cos(F.radians("start_lat")).alias("lon_scale"),
            F.explode(cells).alias("cell"),
        )
    )
    fraction = project_onto_segment(
        *to_metres(
            F.col("lat") - F.col("start_lat"), F.col("lon") - F.col("start_lon")
        ),
        *to_metres(F.col("step_lat"), F.col("step_lon")),
    )
    snapped_lat = interpolate("lat", F.col("share"))
    snapped_lon = interpolate("lon", F.col("share"))
    east_m, north_m = to_metres(F.col("lat") - snapped_lat, F.col("lon") - snapped_lon)
    road = F.struct(
        "station_no",
        "offset_m",
        "line",
        "loop_m",
        (F.col("start_m") + F.col("length_m") * F.col("share")).alias("along_m"),
        snapped_lat.alias("lat"),
        snapped_lon.alias("lon"),
    )
    return (
        positions.select("lat", "lon")
        .distinct()
        .withColumn("cell", get_cell_id("lat", "lon", 2 * radius_m))
        .join(indexed_segments, "cell")
        .withColumn("share", fraction)
        .withColumn("offset_m", F.sqrt(east_m**2 + north_m**2))
        .filter(F.col("offset_m") <= max_distance_m)
        .groupBy("lat", "lon", "station_no")
        .agg(F.min(road).alias("road"))
        .groupBy("lat", "lon")
        .agg(F.sort_array(F.collect_list("road")).alias("roads"))
    )


def _infer_missing_routes(stations: DataFrame) -> DataFrame:
    prev_routes, next_routes = (
        stations.select(F.col("station_no") + offset, "route_id").toDF(
            "station_no", "implied"
        )
        for offset in (1, -1)
    )
    inferred_routes = prev_routes.join(next_routes, ["station_no", "implied"])
    return stations.join(inferred_routes, "station_no", "left").withColumn(
        "route_id", F.coalesce("route_id", "implied")
    )
