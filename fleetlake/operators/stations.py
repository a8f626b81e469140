"""Station table transformations and the lookup join used to label events.

These joins use no broadcast hints. Spark broadcasts the station side while its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``, and uses a skew-aware shuffle join beyond that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.geo import position_key


def station_points() -> Column:
    """Return a station's location followed by its approach points, in their listed order."""
    location = F.array(F.struct("lat", "lon"))
    return F.coalesce(F.concat(location, "previous"), location)


def on_route_position_keys() -> Column:
    """Return the position keys considered on route for a station."""
    valid_points = F.filter(
        station_points(), lambda p: p["lat"].isNotNull() & p["lon"].isNotNull()
    )
    return F.transform(
        valid_points, lambda point: position_key(point["lat"], point["lon"])
    )


def explode_station_points(stations: DataFrame) -> DataFrame:
    """Explode to ``station_no``, ``point_no``, ``point_lat`` and ``point_lon``, dropping nulls."""
    points = stations.select(
        "station_no", F.posexplode(station_points()).alias("point_no", "point")
    )
    return points.select(
        "station_no",
        "point_no",
        F.col("point.lat").alias("point_lat"),
        F.col("point.lon").alias("point_lon"),
    ).dropna()


def add_stop_numbers(stations: DataFrame) -> DataFrame:
    """Add each station's zero-based ``stop_no`` on its route, and the route's ``stop_count``.

    Both are null for a station without a route.
    """
    route_window = Window.partitionBy("route_id")
    has_route = F.col("route_id").isNotNull()
    return stations.withColumns(
        {
            "stop_no": F.when(
                has_route, F.row_number().over(route_window.orderBy("station_no")) - 1
            ),
            "stop_count": F.when(
                has_route, F.count("*").over(route_window).cast("int")
            ),
        }
    )


def join_stations(
    events: DataFrame, stations: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Join events to stations on ``next_station``, adding ``station_no`` and the given columns."""
    lookup = stations.select("station_no", *columns)
    return events.join(lookup, F.col("next_station") == F.col("station_no"), how)


def label_events(
    events: DataFrame, stations: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add ``event_type`` and the station's number, route, zone and speed limit.

    Events with no matching station are dropped, or kept with nulls if ``keep_unknown`` is set.
    Supports batch and streaming DataFrames.
    """
    joined = join_stations(
        events,
        stations,
        "route_id",
        "zone_id",
        "max_speed",
        on_route_position_keys().alias("route_keys"),
        how="left" if keep_unknown else "inner",
    )
    label = F.when(
        F.col("station_no").isNotNull(), rules.event_type("route_keys", "max_speed")
    )
    return joined.withColumn("event_type", label).drop("route_keys")
