"""Store the active station list and audit it for data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.errors import SetupError
from fleetlake.functions.rules import OFF_ROUTE, has_event_type
from fleetlake.operators.stations import label_events, on_route_position_keys
from fleetlake.sinks.tables import Table
from fleetlake.sources.dataset import Dataset, Location

# Minimum sample size for an off-route majority to indicate a problem with the station.
MIN_AUDIT_READINGS = 20


def store_stations(stations: DataFrame, target: Table) -> None:
    """Validate the station list and overwrite ``target`` with it.

    Raises ``SetupError`` if the list is empty or has duplicate or null station numbers, since
    joining to it would drop or duplicate events.
    """
    row_count, distinct_count = stations.agg(
        F.count("*"), F.count_distinct("station_no")
    ).first()
    if not row_count or distinct_count < row_count:
        raise SetupError(
            f"the list has {row_count} stations but {distinct_count} distinct station numbers"
        )
    target.replace(stations)


def audit_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per station and ``problem``, with counts of the affected readings.

    The list is edited manually, and errors silently mislabel events from every passing bus: a
    missing limit hides speeding, and a missing point causes false off-route incidents. The counts
    include duplicates and help prioritise fixes.
    """
    station_counts = (
        label_events(events, stations)
        .groupBy("station_no")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(has_event_type(OFF_ROUTE)).alias("off_route_count"),
        )
    )
    keys = F.col("keys")
    reading_count = F.col("reading_count")
    off_route_count = F.col("off_route_count")
    checks = {
        "no_position": F.col("lat").isNull() | F.col("lon").isNull(),
        "no_limit": F.col("max_speed").isNull(),
        "no_route": F.col("route_id").isNull(),
        "no_approach": F.coalesce(F.array_size("previous"), F.lit(0)) == 0,
        "incomplete_point": F.exists(
            "previous", lambda p: p["lat"].isNull() | p["lon"].isNull()
        ),
        "repeated_point": F.array_size(F.array_distinct(keys)) < F.array_size(keys),
        "shared_point": F.col("shares_a_point"),
        "zone_spelling": F.col("spellings") > 1,
        "no_traffic": reading_count == 0,
        "mostly_off_route": (reading_count >= MIN_AUDIT_READINGS)
        & (off_route_count * 2 > reading_count),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )

    normalised_zone = F.lower(F.regexp_replace("zone_id", r"\s", ""))
    enriched = stations.withColumns(
        {"keys": on_route_position_keys(), "zone": normalised_zone}
    )
    spelling_counts = enriched.groupBy("zone").agg(
        F.count_distinct("zone_id").alias("spellings")
    )
    return (
        enriched.join(station_counts, "station_no", "left")
        .fillna(0, ["reading_count", "off_route_count"])
        .join(_find_stations_with_shared_points(enriched), "station_no", "left")
        .join(spelling_counts, "zone", "left")
        .select(
            "station_no",
            "name",
            F.explode(problems).alias("problem"),
            reading_count,
            off_route_count,
        )
    )


def station_list_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report data quality issues in the station list, with counts of the affected readings."""
    data = Dataset(spark, location)
    return audit_stations(data.events, data.stations)


def _find_stations_with_shared_points(stations: DataFrame) -> DataFrame:
    points = stations.select(
        "station_no", F.explode(F.array_distinct("keys")).alias("key")
    )
    shared_keys = points.groupBy("key").count().filter(F.col("count") > 1)
    return (
        points.join(shared_keys, "key", "left_semi")
        .select("station_no", F.lit(True).alias("shares_a_point"))
        .distinct()
    )
