"""Business rules for event validation and incident classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, to_column
from fleetlake.functions.geo import position_key
from fleetlake.functions.numeric import is_finite
from fleetlake.schemas import MEASUREMENT_COLUMNS

# The labels stored in event_type, in order of precedence.
OFF_ROUTE = "OFF_ROUTE"
OVERSPEED = "OVERSPEED"
HARSH_BRAKE = "HARSH_BRAKE"
NORMAL = "NORMAL"

# A reported acceleration strictly below this is harsh braking.
HARSH_BRAKE_THRESHOLD = -3.0

INCIDENT_COUNTS = {
    "overspeed_count": OVERSPEED,
    "harsh_brake_count": HARSH_BRAKE,
    "off_route_count": OFF_ROUTE,
}

LAKE_REQUIRED_COLUMNS = ("event_id", "bus_id", "lat", "lon", "event_ts")
LAKE_VALIDATED_COLUMNS = (*LAKE_REQUIRED_COLUMNS, "speed_kmh")
LIVE_REQUIRED_COLUMNS = (
    "bus_id",
    "driver_id",
    "next_station",
    *MEASUREMENT_COLUMNS,
    "event_ts",
)


def lake_reject_reason() -> Column:
    """Return the first silver validation rule that a decoded event fails, or null if valid."""
    return _first_failed_rule(
        {
            **{name: F.col(name).isNull() for name in LAKE_REQUIRED_COLUMNS},
            "lat_range": ~F.col("lat").between(-90, 90),
            "lon_range": ~F.col("lon").between(-180, 180),
            "speed": F.col("speed_kmh").isNull() | (F.col("speed_kmh") < 0),
        }
    )


def live_reject_reason() -> Column:
    """Return why the live jobs reject a decoded event joined to its station, or null if valid.

    The live jobs require more fields than the lake but apply no range checks: an impossible
    position means the bus is off route, which is what these jobs are meant to detect.
    """
    return _first_failed_rule(
        {
            "payload": ~F.col("is_object"),
            **{name: F.col(name).isNull() for name in LIVE_REQUIRED_COLUMNS},
            "unknown_station": F.col("station_no").isNull(),
        }
    )


def is_moving() -> Column:
    return is_finite("speed_kmh") & (F.col("speed_kmh") > 0)


def is_harsh_brake(acceleration: ColumnOrName = "acceleration_ms2") -> Column:
    return to_column(acceleration) < HARSH_BRAKE_THRESHOLD


def event_type(route_keys: ColumnOrName, max_speed: ColumnOrName) -> Column:
    """Classify an event using its station's on-route position keys and speed limit."""
    speed = F.col("speed_kmh")
    return (
        F.when(~F.array_contains(route_keys, position_key()), OFF_ROUTE)
        .when((speed > to_column(max_speed)) & ~F.isnan(speed), OVERSPEED)
        .when(is_harsh_brake(), HARSH_BRAKE)
        .otherwise(NORMAL)
    )


def risk_level() -> Column:
    """Return LOW up to 80% of the speed limit, MEDIUM up to 100%, else HIGH; null if unknown."""
    speed = F.col("speed_kmh")
    limit = F.col("max_speed")
    level = (
        F.when(speed * 5 <= limit * 4, "LOW")
        .when(speed <= limit, "MEDIUM")
        .otherwise("HIGH")
    )
    return F.when(limit.isNotNull() & ~F.isnan(speed), level)


def has_event_type(label: str) -> Column:
    return F.col("event_type") == label


def label_counts() -> list[Column]:
    """Return aggregate expressions for ``total_events`` and a count per incident type."""
    incidents = [
        F.count_if(has_event_type(v)).alias(name) for name, v in INCIDENT_COUNTS.items()
    ]
    return [F.count("*").alias("total_events"), *incidents]


def summed_label_counts() -> list[Column]:
    """Return aggregate expressions that roll up ``label_counts`` from finer-grained groups."""
    return [F.sum(name).alias(name) for name in ("total_events", *INCIDENT_COUNTS)]


def _first_failed_rule(rules: Mapping[str, Column]) -> Column:
    return F.coalesce(*(F.when(failed, reason) for reason, failed in rules.items()))
