"""Coordinates, distances and spatial grids for running proximity searches as equi-joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, to_column
from fleetlake.functions.numeric import floor_div

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def to_microdegrees(degrees: ColumnOrName) -> Column:
    """Convert to integer microdegrees, rounding half away from zero; null for NaN or huge values.

    Positions are matched on these integers, never on doubles.
    """
    degrees = to_column(degrees)
    rounded = (degrees * 1e6 + F.signum(degrees) * 0.5).cast("bigint")
    return F.when(F.abs(degrees) < 1e12, rounded)


def position_key(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Build a key that matches two positions if and only if they agree to 6 decimal places."""
    return F.struct(
        to_microdegrees(lat).alias("lat_e6"), to_microdegrees(lon).alias("lon_e6")
    )


def rounded_position() -> dict[str, Column]:
    """Round ``lat`` and ``lon`` for the serving tables, exactly as they are for matching."""
    return {
        axis: F.coalesce(to_microdegrees(axis) / 1e6, F.col(axis))
        for axis in ("lat", "lon")
    }


def grid_cell(size_e6: int) -> dict[str, Column]:
    """Return ``cell_y`` and ``cell_x`` of the row's position, given a cell size in microdegrees."""
    return {
        "cell_y": floor_div(to_microdegrees("lat"), size_e6),
        "cell_x": floor_div(to_microdegrees("lon"), size_e6),
    }


def haversine(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine (0 to 1), a cheaper, monotonic proxy for comparing distances."""
    sin_half_dlat = F.sin(F.radians(to_column(lat_b) - to_column(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(to_column(lon_b) - to_column(lon_a)) / 2)
    return (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )


def haversine_to_metres(haversine_value: Column) -> Column:
    """Convert a ``haversine`` value to a great-circle distance in metres."""
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine_value)), F.pi() / 2) * (2 * EARTH_RADIUS_M)


def great_circle_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    return haversine_to_metres(haversine(lat_a, lon_a, lat_b, lon_b))


def to_ecef_m(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Return ECEF x, y and z in metres, which are continuous across the poles and the date line."""
    lat, lon = F.radians(lat), F.radians(lon)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [axis * EARTH_RADIUS_M for axis in axes]


def project_onto_segment(x: Column, y: Column, end_x: Column, end_y: Column) -> Column:
    """Project a point onto a 2D segment from the origin; return the fraction (0 to 1) along it."""
    fraction = F.try_divide(x * end_x + y * end_y, end_x * end_x + end_y * end_y)
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
