"""Proximity search using an equi-join on grid cells.

Cells are cubes in earth-centred (ECEF) space, so they are uniform in size and need no special
handling at the poles or the date line. A chord is never longer than its arc, so the cubes around
a position contain every point within the great-circle radius.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, let
from fleetlake.functions.geo import to_ecef_m
from fleetlake.operators.rows import first_per_key

# Distances within this tolerance are treated as equal, to allow for floating-point error.
TIE_TOLERANCE_M = 1e-6


def get_cell_id(lat: ColumnOrName, lon: ColumnOrName, cell_size_m: float) -> Column:
    """Return the grid cell id for a position. Hash collisions only add extra candidates."""
    return F.xxhash64(*(F.floor(coord / cell_size_m) for coord in to_ecef_m(lat, lon)))


def get_nearby_cell_ids(
    lat: ColumnOrName, lon: ColumnOrName, radius_m: float, cell_size_m: float
) -> Column:
    """Return the ids of the one to eight cells that cover ``radius_m`` around a position."""
    if cell_size_m < 2 * radius_m:
        raise ValueError("a cell must be at least as wide as the search")

    def get_corner_cell_ids(centre: Column) -> Column:
        bounds = [
            [
                F.floor((centre[axis] + offset) / cell_size_m)
                for offset in (-radius_m, radius_m)
            ]
            for axis in range(3)
        ]
        return F.array_distinct(
            F.array(*(F.xxhash64(*c) for c in itertools.product(*bounds)))
        )

    return let(F.array(*to_ecef_m(lat, lon)), get_corner_cell_ids)


def select_nearest(candidates: DataFrame, key: str, tie_break: str) -> DataFrame:
    """Return the candidate with the smallest ``distance_m`` for each key.

    Ties within ``TIE_TOLERANCE_M`` are resolved by the smallest ``tie_break``. A key's only
    candidate is kept even if its distance is null.
    """
    min_distance = F.min("distance_m").over(Window.partitionBy(key))
    flagged = candidates.withColumn(
        "_farther", F.col("distance_m") > min_distance + TIE_TOLERANCE_M
    )
    return first_per_key(flagged, [key], ["_farther", tie_break]).drop("_farther")
