"""Near-miss detection: harsh-brake events with another bus nearby.

A larger fleet means denser traffic on the same streets, so joining each brake event to every event
in range would scale quadratically. For dense data, two optimizations avoid this without changing
the result. Events at the same coordinates are pruned to the few that could be selected, and the
search starts with a small radius that expands only for brake events that are still unmatched.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, add_seconds, seconds_between
from fleetlake.functions.geo import great_circle_m
from fleetlake.functions.rules import is_harsh_brake
from fleetlake.operators.proximity import (
    TIE_TOLERANCE_M,
    get_cell_id,
    get_nearby_cell_ids,
    select_nearest,
)
from fleetlake.operators.rows import deduplicate_events
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

NEAR_M = 50
NEAR_SECONDS = 5
CANDIDATES_PER_CELL = 128

# A brake event's time window is one block long: a suffix of one block plus a prefix of the next.
_BLOCK_SECONDS = 2 * NEAR_SECONDS
_CELL_RADII = 4
_RADIUS_GROWTH_FACTOR = 8


def find_near_misses(
    events: DataFrame, occupancy_threshold: int = CANDIDATES_PER_CELL
) -> DataFrame:
    """Match each harsh-brake event to the nearest event of another bus within 5 seconds and 50 m.

    ``occupancy_threshold`` is the number of events per cell above which pruning and a multi-pass
    search are worth their cost. It has no effect on the result.
    """
    columns = ("bus_id", "event_ts", "lat", "lon")
    brakes = deduplicate_events(events.filter(is_harsh_brake()), *columns)
    candidates = _as_candidates(events.select("event_id", *columns))
    if _measure_cell_occupancy(candidates).usual <= occupancy_threshold:
        return _find_nearest_within_radius(brakes, candidates, NEAR_M)

    candidates = materialize(
        _as_candidates(_prune_candidates(events.select("event_id", *columns)))
    )
    matches_by_pass = []
    for radius_m in _narrower_radii(candidates, occupancy_threshold):
        brakes = materialize(brakes)
        # A neighbour at the edge of the radius could tie with one just outside it.
        matches = _find_nearest_within_radius(brakes, candidates, radius_m).filter(
            F.col("distance_m") + TIE_TOLERANCE_M <= radius_m
        )
        matches_by_pass.append(materialize(matches))
        brakes = brakes.join(matches_by_pass[-1], "event_id", "left_anti")
    return reduce(
        DataFrame.unionByName,
        matches_by_pass,
        _find_nearest_within_radius(brakes, candidates, NEAR_M),
    )


def near_miss_candidates(spark: SparkSession, location: Location) -> DataFrame:
    """Return harsh-brake events that occurred with another bus nearby."""
    return find_near_misses(Dataset(spark, location).events)


def _prune_candidates(events: DataFrame) -> DataFrame:
    """Among events at the same coordinates, keep those that could be a brake event's best match.

    These are equidistant from any brake event, so the lowest event ID from another bus breaks the
    tie. Within a prefix or suffix of a block, that is either the lowest ID overall or the lowest
    of the runner-up bus. With random IDs, only O(log n) events ever hold either rank. Repeated
    readings from a device with a stuck position and clock are deduplicated to their lowest ID
    before sorting.
    """
    position_window = Window.partitionBy("lat", "lon", "block")
    readings = events.groupBy("bus_id", "event_ts", "lat", "lon")
    flagged = readings.agg(F.min("event_id").alias("event_id")).withColumns(
        {"block": period_index("event_ts", _BLOCK_SECONDS), "contends": F.lit(False)}
    )
    event_id = F.col("event_id")
    prior_min = F.col("leader")
    for direction in (F.asc, F.desc):
        ordered_window = position_window.orderBy(direction("event_ts"), "event_id")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # If the prior minimum is from another bus, the greater ID is a candidate for runner-up.
        runner_up_id = F.when(
            F.col("bus_id") != prior_min["bus_id"],
            F.greatest(event_id, prior_min["event_id"]),
        )
        is_new_min = prior_min.isNull() | (event_id < prior_min["event_id"])
        is_runner_up = event_id.eqNullSafe(F.min(runner_up_id).over(running_window))
        flagged = flagged.withColumn(
            "leader", F.min(F.struct("event_id", "bus_id")).over(preceding_window)
        )
        flagged = flagged.withColumn(
            "contends", F.col("contends") | is_new_min | is_runner_up
        )
    return flagged.filter("contends").select(*events.columns)


def _as_candidates(events: DataFrame) -> DataFrame:
    prefixed_columns = [F.col(name).alias(f"other_{name}") for name in events.columns]
    return events.select(
        period_index("event_ts", _BLOCK_SECONDS).alias("block"), *prefixed_columns
    )


def _measure_cell_occupancy(candidates: DataFrame) -> Row:
    """Return the size-weighted mean (``usual``) and max (``fullest``) count per cell and block."""
    cell = get_cell_id("other_lat", "other_lon", NEAR_M * _CELL_RADII)
    occupancy = F.col("count").cast("double")
    return (
        candidates.groupBy("block", cell)
        .count()
        .agg(
            F.zeroifnull(F.sum(occupancy * occupancy) / F.sum(occupancy)).alias(
                "usual"
            ),
            F.zeroifnull(F.max(occupancy)).alias("fullest"),
        )
        .first()
    )


def _narrower_radii(candidates: DataFrame, occupancy_threshold: int) -> list[float]:
    """Return ascending radii to try before ``NEAR_M``; empty if no cell exceeds the threshold."""
    num_passes = math.ceil(
        math.log(
            max(_measure_cell_occupancy(candidates).fullest / occupancy_threshold, 1),
            _RADIUS_GROWTH_FACTOR,
        )
    )
    return [NEAR_M / _RADIUS_GROWTH_FACTOR**step for step in range(num_passes, 0, -1)]


def _find_nearest_within_radius(
    brakes: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    cell_m = radius_m * _CELL_RADII
    first_block = period_index(add_seconds("event_ts", -NEAR_SECONDS), _BLOCK_SECONDS)
    probes = brakes.withColumn(
        "cell", F.explode(get_nearby_cell_ids("lat", "lon", radius_m, cell_m))
    ).withColumn("block", F.explode(F.array(first_block, first_block + 1)))
    binned_candidates = candidates.withColumn(
        "cell", get_cell_id("other_lat", "other_lon", cell_m)
    )
    neighbours = (
        probes.join(binned_candidates, ["block", "cell"])
        .filter(F.col("bus_id") != F.col("other_bus_id"))
        .filter(F.abs(seconds_between("event_ts", "other_event_ts")) <= NEAR_SECONDS)
        .withColumn(
            "distance_m", great_circle_m("lat", "lon", "other_lat", "other_lon")
        )
        .filter(F.col("distance_m") <= radius_m)
        .select(
            "event_id",
            "bus_id",
            "event_ts",
            "other_event_id",
            "other_bus_id",
            "distance_m",
        )
    )
    return select_nearest(neighbours, "event_id", tie_break="other_event_id")
