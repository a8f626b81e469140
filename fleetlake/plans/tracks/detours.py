"""Detect areas where buses repeatedly leave their route, such as around roadworks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell
from fleetlake.functions.numeric import floor_div
from fleetlake.operators.graphs import connected_components
from fleetlake.plans.network.positions import with_route_distance
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

DETOUR_THRESHOLD_M = 100
CELL_SIZE_E6 = 1000
MIN_DENSE_CELL_EVENTS = 3

# Cell IDs are row-major. The stride exceeds the full longitude range so the grid cannot wrap.
_ROW_STRIDE = 1_000_000
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def find_detour_areas(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Find connected components of grid cells that each contain several off-route events.

    Cells are adjacent if they share a side or corner. An area's key is its minimum (row, column).
    """
    route_distances = with_route_distance(events, stations, "bus_id")
    cell = grid_cell(CELL_SIZE_E6)
    cell_bus_totals = materialize(
        route_distances.filter(
            F.col("distance_m").isNull() | (F.col("distance_m") > DETOUR_THRESHOLD_M)
        )
        .groupBy(
            (cell["cell_y"] * _ROW_STRIDE + cell["cell_x"]).alias("node"), "bus_id"
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
    )
    dense_cells = (
        cell_bus_totals.groupBy("node")
        .agg(F.sum("events").alias("events"))
        .filter(F.col("events") >= MIN_DENSE_CELL_EVENTS)
        .select("node")
    )
    # Add a self-loop to every cell so that an isolated cell also forms a component.
    targets = F.array(
        *(F.col("node") + offset for offset in [0, *_FORWARD_NEIGHBOUR_OFFSETS])
    )
    edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(targets).alias("target")
    ).join(dense_cells.toDF("target"), "target", "left_semi")
    cell_y = floor_div(F.col("component") + _ROW_STRIDE // 2, _ROW_STRIDE)
    return (
        cell_bus_totals.join(connected_components(edges), "node")
        .groupBy(
            cell_y.alias("cell_y"),
            (F.col("component") - cell_y * _ROW_STRIDE).alias("cell_x"),
        )
        .agg(
            F.count_distinct("node").alias("cell_count"),
            F.sum("events").alias("event_count"),
            F.count_distinct("bus_id").alias("bus_count"),
            (F.sum("lat") / F.sum("events")).alias("centre_lat"),
            (F.sum("lon") / F.sum("events")).alias("centre_lon"),
        )
    )


def detour_areas(spark: SparkSession, location: Location) -> DataFrame:
    """Return the connected areas in which buses repeatedly leave their route."""
    dataset = Dataset(spark, location)
    return find_detour_areas(dataset.events, dataset.stations)
