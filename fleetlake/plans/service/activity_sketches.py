"""Approximate distinct counts of events, buses and drivers for any dates, from stored sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.functions.clock import utc_date
from fleetlake.operators.stations import join_stations
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_SKETCH_COLUMNS = {"events": "event_id", "buses": "bus_id", "drivers": "driver_id"}


def build_daily_sketches(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute a row count and HLL sketches of event, bus and driver IDs per route and day."""
    return (
        join_stations(events, stations, "route_id")
        .filter(F.col("route_id").isNotNull())
        .groupBy("route_id", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(id_col, HLL_LG_CONFIG_K).alias(name)
                for name, id_col in _SKETCH_COLUMNS.items()
            ),
        )
    )


def store_sketches(silver: Source, stations: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with daily sketches built from the event history in ``silver``."""
    target.replace(build_daily_sketches(silver.read(), stations))


def estimate_activity(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge any subset of ``build_daily_sketches`` rows by ``keys`` to estimate distinct counts."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    ]
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def approx_active_fleet(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate distinct events, buses and drivers per route, by day and across all days."""
    dataset = Dataset(spark, location)
    table = Warehouse.temporary(spark).table(names.ACTIVITY_SKETCHES)
    store_sketches(dataset.silver, dataset.stations, table)
    sketches = table.read()
    return estimate_activity(sketches, "route_id", "event_date").unionByName(
        estimate_activity(sketches, "route_id"), allowMissingColumns=True
    )
