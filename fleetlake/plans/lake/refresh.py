"""End-to-end refresh of the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake import names
from fleetlake.plans.lake.bronze import start_bronze
from fleetlake.plans.lake.gold import rebuild_gold
from fleetlake.plans.lake.silver import rebuild_silver
from fleetlake.sinks.tables import Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries


def refresh_lake(topic: Topic, stations: DataFrame, warehouse: Warehouse) -> None:
    """Append new topic records to bronze, then rebuild silver from bronze and gold from silver.

    Each layer reads only the persisted upstream layer, so rerunning is enough to recover from an
    interruption at any point.
    """
    bronze, silver, gold = map(
        warehouse.table, (names.BRONZE, names.SILVER, names.GOLD)
    )
    await_queries(
        start_bronze(topic, bronze, StreamRun(warehouse.checkpoint("bronze")))
    )
    rebuild_silver(bronze, silver)
    rebuild_gold(silver, stations, gold)


def lake_refresh(spark: SparkSession, location: Location) -> DataFrame:
    """Process the topic through bronze, silver and gold, and return the gold table."""
    data = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    refresh_lake(data.topic, data.stations, warehouse)
    return warehouse.table(names.GOLD).read()
