"""Bronze layer: all raw topic records, kept beyond the topic's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.jsontext import decode_utf8_or_hex
from fleetlake.schemas import RECORD_KEY
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Decode record keys and values to strings, without parsing, validating or filtering."""
    decoded_columns = [
        decode_utf8_or_hex(name).alias(name) for name in ("msg_key", "msg_value")
    ]
    return records.select(*decoded_columns, "topic", *RECORD_KEY, "msg_ts")


def start_bronze(topic: Topic, target: Table, run: StreamRun) -> StreamingQuery:
    """Append each new topic record to ``target`` exactly once, resuming from the run's checkpoint."""
    return run.append_to(target, to_bronze_rows(topic.stream()))


def bronze_ingest(spark: SparkSession, location: Location) -> DataFrame:
    """Ingest all available topic records and return the bronze table."""
    warehouse = Warehouse.temporary(spark)
    bronze = warehouse.table(names.BRONZE)
    run = StreamRun(warehouse.checkpoint("bronze"))
    await_queries(start_bronze(Dataset(spark, location).topic, bronze, run))
    return bronze.read()
