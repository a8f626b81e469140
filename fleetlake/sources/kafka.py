"""Kafka topic access. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import TOPIC_NAME

# Maps Kafka connector columns to the column names used in this package.
_RECORD_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "timestamp": "msg_ts",
    "key": "msg_key",
    "value": "msg_value",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic read from the earliest offset. Job checkpoints track offsets, not a consumer group.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def read(self) -> DataFrame:
        return as_topic_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self) -> DataFrame:
        return as_topic_records(
            self.spark.readStream.load(format="kafka", **self.reader_options())
        )

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` without a key. Task retries can produce duplicates."""
        messages.select("value").write.save(format="kafka", **self.writer_options())


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Select and rename Kafka connector columns to match ``schemas.TOPIC_RECORD_SCHEMA``."""
    return messages.select(
        *(F.col(old).alias(new) for old, new in _RECORD_COLUMNS.items())
    )
