"""Serialize stored events back into vehicle messages for replay through the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.errors import SetupError
from fleetlake.operators.payloads import encode_message
from fleetlake.operators.rows import deduplicate_events
from fleetlake.schemas import EVENT_COLUMNS
from fleetlake.scratch import create_scratch_dir
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.sources.kafka import KafkaTopic


def to_replay_messages(events: DataFrame) -> DataFrame:
    """Encode each distinct event as a keyless message in ``value``, for text and Kafka sinks."""
    return deduplicate_events(events, *EVENT_COLUMNS[1:]).select(
        encode_message().alias("value")
    )


def export_messages(silver: Source, folder: str) -> None:
    """Write one message per line to ``folder``, which must not already exist."""
    to_replay_messages(silver.read()).write.text(folder)


def publish_messages(silver: Source, topic: KafkaTopic) -> None:
    """Publish the messages to a Kafka topic to replay the history through the streaming jobs."""
    if not isinstance(topic, KafkaTopic):
        raise SetupError(
            "messages can only be published to Kafka; export them to get files"
        )
    topic.publish(to_replay_messages(silver.read()))


def event_replay_export(spark: SparkSession, location: Location) -> DataFrame:
    """Export the replay messages and read them back with their event IDs and timestamps."""
    folder = f"{create_scratch_dir(spark)}/messages"
    export_messages(Dataset(spark, location).silver, folder)
    fields = F.json_tuple("value", "event_id", "timestamp", "ingestion_ts")
    return spark.read.text(folder).select(
        fields.alias("event_id", "timestamp_text", "ingestion_text"),
        F.col("value").alias("msg_value"),
    )
