"""Data sources: the message topic, Parquet directories and route documents."""

from typing import Protocol

from pyspark.sql import DataFrame


class Source(Protocol):
    """A batch source, such as a catalog table, a Parquet directory or a topic."""

    def read(self) -> DataFrame: ...


class Topic(Protocol):
    """A streaming source of ``schemas.TOPIC_RECORD_SCHEMA`` rows, starting from the earliest."""

    def stream(self) -> DataFrame: ...
