"""Parquet sources with explicit schemas: plain tables and topic archives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import TOPIC_RECORD_SCHEMA
from fleetlake.scratch import StoragePath

# Spark's minimum input split size. Parsing benefits from much smaller tasks.
_MIN_SPLIT_BYTES = 4 * 2**20
_PARSE_TASK_BYTES = 2**19


@dataclass(frozen=True)
class ParquetSource:
    """A batch source backed by a Parquet file or directory."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class TopicArchive:
    """Topic records archived in a Parquet file or directory, usable in place of the live topic.

    Each micro-batch reads up to ``files_per_batch`` files, or all unprocessed files if unset.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self._spread(
            self.spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self.path)
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not StoragePath(self.spark, self.path).file_size():
            return reader.parquet(self.path)
        # File streams require a directory or glob, so match a single file with a glob pattern.
        parent, separator, filename = self.path.rpartition("/")
        return self._spread(reader.parquet(f"{parent}{separator}{{{filename}}}"))

    def _spread(self, records: DataFrame) -> DataFrame:
        return repartition_small_file(records, self.path, "msg_offset")


def repartition_small_file(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition data from a single file that is too small for Spark to split across all cores."""
    spark = df.sparkSession
    size_bytes = StoragePath(spark, path).file_size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _PARSE_TASK_BYTES
    )
    if num_partitions > 2 * max(1, size_bytes // _MIN_SPLIT_BYTES):
        return df.repartition(num_partitions, key)
    return df
