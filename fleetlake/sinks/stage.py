"""Staging area that persists micro-batch results before any table is modified."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.scratch import StoragePath


class Stage:
    """Named results of one micro-batch, staged in directories whose paths start with ``prefix``.

    Spark retries a batch when a job stops part-way through it, and by then the tables may contain
    partial writes. Anything the batch derives from existing rows is therefore staged here first,
    and a retry resumes from that copy instead of double-counting the batch.
    """

    def __init__(self, spark: SparkSession, prefix: str, batch_no: int = 0):
        self.batch_no = batch_no
        self.attempt_id = uuid.uuid4().hex
        self._spark = spark
        self._earlier_attempts = StoragePath(spark, f"{prefix}-*").matches()
        self._folder = StoragePath(spark, f"{prefix}-{self.attempt_id}").create_folder()

    @property
    def resumed(self) -> bool:
        return bool(self._earlier_attempts)

    @property
    def earlier_attempt_ids(self) -> list[str]:
        return [
            attempt_dir.rpartition("-")[2] for attempt_dir in self._earlier_attempts
        ]

    def once(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` and read it back, reusing an earlier attempt's completed copy if any."""
        attempt_dir = self._attempt_that_noted(name)
        if attempt_dir is None:
            attempt_dir = str(self._folder)
            df.write.parquet(f"{attempt_dir}/{name}")
            self.note(name)
        return self._spark.read.schema(df.schema).parquet(f"{attempt_dir}/{name}")

    def note(self, name: str) -> None:
        """Write a marker file so that retries can detect that step ``name`` completed."""
        StoragePath(self._spark, f"{self._folder}/{name}.done").create_file()

    def was_noted(self, name: str) -> bool:
        """Return whether an earlier attempt completed step ``name``."""
        return self._attempt_that_noted(name) is not None

    def discard(self) -> None:
        """Delete this attempt's staging directory."""
        self._folder.discard()

    def _attempt_that_noted(self, name: str) -> str | None:
        for attempt_dir in self._earlier_attempts:
            if StoragePath(self._spark, f"{attempt_dir}/{name}.done").exists():
                return attempt_dir
        return None
