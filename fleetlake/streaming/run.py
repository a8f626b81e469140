"""Triggers, checkpointing and exactly-once micro-batch writes for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.errors import SetupError
from fleetlake.scratch import StoragePath
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table

PROGRESS_INTERVAL = "10 seconds"

BatchWriter = Callable[[DataFrame, Stage], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger mode for a streaming job.

    By default a job processes all available records and stops. With ``continuous`` set, it
    processes new records and checkpoints every ``PROGRESS_INTERVAL``. In both modes it resumes
    where the last run with the same checkpoint ended.
    """

    checkpoint: str
    continuous: bool = False

    def branch(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return StreamRun(f"{self.checkpoint}/{name}", self.continuous)

    def append_to(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a table, creating the table and its namespace if they are missing."""
        self.check_owns(table)
        table.create_namespace()
        writer = self._writer(stream_df).format(table.format).outputMode("append")
        if table.location:
            writer = writer.option(
                "path", str(StoragePath(table.spark, table.location))
            )
        return writer.toTable(table.name)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch. An exception fails the batch and the query."""
        batch_writer = _StagedBatchWriter(
            stream_df.sparkSession, f"{self.checkpoint}/staged", write_batch
        )
        return (
            self._writer(stream_df)
            .outputMode(output_mode)
            .foreachBatch(batch_writer)
            .start()
        )

    def check_owns(self, *tables: Table) -> None:
        """Raise ``SetupError`` if the checkpoint is new but any of the tables already has rows.

        Reprocessing the topic would double-count records in aggregates, and Spark's file sink
        would silently skip as many batches as it has already committed.
        """
        for table in tables:
            has_offsets = StoragePath(
                table.spark, f"{self.checkpoint}/offsets/*"
            ).matches()
            if not has_offsets and table.has_rows():
                raise SetupError(
                    f"{table.name} already holds rows but {self.checkpoint} is new; "
                    "resume from the table's own checkpoint or choose an empty table"
                )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.continuous:
            return writer.trigger(processingTime=PROGRESS_INTERVAL)
        return writer.trigger(availableNow=True)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        pending = list(queries)
        while pending:
            pending = [query for query in pending if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class _StagedBatchWriter:
    """A ``foreachBatch`` handler that gives each batch a ``Stage`` and skips committed batches."""

    def __init__(self, spark: SparkSession, folder: str, write_batch: BatchWriter):
        self._spark = spark
        self._folder = folder
        self._write = write_batch
        self._last_receipt: StoragePath | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = StoragePath(self._spark, f"{self._folder}/{batch_id}.applied")
        stage = Stage(self._spark, f"{self._folder}/{batch_id}", batch_id)
        if stage.resumed or commit_marker.exists():
            # A retry may reuse staged data, so force evaluation to keep streaming state up to date.
            batch_df.write.format("noop").mode("append").save()
        if not commit_marker.exists():
            self._write(batch_df, stage)
            commit_marker.create_file()
        stage.discard()
        if self._last_receipt:
            self._last_receipt.discard()
        self._last_receipt = commit_marker
