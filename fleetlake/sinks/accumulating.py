"""Keyed tables updated in every batch, with write cost proportional to batch, not partition, size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.rows import (
    semi_join_null_safe,
    anti_join_stored,
    get_time_range,
)
from fleetlake.scratch import StoragePath
from fleetlake.sinks.keyed import Combine, KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, collect_partition_values

# With a batch every 10 seconds, an hourly partition reaches this many appends near the hour's end.
FOLD_AFTER_APPENDS = 300
FOLD_CHECK_BATCHES = 30

# Spark names output files part-TASK-UUID..., and all files from one write share the UUID.
_UUID_LENGTH = 36


class AccumulatingTable(KeyedTable):
    """A table that uses ``combine`` to aggregate all rows ever added for a key into one.

    ``combine`` must return the same result for partial aggregates as for the underlying rows. A
    transactional table applies it on every write. Plain files do not support row updates, so they
    use merge-on-read: batches are appended and readers apply ``combine``. Partitions with many
    appends are compacted to keep the file count low.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        keys: Sequence[str],
        partition: str,
        partition_value: Column,
        combine: Combine,
        file_order: Sequence[Column | str] = (),
    ):
        schema = f"{schema}, attempt_id string"
        super().__init__(table, schema, keys, partition, partition_value, file_order)
        self._combine = combine

    def add(self, df: DataFrame, stage: Stage) -> None:
        """Upsert ``df``, which has one row per key, by combining it with the existing rows."""
        if self.table.transactional:
            self.upsert(df, stage, self._combine)
            return
        df = self._conformed(df.withColumn("attempt_id", F.lit(stage.attempt_id)))
        if not stage.was_noted(self._step("appended")):
            self.append(self._not_yet_added(df, stage) if stage.resumed else df)
            stage.note(self._step("appended"))
        if (stage.batch_no + 1) % FOLD_CHECK_BATCHES == 0:
            self._fold(collect_partition_values(df, self._partition), stage)

    def current(self, df: DataFrame, time: str) -> DataFrame:
        """Return the combined row per key in ``df``, reading only its range of the ``time`` key."""
        in_range_df = self.stored_beside(df).filter(
            F.col(time).between(*get_time_range(df, time))
        )
        return self._combine(semi_join_null_safe(in_range_df, df, self._keys))

    def _not_yet_added(self, df: DataFrame, stage: Stage) -> DataFrame:
        written_df = self.stored_beside(df).filter(
            F.col("attempt_id").isin(stage.earlier_attempt_ids)
        )
        return anti_join_stored(df, written_df, self._keys)

    def _fold(self, partitions: Sequence[str], stage: Stage) -> None:
        to_compact = [
            value
            for value in partitions
            if self._appends_to(value) >= FOLD_AFTER_APPENDS
        ]
        if to_compact or stage.was_noted(self._step("partitions")):
            self._rewrite(
                self._conformed(self._combine(self._stored_in(to_compact))),
                to_compact,
                stage,
            )

    def _appends_to(self, value: str) -> int:
        pattern = f"{self.table.location}/{self._partition}={value}/part-*"
        files = StoragePath(self.table.spark, pattern).matches()
        return len(
            {file.rpartition("/")[2].split("-", 2)[2][:_UUID_LENGTH] for file in files}
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        if "attempt_id" not in df.columns:
            df = df.withColumn("attempt_id", F.lit(None))
        return super()._conformed(df)
