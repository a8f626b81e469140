"""Tables with one row per key, maintained by upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.rows import (
    semi_join_null_safe,
    anti_join_on_keys,
    anti_join_stored,
)
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import (
    Table,
    conform_to_schema,
    partition_filter,
    cluster_for_write,
    collect_partition_values,
)

Combine = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A partitioned table, created if missing, whose rows are identified by ``keys``.

    The ``partition`` column is computed from ``partition_value``, which must be determined by the
    keys. Each write reads only the affected partitions. Transactional tables are updated with
    ``MERGE``. For plain file tables, insert-only partitions are appended to, and partitions with
    updates or deletes are rewritten.

    All writes are synchronous and safe to retry after a failure. Assumes a single writer.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        keys: Sequence[str],
        partition: str,
        partition_value: Column,
        file_order: Sequence[Column | str] = (),
    ):
        table.create(schema, partition)
        self.table = table
        self._keys = list(keys)
        self._partition = partition
        self._partition_value = partition_value
        self._file_order = list(file_order or keys)
        self._fields = table.read().schema
        self._may_be_empty = True

    def read(self) -> DataFrame:
        return self.table.read()

    def stored_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``df`` maps to."""
        with_partition_df = df.withColumn(self._partition, self._partition_value)
        return self._stored_in(
            collect_partition_values(with_partition_df, self._partition)
        )

    def append(self, df: DataFrame, stage: Stage | None = None) -> None:
        """Append rows with new keys, skipping any written by an earlier attempt at ``stage``."""
        df = self._conformed(df)
        if stage and stage.resumed:
            df = anti_join_stored(df, self.stored_beside(df), self._keys)
        self.table.append(cluster_for_write(df, self._partition, *self._file_order))

    def upsert(
        self, df: DataFrame, stage: Stage, combine: Combine | None = None
    ) -> None:
        """Upsert ``df``, which has one row per key, replacing existing rows with matching keys.

        If ``combine`` is given, matching rows are merged instead. It must reduce the existing and
        incoming row for each key to one, and leave an unmatched row unchanged.
        """
        is_first_load = self._is_first_load(stage)
        if stage.resumed or not is_first_load:
            df = stage.once(self._step("rows"), self._conformed(df))
        if is_first_load:
            self.append(df, stage)
        elif affected_partitions := collect_partition_values(df, self._partition):
            matched_df = semi_join_null_safe(
                self._stored_in(affected_partitions), df, self._keys
            )
            self._swap(
                stage.once(self._step("replaced"), matched_df), df, stage, combine
            )

    def exchange(self, old: DataFrame, new: DataFrame, stage: Stage) -> None:
        """Replace the existing rows ``old`` with ``new``. Rows in both are left unchanged.

        Both are read several times while the table changes, so they must come from ``stage``.
        """
        old = self._conformed(old)
        new = self._conformed(new)
        if old.isEmpty():
            self.append(new, stage)
        else:
            columns = self._fields.names
            self._swap(
                anti_join_on_keys(old, new, columns),
                anti_join_on_keys(new, old, columns),
                stage,
            )

    def _is_first_load(self, stage: Stage) -> bool:
        """Return whether the table was empty before this batch, so key lookups can be skipped."""
        may_be_empty, self._may_be_empty = self._may_be_empty, False
        if stage.resumed:
            return stage.was_noted(self._step("empty"))
        is_empty = may_be_empty and not self.table.has_rows()
        if is_empty:
            stage.note(self._step("empty"))
        return is_empty

    def _swap(
        self,
        old: DataFrame,
        new: DataFrame,
        stage: Stage,
        combine: Combine | None = None,
    ) -> None:
        changed_partitions = collect_partition_values(old, self._partition)
        in_changed_partition = partition_filter(
            new, self._partition, changed_partitions
        )
        if changed_partitions:
            upserts_df = new.filter(in_changed_partition)
            if combine:
                upserts_df = self._conformed(combine(old.unionByName(upserts_df)))
            if self.table.transactional:
                self._merge(
                    anti_join_on_keys(old, upserts_df, self._keys),
                    upserts_df,
                    changed_partitions,
                )
            else:
                unchanged_df = anti_join_on_keys(
                    self._stored_in(changed_partitions), old, self._keys
                )
                self._rewrite(
                    unchanged_df.unionByName(upserts_df), changed_partitions, stage
                )
        self.append(new.filter(~in_changed_partition), stage)

    def _merge(
        self, deletes_df: DataFrame, upserts_df: DataFrame, partitions: Sequence[str]
    ) -> None:
        changes_df = upserts_df.withColumn("_removed", F.lit(False)).unionByName(
            deletes_df.withColumn("_removed", F.lit(True))
        )
        target_name = self.table.name.rpartition(".")[2]
        dtype = self._fields[self._partition].dataType
        condition = F.col(f"{target_name}.{self._partition}").isin(
            [F.lit(value).cast(dtype) for value in partitions]
        )
        for key in self._keys:
            condition &= F.col(f"{target_name}.{key}").eqNullSafe(
                F.col(f"changes.{key}")
            )
        assignments = {name: F.col(f"changes.{name}") for name in self._fields.names}
        is_delete = F.col("changes._removed")
        merge = changes_df.alias("changes").mergeInto(self.table.name, condition)
        merge = merge.whenMatched(is_delete).delete().whenMatched().update(assignments)
        merge.whenNotMatched(~is_delete).insert(assignments).merge()

    def _rewrite(self, df: DataFrame, partitions: Sequence[str], stage: Stage) -> None:
        # Overwriting a partition is not atomic, so stage its complete new contents first.
        df = stage.once(self._step("partitions"), df)
        non_empty_partitions = collect_partition_values(df, self._partition)
        self.table.overwrite_partitions(
            cluster_for_write(df, self._partition, *self._file_order),
            self._partition,
            non_empty_partitions,
        )
        for value in sorted(set(partitions) - set(non_empty_partitions)):
            self.table.empty_partition(self._partition, value)

    def _stored_in(self, partitions: Sequence[str]) -> DataFrame:
        existing_df = self.read()
        return existing_df.filter(
            partition_filter(existing_df, self._partition, partitions)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.withColumn(self._partition, self._partition_value), self._fields
        )

    def _step(self, name: str) -> str:
        return f"{self.table.name}.{name}"
