"""Test that file-based upserts match MERGE and rewrite only the affected partitions."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from tests.compare import assert_same_rows

ROW_SCHEMA = "day int, name string, total bigint"


class JoinBasedMerge:
    """Emulate a table format's MERGE, which plain Spark lacks, with a join and an overwrite."""

    def __init__(self, source, table, condition):
        self._table = table
        self._spark = source.sparkSession
        self._target = self._spark.table(table)
        self._matched = self._target.join(source, condition)
        self._unmatched = source.join(self._target, condition, "left_anti")
        self._result = self._target.join(source, condition, "left_anti")

    def whenMatched(self, condition=True):
        self._chosen = self._matched.filter(F.lit(condition))
        self._matched = self._matched.filter(~F.lit(condition))
        return self

    def whenNotMatched(self, condition):
        self._chosen = self._unmatched.filter(condition)
        return self

    def delete(self):
        return self

    def update(self, assignments):
        updated_df = self._chosen.select(
            *(value.alias(name) for name, value in assignments.items())
        )
        self._result = self._result.unionByName(updated_df)
        return self

    insert = update

    def merge(self):
        merged_df = self._spark.createDataFrame(self._result.toArrow())
        merged_df.write.insertInto(self._table, overwrite=True)


class TotalsTable:
    """KeyedTable wrapper that creates a new Stage for each write."""

    def __init__(self, warehouse, batches_done=0):
        self._warehouse = warehouse
        self._batches = batches_done
        table = warehouse.table("state.totals")
        schema = f"{ROW_SCHEMA}, part int"
        self.keyed = KeyedTable(table, schema, ["day", "name"], "part", F.col("day"))

    def upsert(self, rows, combine=None):
        self.keyed.upsert(self._frame(rows), self._stage(), combine)

    def exchange(self, old, new):
        self.keyed.exchange(self._frame(old), self._frame(new), self._stage())

    def read(self):
        return self.keyed.read().drop("part")

    def _frame(self, rows):
        return self._warehouse.spark.createDataFrame(rows, ROW_SCHEMA)

    def _stage(self):
        self._batches += 1
        return Stage(
            self._warehouse.spark, self._warehouse.checkpoint(str(self._batches))
        )


def added_up(rows):
    return rows.groupBy("day", "name").agg(F.sum("total").alias("total"))


@pytest.mark.parametrize("through_merge", [False, True])
def test_keyed_table_upserts_combines_and_deletes_rows(
    spark, warehouse, monkeypatch, through_merge
):
    if through_merge:
        monkeypatch.setattr(Table, "transactional", True)
        monkeypatch.setattr(
            type(spark.range(0)), "mergeInto", lambda *args: JoinBasedMerge(*args)
        )
    totals = TotalsTable(warehouse)
    totals.upsert([(1, "a", 1), (1, None, 2), (2, "a", 3), (3, "a", 4)])
    totals.upsert([(1, "a", 10), (4, "a", 20)])
    totals.upsert([(1, None, 100), (1, "b", 200)], combine=added_up)
    totals.exchange(old=[(2, "a", 3), (3, "a", 4)], new=[(3, "a", 4), (5, "a", 3)])
    expected = [
        (1, "a", 10),
        (1, None, 102),
        (1, "b", 200),
        (3, "a", 4),
        (4, "a", 20),
        (5, "a", 3),
    ]
    assert_same_rows(totals.read(), expected)


def test_upsert_rewrites_only_partitions_with_updated_rows(warehouse):
    totals = TotalsTable(warehouse)
    totals.upsert([(1, "a", 1), (2, "a", 2), (3, "a", 3)])
    original_files = set(totals.read().inputFiles())
    totals.upsert([(1, "a", 10), (2, "b", 20)])
    preserved_partitions = {
        Path(file).parent.name
        for file in original_files & set(totals.read().inputFiles())
    }
    assert preserved_partitions == {"part=2", "part=3"}


def test_restart_recovers_partition_lost_during_overwrite(spark, tmp_path, monkeypatch):
    def fail_during_overwrite(*_):
        shutil.rmtree(tmp_path / "state/totals/part=1")
        raise OSError("made-up failure between dropping a partition and replacing it")

    warehouse = Warehouse(spark, str(tmp_path), prefix="swapped_")
    failed_writer = TotalsTable(warehouse)
    failed_writer.upsert([(1, "a", 1), (1, "b", 2), (2, "a", 3)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", fail_during_overwrite)
        failed_writer.upsert([(1, "a", 10)], combine=added_up)

    # Simulate a process restart: the files remain, but the table is no longer in the catalog.
    spark.sql(f"DROP TABLE {failed_writer.keyed.table.name}")
    restarted_writer = TotalsTable(warehouse, batches_done=1)
    restarted_writer.upsert([(1, "a", 10)], combine=added_up)
    restarted_writer.upsert([(1, "b", 20)], combine=added_up)
    assert_same_rows(restarted_writer.read(), [(1, "a", 11), (1, "b", 22), (2, "a", 3)])
