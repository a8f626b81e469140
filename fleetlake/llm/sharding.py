"""Bin-pack indivisible groups of rows into shards using best-fit decreasing.

The algorithm is sequential, but groups of equal size are interchangeable. It therefore runs on a
histogram of group sizes to plan how many groups of each size go to each shard, and Spark then
applies that plan. Sizes are rounded up to 10 significant bits (by less than 0.2%), so the histogram
has fewer than 30,000 entries regardless of the number of groups.
"""

import bisect
import random
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numeric import floor_div
from fleetlake.scratch import materialize

_SIZE_BITS = 10
_RANK_BLOCK_SIZE = 1024


class Placement(NamedTuple):
    """Assigns the groups of this ``size`` with a rank in ``[first, end)`` to ``shard``."""

    size: int
    first: int
    end: int
    shard: int


def assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Rows in the same ``group`` get consecutive slots in one shard; null is a regular group key. A
    null or negative ``size`` counts as 0, and duplicate rows get separate slots. Existing ``shard``
    and ``slot`` columns are replaced, and all others pass through. Groups of equal size are placed
    in key order, and empty input returns no rows.

    Pass either ``capacity``, to use as few shards of that size as the heuristic can, or a number
    of ``shards``, to pack them at the minimum sufficient capacity and then rebalance them.
    A group that exceeds the capacity gets its own shard.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed_rows = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.struct(group.alias("key")).alias("group"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    group_sizes = keyed_rows.groupBy("group").agg(
        _round_up_size(F.sum("size")).alias("size")
    )
    ranked_groups = _with_rank(group_sizes, "size", "group")
    histogram = dict(ranked_groups.groupBy("size").count().collect())
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    if shards:
        placements = rebalance_shards(placements, shards)

    plan = df.sparkSession.createDataFrame(
        pd.DataFrame(placements, columns=Placement._fields),
        "size bigint, first bigint, end bigint, shard int",
    )
    # Bucket the range join by rank to bound its fan-out, even if one size fills a million shards.
    blocks = F.sequence(
        floor_div("first", _RANK_BLOCK_SIZE),
        floor_div(F.col("end") - 1, _RANK_BLOCK_SIZE),
    )
    group_shards = materialize(
        ranked_groups.withColumn("block", floor_div("rank", _RANK_BLOCK_SIZE))
        .join(
            materialize(plan.withColumn("block", F.explode(blocks))), ["size", "block"]
        )
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
        .select("group", "shard")
    )
    assigned = _with_rank(
        keyed_rows.join(group_shards, "group").drop("size"), "shard", "group"
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("rank"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Place each group, largest first, in the shard with the least free space that can hold it.

    That shard remains the best fit for groups of the same size until it runs out of space, so as
    many of them as fit are placed in one step.
    """
    placements = []
    open_shards = _Treap()
    num_shards = 0
    for size, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit = open_shards.pop_least_from((size, 0))
            free_space, shard = best_fit or (max(capacity, size), num_shards)
            num_shards += best_fit is None
            num_to_place = min(free_space // size, count - num_placed)
            placements.append(
                Placement(size, num_placed, num_placed + num_to_place, shard)
            )
            open_shards.add((free_space - num_to_place * size, shard))
            num_placed += num_to_place
    return placements


def find_min_capacity(histogram: dict[int, int], shards: int) -> int:
    """Binary search, to within 0.01%, for the minimum capacity that needs at most ``shards``."""
    low = 0
    high = 2 * sum(size * count for size, count in histogram.items()) // shards + 1
    while high - low > 1 + high // 10_000:
        mid = (low + high) // 2
        if all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, mid)
        ):
            high = mid
        else:
            low = mid
    return high


def rebalance_shards(placements: list[Placement], shards: int) -> list[Placement]:
    """Move groups until no shard exceeds the minimum load by more than its own smallest group.

    Best fit leaves all free space in the last shards: 41 equal groups use only 21 of 40 shards.
    """
    shard_runs = [[] for _ in range(shards)]
    for placement in placements:
        shard_runs[placement.shard].append(placement)
    totals = (
        sum(run.size * (run.end - run.first) for run in runs) for runs in shard_runs
    )
    loads = sorted(zip(totals, range(shards)))
    while len(loads) > 1:
        (min_load, target), (max_load, source) = loads[0], loads.pop()
        run = min(shard_runs[source], default=None)
        if run is None or max_load - min_load <= run.size:
            continue
        num_moved = min(
            run.end - run.first, max(1, (max_load - min_load) // (2 * run.size))
        )
        shard_runs[source].remove(run)
        shard_runs[target].append(run._replace(end=run.first + num_moved, shard=target))
        if run.first + num_moved < run.end:
            shard_runs[source].append(run._replace(first=run.first + num_moved))
        del loads[0]
        bisect.insort(loads, (min_load + num_moved * run.size, target))
        bisect.insort(loads, (max_load - num_moved * run.size, source))
    return [run for runs in shard_runs for run in runs]


def _round_up_size(size: Column) -> Column:
    size = F.greatest(size, F.lit(1))
    step = F.pow(2, F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))).cast(
        "bigint"
    )
    return size + F.pmod(-size, step)


def _with_rank(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add a consecutive, 0-based ``rank`` within each ``key``, which may span many partitions."""
    row_id = F.monotonically_increasing_id()
    sort_cols = key, order_by, "serial"
    numbered = materialize(
        materialize(df.withColumn("serial", row_id))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"serial": row_id, "part": F.spark_partition_id()})
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(key).orderBy("part")
    ) - F.col("rows")
    offsets = materialize(
        numbered.groupBy(key, "part")
        .agg(F.count("*").alias("rows"), F.min("serial").alias("least"))
        .select(key, "part", (preceding_rows - F.col("least")).alias("shift"))
    )
    rank = F.col("serial") + F.col("shift")
    return numbered.join(offsets, [key, "part"]).select(*df.columns, rank.alias("rank"))


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _Treap:
    """A binary search tree balanced by random priorities."""

    def __init__(self):
        self._root = None
        self._random = random.Random(0)

    def add(self, key: tuple[int, int]) -> None:
        left, right = self._split(self._root, key)
        self._root = self._join(
            self._join(left, _Node(key, self._random.random())), right
        )

    def pop_least_from(self, bound: tuple[int, int]) -> tuple[int, int] | None:
        """Remove and return the smallest key greater than or equal to ``bound``."""
        left, right = self._split(self._root, bound)
        key, right = self._pop_least(right) if right else (None, None)
        self._root = self._join(left, right)
        return key

    def _pop_least(self, node: _Node) -> tuple[tuple[int, int], _Node | None]:
        if node.left is None:
            return node.key, node.right
        key, node.left = self._pop_least(node.left)
        return key, node

    def _split(self, node: _Node | None, bound: tuple[int, int]) -> tuple:
        if node is None:
            return None, None
        if node.key < bound:
            node.right, right = self._split(node.right, bound)
            return node, right
        left, node.left = self._split(node.left, bound)
        return left, node

    def _join(self, left: _Node | None, right: _Node | None) -> _Node | None:
        if left is None or right is None:
            return left or right
        if left.priority > right.priority:
            left.right = self._join(left.right, right)
            return left
        right.left = self._join(left, right.left)
        return right
