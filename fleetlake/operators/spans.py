"""Aggregate samples over fixed-length time windows without a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import MICROS_PER_SECOND
from fleetlake.functions.numeric import floor_div
from fleetlake.operators.ordered import Aggregate

BEFORE = "before"
AFTER = "after"


def aggregate_around_anchors(
    df: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    seconds: int,
    is_anchor: Column,
    is_sample: Column,
    measures: Mapping[str, tuple[Aggregate, str]],
    carry: Sequence[str] = (),
    sides: Sequence[str] = (BEFORE, AFTER),
) -> DataFrame:
    """Aggregate each key's sample rows within ``seconds`` before and after each anchor row.

    Returns ``keys``, ``time`` and the ``carry`` columns, which together must identify an anchor,
    plus ``<side>_count`` and a ``<side>_<name>`` for each of ``measures``. A measure pairs
    ``F.min``, ``F.max`` or ``F.sum`` with its input column. Each window includes its outer bound
    and excludes the anchor's timestamp.

    A range join or sliding frame costs O(anchors * samples), which is quadratic for a hot key.
    With time bucketed into blocks of the window length, every window is the tail of one block plus
    the head of the next, and one running aggregate in each direction computes all tails and heads.
    """
    width = seconds * MICROS_PER_SECOND
    ts_micros = F.unix_micros(time)
    window_starts = {BEFORE: ts_micros - width, AFTER: ts_micros + 1}

    markers = [F.when(is_sample, _timeline_marker(ts_micros))]
    for side in sides:
        start = window_starts[side]
        crosses_boundary = F.pmod(start, F.lit(width)) > 0
        markers.append(F.when(is_anchor, _timeline_marker(start, side, is_tail=True)))
        markers.append(
            F.when(
                is_anchor & crosses_boundary,
                _timeline_marker(start + (width - 1), side),
            )
        )

    is_probe = F.col("_side").isNotNull()
    is_tail = F.col("_is_tail")
    aggregates = {
        "count": F.sum,
        **{name: measure[0] for name, measure in measures.items()},
    }
    timeline = (
        df.select("*", F.inline(F.array(*markers)))
        .filter(F.col("_at").isNotNull())
        .select(
            *keys,
            "_at",
            "_side",
            "_is_tail",
            F.when(is_probe, F.struct(time, *carry)).alias("_anchor"),
            (~is_probe).cast("int").alias("count"),
            *(
                F.when(~is_probe, F.col(value)).alias(name)
                for name, (_, value) in measures.items()
            ),
        )
    )

    block_window = Window.partitionBy(*keys, "_block")
    head_window = block_window.orderBy(F.asc("_at"))
    tail_window = block_window.orderBy(F.desc("_at"))
    partial_aggs = [
        F.when(is_tail, agg_func(name).over(tail_window))
        .otherwise(agg_func(name).over(head_window))
        .alias(name)
        for name, agg_func in aggregates.items()
    ]
    final_aggs = [
        agg_func(F.when(F.col("_side") == side, F.col(name))).alias(f"{side}_{name}")
        for side in sides
        for name, agg_func in aggregates.items()
    ]
    return (
        timeline.withColumn("_block", floor_div("_at", width))
        .select(*keys, "_anchor.*", "_side", *partial_aggs)
        .filter(is_probe)
        .groupBy(*keys, time, *carry)
        .agg(*final_aggs)
    )


def _timeline_marker(
    ts_micros: Column, side: str | None = None, is_tail: bool = False
) -> Column:
    """Build a marker for a sample if ``side`` is None, else a probe for a block's head or tail."""
    return F.struct(
        ts_micros.alias("_at"),
        F.lit(side).cast("string").alias("_side"),
        F.lit(is_tail).alias("_is_tail"),
    )
