"""Gap-based sessionization, used for shifts, visits, sessions and tracks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, seconds_between


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Group each key's rows into sessions, returning ``start_ts``, ``end_ts`` and ``row_count``.

    A row continues a session if it is at most ``gap_seconds`` after the previous row.
    """
    return merge_spans(
        preaggregate_spans(df, keys, time_col, gap_seconds),
        keys,
        gap_seconds,
        ["row_count"],
    )


def preaggregate_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate rows into one span per key and ``period``, a time bucket of ``gap_seconds``.

    A key's rows in the same period always belong to one session. The aggregation starts map-side
    and leaves each key with at most one span per period, regardless of its row count.
    """
    return df.groupBy(*keys, period_index(time_col, gap_seconds).alias("period")).agg(
        F.min(time_col).alias("start_ts"),
        F.max(time_col).alias("end_ts"),
        F.count("*").alias("row_count"),
        *aggregates,
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``chain_ts``, the start time of each span's session. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(prev_max_end, "start_ts") > gap_seconds, F.lit(True)
    )
    marked = spans.withColumn("chain_ts", F.when(is_new_session, F.col("start_ts")))
    return marked.withColumn("chain_ts", F.max("chain_ts").over(window))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap_seconds`` apart, summing ``sum_cols``."""
    return (
        with_session_start(spans, keys, gap_seconds)
        .groupBy(*keys, F.col("chain_ts").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
