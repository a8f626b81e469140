"""Row-level helpers for one-time evaluation, deduplication, top-N, and semi and anti joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class TimeRange(NamedTuple):
    first: Column
    last: Column


def get_time_range(df: DataFrame, time_col: str) -> TimeRange:
    """Return the min and max ``time_col`` as literals for scan pruning; null if ``df`` is empty."""
    bounds = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return TimeRange(
        *(F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds)
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not re-evaluate them.

    Catalyst inlines a projected expression into every pushed-down filter, which would parse a
    document several times. A generator blocks this, even if it yields only one row.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given columns, dropping duplicates caused by retries.

    Duplicates are identical and are combined map-side. String columns are part of the grouping key
    because carrying them as values would turn the hash aggregate into a sort aggregate. Input with
    a ``copies`` column is already compacted and needs no shuffle.
    """
    projected = events.select("event_id", *columns)
    if "copies" in events.columns:
        return projected
    return projected.dropDuplicates(
        [name for name, dtype in projected.dtypes if dtype == "string"]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each map task too, so a hot key shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def semi_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, using null-safe equality."""
    return _join_on_keys(df, other, keys, "left_semi")


def filter_matching_buses(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``bus_id`` appears at least once in ``other``."""
    return df.join(other.select("bus_id").distinct(), "bus_id", "left_semi")


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return _join_on_keys(df, other, keys, "left_anti")


def anti_join_stored(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``anti_join_on_keys``, when ``stored`` is much larger than ``df``. Reads ``df`` twice.

    Only the right side of an anti join can be broadcast, so the stored keys are first filtered to
    those in ``df``. As long as ``df`` is small enough, the table is scanned but never shuffled.
    """
    return anti_join_on_keys(
        df, semi_join_null_safe(stored.select(*keys).distinct(), df, keys), keys
    )


def _join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, join_condition, how)
