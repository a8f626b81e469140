"""Exact ranks and percentiles for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory. This
module counts equal values first and then ranks them in narrow value bins, many per group::

    counts = build_cumulative_counts(events, ["station_no"], "speed_kmh")
    counts.groupBy("station_no").agg(percentile(0.85))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, to_column
from fleetlake.operators.ordered import Ordering, with_running_aggregate

# Bins are logarithmic (about 3% wide), and linear between -LINEAR_BELOW and +LINEAR_BELOW.
BINS_PER_E_FOLD = 32
LINEAR_BELOW = 0.001


def build_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return cumulative counts per key and distinct ``value``, which must be finite or null.

    ``weight`` counts the rows with that value, ``below`` those with a smaller value and ``total``
    those with a non-null value. Nulls keep their row and weight but are excluded from the ranking.
    """
    value_counts = df.groupBy(*keys, to_column(value).alias("value")).agg(
        F.count("*").alias("weight")
    )
    log_magnitude = F.log(F.abs("value") + LINEAR_BELOW) - F.log(F.lit(LINEAR_BELOW))
    ordering = Ordering(
        keys, ["value"], F.floor(F.signum("value") * log_magnitude * BINS_PER_E_FOLD)
    )
    return with_running_aggregate(
        value_counts, ordering, _non_null_weight(), F.sum
    ).select(
        *keys,
        "value",
        "weight",
        F.coalesce("before", F.lit(0)).alias("below"),
        F.col("overall").alias("total"),
    )


def percentile(share: float) -> Column:
    """Aggregate ``build_cumulative_counts`` output into an exact percentile.

    The result is linearly interpolated at position ``share * (n - 1)`` of the sorted values.
    """

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col("value")))

    position = (F.col("total") - 1) * share
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def count_where(condition: Column | bool = True) -> Column:
    """Aggregate ``build_cumulative_counts`` output into the count of matching input rows."""
    return F.sum(F.when(F.lit(condition), F.col("weight")).otherwise(0))


def mean() -> Column:
    """Aggregate ``build_cumulative_counts`` output into the mean of the non-null values."""
    return F.try_divide(
        F.sum(F.col("value") * F.col("weight")), F.sum(_non_null_weight())
    )


def _non_null_weight() -> Column:
    return F.when(F.col("value").isNotNull(), F.col("weight")).otherwise(0)
