"""Numeric helpers with exact rounding at ties and well-defined NaN handling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, to_column

# An exact sum has three parts: values with up to two decimal places (the common case) as integer
# hundredths, higher-precision values as decimals, and NaN or extremely large values as doubles.
SUM_PARTS = {"hundredths": "bigint", "decimals": "decimal(34,16)", "extremes": "double"}


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to double."""
    dividend = to_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so a range check is enough."""
    value = to_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), to_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def split_sum_parts(value: ColumnOrName) -> dict[str, Column]:
    """Assign the value to the matching ``SUM_PARTS`` column, leaving the others null."""
    value = to_column(value)
    hundredths = F.rint(value * 100)
    in_range = F.abs(value) < 1e8
    fits_hundredths = hundredths / 100 == value
    return {
        "hundredths": F.when(in_range & fits_hundredths, hundredths.cast("bigint")),
        "decimals": F.when(in_range & ~fits_hundredths, value.cast("decimal(24,16)")),
        "extremes": F.when(~in_range, value),
    }


def rounded_mean(
    count: Column, hundredths: Column, decimals: Column, extremes: Column
) -> Column:
    """Compute the mean from summed ``split_sum_parts`` columns, rounded half up to 2 decimals.

    Means of two-decimal readings often fall exactly on a tie, where a floating-point sum could
    round either way depending on row order.
    """
    half_hundredths = F.zeroifnull(hundredths) * 2 + F.zeroifnull(
        F.floor(decimals * F.lit(200).cast("decimal(3,0)")).cast("bigint")
    )
    exact_mean = floor_div(half_hundredths + count, count * 2) / 100.0
    return F.coalesce(
        F.round((extremes + half_hundredths / 200) / count, 2), exact_mean
    )
