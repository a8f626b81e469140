"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, to_column
from fleetlake.functions.numeric import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

# Epoch hours for roughly 2020 to 2050. Timestamps outside this range count as vehicle clock errors.
_FIRST_HOUR = 50 * 365 * 24
_LAST_HOUR = 80 * 365 * 24

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_DATETIME_WITH_TZ_PATTERN = _DATETIME_PATTERN + r"(Z|[+-]\d\d(:?\d\d)?)\z"
_DATETIME_WITHOUT_TZ_PATTERN = _DATETIME_PATTERN + r"\z"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def period_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of the given length that contains ``ts``."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def hour_partition(ts: ColumnOrName) -> Column:
    """Return the epoch hour, clamping out-of-range timestamps to the two boundary partitions."""
    return F.least(
        F.greatest(period_index(ts, HOUR), F.lit(_FIRST_HOUR)), F.lit(_LAST_HOUR)
    )


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def period_end(ts: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_seconds((period_index(ts, seconds) + 1) * seconds)


def truncate_to_millis(ts: ColumnOrName) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def utc_date(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also accepts just a year, date or time.
    """
    text = to_column(text)
    text_with_tz = F.when(text.rlike(_DATETIME_WITH_TZ_PATTERN), text).when(
        text.rlike(_DATETIME_WITHOUT_TZ_PATTERN), F.concat(text, F.lit("Z"))
    )
    return text_with_tz.try_cast("timestamp_ltz")


def pad_missing_seconds(text: ColumnOrName) -> Column:
    """Add ``:00`` seconds to an ISO-8601 timestamp that has only minute precision."""
    return F.regexp_replace(text, r"^(.{10}[T ]\d\d:\d\d)(?!:)", "$1:00")


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format as ISO-8601 in UTC, as vehicles do: six fractional digits, omitted if all zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(wall_clock, F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction).otherwise(""),
        F.lit("+00:00"),
    )
