"""Decode topic records into labelled events and dead letters for the live jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.functions.geo import rounded_position
from fleetlake.functions.jsontext import decode_utf8_or_hex
from fleetlake.functions.rules import LIVE_REQUIRED_COLUMNS, live_reject_reason
from fleetlake.operators.payloads import decode, with_coercions
from fleetlake.operators.rows import first_per_key
from fleetlake.operators.stations import join_stations, label_events
from fleetlake.schemas import ARRIVAL_ORDER, RECORD_KEY, STATUS_KEY

# Maximum skew between a vehicle's clock and the arrival time that event-time jobs accept.
CLOCK_TOLERANCE_SECONDS = 600


def decode_live_events(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Decode and label valid topic records, rounding positions to 6 decimal places."""
    decoded = with_coercions(decode(records, LIVE_REQUIRED_COLUMNS)).select(
        *ARRIVAL_ORDER, *LIVE_REQUIRED_COLUMNS
    )
    complete = decoded.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in LIVE_REQUIRED_COLUMNS)
    )
    return label_events(complete, stations).withColumns(rounded_position())


def get_dead_letters(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the records ``decode_live_events`` rejects, each with the first applicable reason."""
    decoded = with_coercions(decode(records, LIVE_REQUIRED_COLUMNS))
    return (
        join_stations(decoded, stations, how="left")
        .withColumns(
            {
                "reason": live_reject_reason(),
                "msg_value": decode_utf8_or_hex("msg_value"),
            }
        )
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "reason", "msg_value")
    )


def is_within_clock_tolerance() -> Column:
    """Check that event time is within the tolerance of arrival time, in either direction."""
    return F.abs(seconds_between("event_ts", "msg_ts")) <= CLOCK_TOLERANCE_SECONDS


def last_written(status: DataFrame) -> DataFrame:
    """Return the latest row per key by arrival order. Rows without a source record rank last."""
    return first_per_key(status, STATUS_KEY, [F.desc(name) for name in ARRIVAL_ORDER])
