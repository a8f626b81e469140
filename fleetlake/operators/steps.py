"""Order events per bus and pair each event with the previous one."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.functions.geo import great_circle_m
from fleetlake.operators import ordered
from fleetlake.operators.ordered import Ordering
from fleetlake.operators.rows import deduplicate_events


class OrderedBusEvents(NamedTuple):
    """Events and an ordering sliced to suit their distribution."""

    rows: DataFrame
    ordering: Ordering
    was_crowded: bool


def bus_ordering() -> Ordering:
    return Ordering.by_time(["bus_id"], ["event_ts", "event_id"])


def order_events_by_bus(events: DataFrame, *columns: Column | str) -> OrderedBusEvents:
    """Select ``columns`` and build a per-bus ordering by time, then id, for the ordered operators.

    Sorting makes duplicates adjacent, so those operators drop them without an extra shuffle. A
    retry storm or a stuck clock would overload one task that way, so slice sizes are checked
    first. If any slice is skewed, events are deduplicated up front and skewed slices are split.
    """
    columns = ("bus_id", "event_ts", *columns)
    ordering = bus_ordering()
    if ordered.is_skewed(events, ordering):
        return OrderedBusEvents(
            deduplicate_events(events, *columns),
            ordered.split_skewed_slices(events, ordering),
            True,
        )
    return OrderedBusEvents(events.select("event_id", *columns), ordering, False)


def with_previous_event(
    events: DataFrame, *columns: str, within_seconds: int | None = None
) -> DataFrame:
    """Return deduplicated events with ``columns``, their ``previous`` values, and ``elapsed_s``.

    The last two are null for a bus's first event, and after a gap longer than ``within_seconds``.
    """
    df, ordering, was_skewed = order_events_by_bus(events, *columns)
    elapsed = seconds_between("previous.event_ts", "event_ts")
    if within_seconds is None:
        lagged = ordered.with_previous(df, ordering, *columns)
    elif was_skewed:
        recent_previous = F.when(elapsed <= within_seconds, F.col("previous"))
        lagged = ordered.with_previous(df, ordering, *columns).withColumn(
            "previous", recent_previous
        )
    else:
        lagged = ordered.with_previous_within(df, ordering, within_seconds, *columns)
    return lagged.withColumn("elapsed_s", elapsed)


def step_distance_m() -> Column:
    """Return the distance from the previous position.

    Expects ``with_previous_event`` output that includes ``lat`` and ``lon``.
    """
    return great_circle_m("previous.lat", "previous.lon", "lat", "lon")
