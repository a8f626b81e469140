"""Derive station visits and the trips between them from position readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.functions.geo import to_microdegrees
from fleetlake.operators.chains import sessionize
from fleetlake.operators.ordered import Ordering, with_previous_within
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import join_stations, add_stop_numbers

VISIT_GAP_SECONDS = 120
MAX_HOP_SECONDS = 900


def find_station_visits(
    events: DataFrame, stations: DataFrame, counted: bool = False
) -> DataFrame:
    """Return ``bus_id``, ``station_no``, ``arrival_ts`` and ``departure_ts`` for each visit.

    A visit is a session of a bus's readings at the coordinates of the station they reference.
    Duplicates from retries do not affect its start or end, so events are deduplicated only when
    ``counted`` requests an ``event_count``.
    """
    station_events = join_stations(
        events,
        stations,
        to_microdegrees("lat").alias("lat_e6"),
        to_microdegrees("lon").alias("lon_e6"),
    ).filter(
        (to_microdegrees("lat") == F.col("lat_e6"))
        & (to_microdegrees("lon") == F.col("lon_e6"))
    )
    if counted:
        station_events = deduplicate_events(
            station_events, "bus_id", "station_no", "event_ts"
        )
    visits = sessionize(
        station_events, ["bus_id", "station_no"], "event_ts", VISIT_GAP_SECONDS
    )
    visits = visits.withColumnsRenamed(
        {"start_ts": "arrival_ts", "end_ts": "departure_ts", "row_count": "event_count"}
    )
    return visits if counted else visits.drop("event_count")


def find_route_visits(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return arrivals with their station's ``route_id``, ``stop_no`` and ``stop_count``."""
    stops = add_stop_numbers(stations).select(
        "station_no", "route_id", "stop_no", "stop_count"
    )
    return (
        find_station_visits(events, stations)
        .drop("departure_ts")
        .join(stops, "station_no")
    )


def find_hops(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each bus's consecutive visits on the same route within ``MAX_HOP_SECONDS``.

    ``passed`` counts the stops between the two visits, going forward along the circular route.
    """
    by_arrival = Ordering.by_time(["bus_id"], ["arrival_ts", "station_no"])
    visit_pairs = with_previous_within(
        find_route_visits(events, stations),
        by_arrival,
        MAX_HOP_SECONDS,
        "route_id",
        "stop_no",
    )
    return visit_pairs.filter(F.col("route_id") == F.col("previous.route_id")).select(
        "bus_id",
        "route_id",
        "stop_count",
        F.col("previous.station_no").alias("from_station"),
        F.col("previous.stop_no").alias("from_stop"),
        F.col("previous.arrival_ts").alias("from_ts"),
        F.col("station_no").alias("to_station"),
        F.col("arrival_ts").alias("to_ts"),
        F.pmod(F.col("stop_no") - F.col("previous.stop_no") - 1, "stop_count").alias(
            "passed"
        ),
        seconds_between("previous.arrival_ts", "arrival_ts").alias("travel_s"),
    )


def find_legs(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ``find_hops`` rows that go directly from a station to the next on its route."""
    return find_hops(events, stations).filter(F.col("passed") == 0).drop("passed")
