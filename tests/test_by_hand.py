"""Test reports against hand-computed results on small inputs covering both sides of each boundary."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from fleetlake.reports import REPORTS
from tests.builders import (
    TABLE_SCHEMAS,
    add_to_dataset,
    timestamp_at,
    make_event,
    make_payload,
    record,
    make_station,
)
from tests.compare import assert_same_rows

MICROSECOND = 1e-6
SECONDS_PER_DAY = 86400
DEGREES_PER_METRE = 1 / 111_194.9266
TODAY = date(2025, 3, 4)
LOOP_STATIONS = [
    make_station(station_no, lat=10.0 + station_no) for station_no in range(6)
]

CASES = {}


def case(function):
    """Register a test case that returns the input tables, columns to compare and expected rows."""
    CASES[function.__name__] = function
    return function


def stop(seconds, station_no, **fields):
    return make_event(seconds, next_station=station_no, lat=10.0 + station_no, **fields)


def drafts(*documents):
    texts = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    return [
        {"doc_id": n, "saved_at": timestamp_at(0), "doc_text": text}
        for n, text in enumerate(texts)
    ]


def status(seconds, **fields):
    return make_event(seconds) | {"event_type": "NORMAL"} | fields


@case
def driver_shifts():
    rows = [
        make_event(0),
        make_event(300),
        make_event(600 + MICROSECOND),
        make_event(100, bus_id=2),
        make_event(5, driver_id=None),
    ]
    expected = [
        (1, timestamp_at(300), 2, None),
        (2, timestamp_at(100), 1, -200.0),
        (1, timestamp_at(600 + MICROSECOND), 1, 300 + MICROSECOND),
    ]
    return {"bus_events": rows + rows[:1]}, "bus_id end_ts event_count rest_s", expected


@case
def driver_hours():
    rows = [
        make_event(0),
        make_event(900, bus_id=2),
        make_event(1800 + MICROSECOND),
        make_event(1900 + MICROSECOND),
    ]
    return (
        {"bus_events": rows},
        "stint_count driving_s longest_stint_s",
        [(2, 1000.0, 900.0)],
    )


@case
def driver_conflicts():
    shifts = {1: (0, 100), 2: (100, 200), 3: (200 - MICROSECOND, 300)}
    rows = [
        make_event(seconds, bus_id=bus_id)
        for bus_id, bounds in shifts.items()
        for seconds in bounds
    ]
    return (
        {"bus_events": rows},
        "bus_a bus_b overlap_end overlap_s",
        [(2, 3, timestamp_at(200), MICROSECOND)],
    )


@case
def driver_peer_comparison():
    rows = [make_event(0, speed_kmh=60.0), make_event(3600, speed_kmh=60.0)]
    rows += [
        make_event(3600 - MICROSECOND, driver_id=2),
        make_event(SECONDS_PER_DAY, driver_id=3),
    ]
    expected = [(1, 1, 1, 0.0, None), (2, 1, 0, 0.5, 0.0), (3, 1, 0, 0.5, 0.0)]
    return (
        {"bus_events": rows},
        "driver_id compared_events observed expected risk_ratio",
        expected,
    )


@case
def route_laps():
    rows = [stop(200 * station_no, station_no) for station_no in range(6)]
    rows += [
        stop(7200, 0),
        stop(7320, 0),
        stop(7400, 3),
        stop(8000, 0),
        stop(15200 + MICROSECOND, 0),
    ]
    expected = [
        (timestamp_at(0), 7200.0, 6, True),
        (timestamp_at(7200), 800.0, 2, False),
    ]
    return {"bus_events": rows}, "start_ts lap_s stations_visited complete", expected


@case
def skipped_stations():
    trips = {
        1: (4, 2, 900),
        2: (0, 5, 100),
        3: (0, 2, 900 + MICROSECOND),
        4: (0, 1, 100),
    }
    rows = [
        stop(0, from_station, bus_id=bus_id)
        for bus_id, (from_station, _, _) in trips.items()
    ]
    rows += [
        stop(seconds, to_station, bus_id=bus_id)
        for bus_id, (_, to_station, seconds) in trips.items()
    ]
    return {"bus_events": rows}, "bus_id station_no", [(1, 5), (1, 0), (1, 1)]


@case
def station_headways():
    rows = [
        stop(seconds, 0, bus_id=bus_id)
        for bus_id, seconds in enumerate((0, 60, 119, SECONDS_PER_DAY / 2))
    ]
    rows += [stop(0, 1, bus_id=8), stop(0, 1, bus_id=9)]
    expected = [(0, 2, 59.5, 60.0, 1, (60**2 + 59**2) / 238), (1, 1, 0.0, 0.0, 1, None)]
    columns = "station_no headway_count mean_headway_s max_headway_s bunched_count expected_wait_s"
    return {"bus_events": rows}, columns, expected


@case
def congestion_periods():
    speeds_by_window = [
        [40.0] * 20,
        [19.0] * 3,
        [10.0] * 3,
        [20.0] * 3,
        [5.0, 5.0, 0.0],
        [1.0] * 3,
    ]
    rows = [
        make_event(300 * n, speed_kmh=speed)
        for n, speeds in enumerate(speeds_by_window)
        for speed in speeds
    ]
    expected = [
        (timestamp_at(300), timestamp_at(900), 6, 14.5, 40.0),
        (timestamp_at(1500), timestamp_at(1800), 3, 1.0, 40.0),
    ]
    return (
        {"bus_events": rows},
        "start_ts end_ts event_count avg_speed free_flow_speed",
        expected,
    )


@case
def fleet_snapshots():
    rows = [
        make_event(0, event_id="a"),
        make_event(0, event_id="b"),
        make_event(600 + MICROSECOND, event_id="c"),
    ]
    expected = [(timestamp_at(age), "b", float(age)) for age in range(0, 300, 60)]
    expected += [
        (timestamp_at(600 + age), "c", age - MICROSECOND) for age in range(60, 360, 60)
    ]
    return {"bus_events": rows}, "snapshot_ts event_id age_s", expected


@case
def fleet_peak_in_service():
    rows = [
        make_event(seconds, bus_id=bus_id)
        for bus_id, seconds in enumerate((0, 300, 600 - MICROSECOND, 700))
    ]
    rows += [
        make_event(SECONDS_PER_DAY / 2 - 1, bus_id=0),
        make_event(SECONDS_PER_DAY / 2, bus_id=1),
    ]
    expected = [
        (TODAY, 2, timestamp_at(600 - MICROSECOND), 4),
        (date(2025, 3, 5), 2, timestamp_at(SECONDS_PER_DAY / 2), 1),
    ]
    return {"bus_events": rows}, "service_date peak_buses peak_ts bus_count", expected


@case
def route_document_changes():
    original = [{"name": "A", "max_speed": 50}, {"name": "B"}]
    revised = [
        {"name": "A", "max_speed": 50.0, "note": 1},
        {"name": "b", "previous": []},
        {},
    ]
    expected = [
        (2, 1, 0, "changed", True, False, True),
        (2, 2, 0, "added", None, None, None),
        (3, 2, 2, "removed", None, None, None),
    ]
    columns = (
        "doc_id station_no base_doc_id change_type name_changed moved approach_changed"
    )
    return (
        {"route_documents": drafts(original, "[{", revised, revised[:2])},
        columns,
        expected,
    )


@case
def route_draft_impact():
    rows = [
        make_event(speed_kmh=40.0),
        make_event(speed_kmh=40.01),
        stop(0, 1),
        make_event(next_station=None),
    ]
    tables = {
        "bus_events": rows * 2,
        "route_documents": drafts([make_station(0, max_speed=40)], "{}"),
    }
    expected = [
        ("NORMAL", draft_label, 1)
        for draft_label in ("NORMAL", "OVERSPEED", "UNKNOWN_STATION")
    ]
    expected.append(("UNKNOWN_STATION", "UNKNOWN_STATION", 1))
    return tables, "current_label draft_label event_count", expected


@case
def topic_offset_audit():
    messages = [(10, 5, "a"), (11, 5, ""), (13, 4, ""), (17, 6, "A")]
    rows = [
        record(text, seconds, msg_offset=offset) for offset, seconds, text in messages
    ]
    rows.append(record("a", 5, msg_partition=1, msg_offset=0))
    columns = "msg_partition record_count missing_offsets hole_count backward_steps resent_count"
    return {"bus_raw_events": rows}, columns, [(0, 4, 4, 2, 1, 0), (1, 1, 0, 0, 0, 1)]


@case
def status_drift():
    rows = [make_event(0.000999, speed_kmh=60.0), make_event(1.001, speed_kmh=60.0)]
    rows += [make_event(2), make_event(2.0005, speed_kmh=60.0)]
    tables = {
        "bus_events": rows,
        "bus_realtime_status": [status(0), status(1), status(2)],
    }
    return (
        tables,
        "event_ts history_type differing",
        [(timestamp_at(0), "OVERSPEED", "speed_kmh,event_type")],
    )


@case
def station_list_audit():
    stations = [
        make_station(n, lat=10.0 + n, previous=[(9.0, 20.0 + n)]) for n in range(4)
    ]
    rows = []
    for station_no, (on_route_count, off_route_count) in enumerate(
        ((9, 11), (10, 10), (0, 19))
    ):
        rows += [stop(0, station_no) for _ in range(on_route_count)]
        rows += [
            make_event(next_station=station_no, lat=0.0) for _ in range(off_route_count)
        ]
    expected = [(0, "mostly_off_route", 20), (3, "no_traffic", 0)]
    return (
        {"bus_events": rows, "stations": stations},
        "station_no problem reading_count",
        expected,
    )


@case
def clock_repair():
    latencies = {
        "a": 0,
        "b": 2,
        "c": 7,
        "d": 30 * SECONDS_PER_DAY,
        "e": 30 * SECONDS_PER_DAY + MICROSECOND,
        "f": -MICROSECOND,
    }
    rows = [
        make_event(-latency, event_id=event_id, ingestion_ts=timestamp_at(0))
        for event_id, latency in latencies.items()
    ]
    rows += [
        make_event(event_id="g", ingestion_ts=None),
        make_event(9, bus_id=2, ingestion_ts=timestamp_at(5)),
    ]
    expected = [
        ("sound", timestamp_at(-latency)) for latency in (0, 2, 7, 30 * SECONDS_PER_DAY)
    ]
    expected += [
        ("reset", timestamp_at(-2)),
        ("ahead", timestamp_at(-2)),
        ("unchecked", timestamp_at(0)),
        ("ahead", timestamp_at(5)),
    ]
    return {"bus_events": rows + rows[2:3] * 5}, "clock_state repaired_ts", expected


@case
def quarantine_recovery():
    def build_payload(event_id, **fields):
        return make_payload(make_event(event_id=event_id), **fields)

    payloads = [
        build_payload("known"),
        f'[{build_payload("known")}, 7, "{{}}", {build_payload("new", bus_id=-2.9)}, {build_payload("new")}]',
        build_payload("spelt", lat=".5", bus_id="1e2", timestamp="2025-03-04T12:01Z"),
        build_payload("cased").replace('"lat"', '"LAT": 1, "Lat"'),
        build_payload("too far", lat="90.1"),
        build_payload("spaced", lat=" 1"),
        build_payload("endless", speed_kmh="1e999"),
        build_payload("cut")[:-1],
    ]
    expected = [
        ("new", 3, -2, 10.0, timestamp_at(0)),
        ("spelt", 0, 100, 0.5, timestamp_at(60)),
    ]
    expected.append(("cased", 0, 1, 10.0, timestamp_at(0)))
    columns = "event_id element_no bus_id lat event_ts"
    return {"bus_raw_events": map(record, payloads)}, columns, expected


@case
def silver_audited_publish():
    stored_events = [
        make_event(0),
        make_event(SECONDS_PER_DAY),
        make_event(SECONDS_PER_DAY),
        make_event(2 * SECONDS_PER_DAY),
    ]
    candidate_events = [
        stored_events[1],
        stored_events[3],
        stored_events[3],
        make_event(2 * SECONDS_PER_DAY),
        make_event(3 * SECONDS_PER_DAY),
    ]
    expected = [
        (1, 0, 1, 0, "untouched", 1),
        (2, 1, 1, 0, "held", 2),
        (1, 3, 0, 1, "published", 3),
        (0, 1, 0, 1, "published", 1),
    ]
    tables = {
        "bus_events": stored_events,
        "bus_raw_events": [record(make_payload(row)) for row in candidate_events],
    }
    return (
        tables,
        "stored_rows candidate_rows lost_events new_events outcome final_rows",
        expected,
    )


@case
def station_renumbering():
    def make_fields(name, metres_north):
        return {"name": name, "lat": 10 + metres_north * DEGREES_PER_METRE, "lon": 20.0}

    old_stations = [
        make_fields("A", 0),
        make_fields(None, 30),
        make_fields("C", 1000),
        make_fields("D", 2000),
        make_fields("E", 2000),
    ]
    new_stations = [
        make_fields(None, 1),
        make_fields("A", 99.9),
        make_fields("C", 1100.1),
        make_fields("F", 2010),
    ]
    tables = {
        "stations": [
            make_station(station_no, **fields)
            for station_no, fields in enumerate(old_stations)
        ],
        "route_documents": drafts(old_stations, new_stations, "[{"),
        "bus_events": [make_event()] * 2,
    }
    expected = [(0, 1, 2), (1, 0, 0), (2, None, 0), (3, 3, 0), (4, None, 0)]
    return tables, "station_no new_station_no event_count", expected


@case
def status_retention():
    cutoff = 6 * SECONDS_PER_DAY
    rows = [status(cutoff - 0.001), status(cutoff), status(cutoff + 1)]
    rows += [status(0, bus_id=2), status(1, bus_id=2)]
    expected = zip((row["event_ts"] for row in rows), (True, False, False, True, False))
    return {"bus_realtime_status": rows}, "event_ts archived", list(expected)


@case
def stream_arrival_board():
    history = [stop(0, 4), stop(100, 5), stop(150, 0), stop(5000, 1), stop(5030, 2)]
    live_events = [
        (stop(0, 1), 0),
        (stop(10, 4), 610),
        (stop(120, 1), 120),
        (stop(200, 5), 801),
    ]
    tables = {
        "bus_events": history,
        "bus_raw_events": [
            record(make_payload(event), seconds) for event, seconds in live_events
        ],
    }
    expected = [(5, 4, timestamp_at(10), 1, 100.0), (0, 4, timestamp_at(10), 2, 150.0)]
    return tables, "station_no from_station arrival_ts stops_ahead expected_s", expected


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the cases concurrently and yield a mapping of report name to (future, expected rows)."""

    def run_report(name, data_dir, columns):
        return REPORTS[name](spark, data_dir).select(*columns.split()).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        submitted_cases = {}
        for name, build_case in CASES.items():
            tables, columns, expected = build_case()
            tables = (
                dict.fromkeys(TABLE_SCHEMAS, []) | {"stations": LOOP_STATIONS} | tables
            )
            data_dir = add_to_dataset(tmp_path_factory.mktemp(name), **tables)
            submitted_cases[name] = (
                pool.submit(run_report, name, data_dir, columns),
                expected,
            )
        yield submitted_cases


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(outcomes, name):
    future, expected = outcomes[name]
    assert_same_rows(future.result(), expected)
