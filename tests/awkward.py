"""Generate a small synthetic dataset of edge cases that the schemas allow.

Time gaps fall exactly on the jobs' thresholds or a microsecond either side. Events include
timestamp ties and duplicates, and cross midnight. Stations lie on a pole and on the antimeridian,
and some messages and documents are deliberately malformed. The data is skewed: bus 7 accounts for
about a third of all rows.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import (
    NAN,
    START,
    add_to_dataset,
    timestamp_at,
    make_event,
    make_payload,
    record,
    make_station,
)

MICROSECOND = 1e-6
BEFORE_MIDNIGHT = 12 * 3600 - 900
THRESHOLD_SECONDS = (5, 10, 15, 30, 60, 120, 300, 900, 1800)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    history = generate_edge_case_events(rng, 150)
    return add_to_dataset(
        folder,
        stations=build_edge_case_stations(),
        bus_events=history + rng.choices(history, k=60) + history[:1] * 200,
        bus_raw_events=generate_edge_case_records(rng, history),
        bus_realtime_status=_generate_status_rows(rng, history),
        route_documents=_build_route_documents(),
    )


def build_edge_case_stations() -> list[dict]:
    def make_town_station(station_no: int, **fields) -> dict:
        lat = -0.002 + 0.001 * station_no
        lon = -0.0005 * (station_no % 3)
        approach_points = [(round(lat - 0.0002 * k, 6), lon) for k in (3, 2, 1)]
        return make_station(station_no, round(lat, 6), lon, approach_points) | fields

    zones = ["Z1", "z1 ", None, "Z1"]
    return [
        *(
            make_town_station(station_no, zone_id=zone)
            for station_no, zone in enumerate(zones, 2)
        ),
        make_town_station(6, max_speed=None),
        make_town_station(7, route_id=None, name=None),
        make_station(8, 0.006, 0.0, [None, (None, 0.0), (0.0, -0.001), (0.0, -0.001)]),
        make_station(10, 90.0, 0.0, None, route_id="pole"),
        make_station(
            11, 5.0, 179.9999, [(5.0, -179.9999)], route_id="R2", max_speed=42.5
        ),
        make_station(12, 5.0, -179.9995, route_id="R2"),
        make_station(13, None, None, route_id="R2"),
        make_station(14, 0.0, -0.001, route_id="unused"),
    ]


def generate_edge_case_events(rng: random.Random, per_bus: int) -> list[dict]:
    stations = build_edge_case_stations()
    town_stops = stations[:7]
    remote_stops = stations[7:11]
    buses = [
        (7, town_stops, 3),
        (1, town_stops, 1),
        (2, town_stops, 1),
        (3, town_stops, 1),
        (4, town_stops, 1),
    ]
    buses += [(5, remote_stops, 1), (6, remote_stops, 1)]
    rows = []
    for bus_id, stops, rate in buses:
        seconds = BEFORE_MIDNIGHT
        stop_index = 0
        driver_id = 1
        for _ in range(per_bus * rate):
            seconds += _generate_gap_seconds(rng, rate)
            stop_index += rng.choices([0, 1, 2, 4], [12, 10, 1, 1])[0]
            driver_id = rng.choice([1, 2, 3]) if rng.random() < 0.05 else driver_id
            reading = _generate_reading(rng, stops[stop_index % len(stops)]) | {
                "bus_id": bus_id
            }
            for repeat in range(rng.choice([4, 5, 9]) if rng.random() < 0.02 else 1):
                seconds += rng.choice([0, 1, 100]) if repeat else 0
                reported_driver_id = None if rng.random() < 0.03 else driver_id
                row = make_event(
                    seconds,
                    event_id=f"{rng.getrandbits(40):010x}",
                    driver_id=reported_driver_id,
                )
                delay = rng.choice(
                    [None, -2, 0, 0.25, rng.random(), 4000 * rng.random()]
                )
                row["ingestion_ts"] = (
                    None if delay is None else timestamp_at(seconds + delay)
                )
                rows.append(row | reading)
    for year, row in zip((1969, 2000, 2031), rng.sample(rows, 3)):
        row["event_ts"] = row["event_ts"].replace(year=year)
    return rows


def generate_edge_case_records(
    rng: random.Random, history: list[dict], per_bus: int = 100
) -> list[dict]:
    events = generate_edge_case_events(rng, per_bus) + rng.sample(
        history, min(len(history), 20)
    )
    events += rng.choices(events, k=30)
    # Add duplicate event IDs with conflicting readings, some of them on a different day.
    events += [
        row
        | {
            "speed_kmh": 77.0,
            "event_ts": row["event_ts"] + timedelta(hours=rng.choice([0, 1])),
        }
        for row in rng.choices(events, k=30)
    ]
    arrivals = []
    for row in events:
        seconds = (row["event_ts"] - START).total_seconds()
        seconds = seconds if abs(seconds) < 86400 else BEFORE_MIDNIGHT
        delay = rng.choices([0, 1, 600, 600.001, -600, -601], [30, 30, 1, 1, 1, 1])[0]
        arrivals.append((round(seconds + delay, 3), _generate_payload(rng, row)))
    arrivals.sort(key=lambda arrival: arrival[0] + rng.uniform(0, 5))
    offsets, records = [2**33 + 65_000, 0, 99_900], []
    for seconds, payload in arrivals:
        partition = rng.randrange(3)
        offsets[partition] += rng.choices([1, 2, 250_000], [50, 3, 1])[0]
        position = {"msg_partition": partition, "msg_offset": offsets[partition]}
        records.append(
            record(payload, seconds, msg_key=rng.choice([None, b"", b"7"]), **position)
        )
    return records


def _generate_gap_seconds(rng: random.Random, rate: int) -> float:
    if rng.random() < 0.15 / rate:
        threshold = rng.choices(THRESHOLD_SECONDS, [8, 8, 8, 8, 6, 6, 4, 1, 1])[0]
        return threshold + rng.choice([0, 0, MICROSECOND, -MICROSECOND])
    return rng.choice([0, 1, 2, 5, 5, 10]) // rate


def _generate_reading(rng: random.Random, stop: dict) -> dict:
    points = [
        p for p in [stop] * 5 + (stop["previous"] or []) if p and p["lat"] is not None
    ]
    point = rng.choice(points or [{"lat": 5.0, "lon": 180.0}])
    lat, lon = point["lat"], point["lon"]
    offset_deg = rng.choices(
        [0, 3e-7, 7e-7, 0.0002, 0.0015, 0.003, 0.2], [40, 3, 2, 6, 6, 5, 2]
    )[0]
    lat = lat - offset_deg
    lon = lon - offset_deg * rng.choice([0, 1]) * (1 if lon > 0 else -1)
    return {
        "next_station": rng.choices([stop["station_no"], None, -1, 9], [50, 1, 1, 1])[
            0
        ],
        "lat": lat,
        "lon": lon,
        "speed_kmh": rng.choice(
            [
                0.0,
                0.0,
                1.005,
                2.675,
                8.0,
                8.01,
                9.0,
                34.0,
                40.0,
                50.0,
                50.01,
                61.5,
                255.0,
            ]
            if rng.random() < 0.97
            else [NAN]
        ),
        "acceleration_ms2": rng.choices(
            [0.5, -3.0, -3.01, -8.0, None, NAN], [9, 2, 3, 3, 1, 1]
        )[0],
    }


def _generate_payload(rng: random.Random, row: dict) -> str | bytes | None:
    payload = make_payload(row)
    if rng.random() < 0.8:
        return payload
    field_overrides = [
        {"bus_id": str(row["bus_id"])},
        {"bus_id": row["bus_id"] + 0.9},
        {"bus_id": 2**31},
        {"driver_id": "2"},
        {"next_station": "2"},
        {"event_id": rng.choice([None, "", 17, 1.5, " x", " X"])},
        {"speed_kmh": rng.choice(["55.5", "NaN", "fast", -1.005, None, [1]])},
        {"lat": rng.choice([90.5, NAN, "0.0", {"deg": 1}])},
        {"lon": rng.choice([-180.5, None])},
        {
            "timestamp": rng.choice(
                ["2025-03-04", "2025-02-30T10:00:00", "2025-03-04 23:59:59", 5]
            )
        },
        {"timestamp": row["event_ts"].isoformat().replace("+00:00", "-00:05")},
        {"ingestion_ts": "soon"},
        {"Bus_ID": 3, "door": {"lat": 1, "open": [True]}, "ramp": False},
    ]
    malformed = [
        None,
        "",
        "7",
        "{}",
        payload[:40],
        f"[{payload}]",
        payload + payload,
        b"\xff" + payload.encode(),
    ]
    with_duplicate_keys = [
        '{"lat": "x", ' + payload[1:],
        payload[:-1] + ', "lat": "x"}',
    ]
    return rng.choice(
        [
            *(make_payload(row, **fields) for fields in field_overrides),
            *malformed,
            *with_duplicate_keys,
        ]
    )


def _generate_status_rows(rng: random.Random, history: list[dict]) -> list[dict]:
    rows_by_key = {}
    for row in rng.sample(history, 60):
        truncated_ts = row["event_ts"] - timedelta(
            microseconds=row["event_ts"].microsecond % 1000
        )
        rows_by_key[row["bus_id"], truncated_ts] = row | {
            "event_ts": truncated_ts,
            "event_type": "NORMAL",
        }
    return [
        *rows_by_key.values(),
        make_event(bus_id=99, driver_id=None, event_type=None),
    ]


def _build_route_documents() -> list[dict]:
    fields = ("name", "lat", "lon", "previous", "max_speed")
    stations_by_no = {
        row["station_no"]: {name: row[name] for name in fields}
        for row in build_edge_case_stations()
    }
    original = [stations_by_no.get(station_no) for station_no in range(15)]
    modified = [
        7,
        "{}",
        original[2] | {"max_speed": 50, "extra": 1},
        original[3] | {"name": "stop 3"},
    ]
    modified += [
        original[4] | {"max_speed": "fifty", "previous": []},
        original[5] | {"previous": "none"},
    ]
    modified += [
        original[6] | {"lat": "0.004", "name": 6, "max_speed": 5},
        [original[7]],
    ]
    documents = [
        json.dumps(original, indent=1),
        json.dumps(original)[:90],
        json.dumps(modified),
        "[]",
    ]
    documents += [
        json.dumps({"stations": original}),
        json.dumps(modified) + "]",
        json.dumps(original[1:]),
    ]
    return [
        {"doc_id": 3 * n, "saved_at": timestamp_at(n), "doc_text": text}
        for n, text in enumerate(documents)
    ]
