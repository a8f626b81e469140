"""Tests for message parsing and serialization. All corrupted payloads below are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.jsontext import parse_object_members
from fleetlake.operators.payloads import decode, with_coercions
from fleetlake.plans.lake.bronze import to_bronze_rows
from fleetlake.plans.lake.replay import event_replay_export, to_replay_messages
from fleetlake.reports import REPORTS
from fleetlake.schemas import EVENT_COLUMNS, PAYLOAD_FIELDS
from fleetlake.sources.dataset import Dataset
from tests.builders import (
    NAN,
    add_to_dataset,
    make_event,
    make_events_df,
    make_payload,
    record,
    make_records_df,
    make_station,
)
from tests.compare import assert_same_rows, collect_rows

NOON = datetime(2025, 3, 9, 12, 0, 1, tzinfo=UTC)

# (field name, raw JSON, expected value in the lake, expected coerced value in the live jobs)
FIELD_CASES = [
    ("bus_id", "7", 7, 7),
    ("bus_id", "-2147483648", -(2**31), -(2**31)),
    ("bus_id", "2147483648", None, None),
    ("bus_id", '"7"', None, 7),
    ("bus_id", '"7.0"', None, None),
    ("bus_id", '"2147483648"', None, None),
    ("bus_id", "7.0", None, 7),
    ("bus_id", "-7.9", None, -7),
    ("bus_id", "1e2", None, 100),
    ("bus_id", "1e10", None, None),
    ("bus_id", "NaN", None, None),
    ("bus_id", "true", None, None),
    ("bus_id", '{"bus_id": 7}', None, None),
    ("bus_id", '{"a": 1, "a": 2}', None, None),
    ("bus_id", '7, "bus_id": 8', 8, 8),
    ("bus_id", '7, "bus_id": "x"', None, None),
    ("bus_id", '"x", "bus_id": 8', 8, 8),
    ("bus_id", '7, "bus_id": null', None, None),
    ("bus_id", 'null, "Bus_ID": 7', None, None),
    ("next_station", '"3"', None, None),
    ("next_station", "3.0", None, None),
    ("speed_kmh", "10", 10.0, 10.0),
    ("speed_kmh", "1.5e1", 15.0, 15.0),
    ("speed_kmh", "1e999", math.inf, math.inf),
    ("speed_kmh", '"10.5"', None, 10.5),
    ("speed_kmh", "NaN", NAN, NAN),
    ("speed_kmh", '"NaN"', NAN, NAN),
    ("speed_kmh", '"Infinity"', None, None),
    ("speed_kmh", "Infinity", None, None),
    ("speed_kmh", "-Infinity", None, None),
    ("speed_kmh", '".5"', None, 0.5),
    ("speed_kmh", '"-5."', None, -5.0),
    ("speed_kmh", '"."', None, None),
    ("speed_kmh", '"10d"', None, None),
    ("speed_kmh", '""', None, None),
    ("lat", '"10.5"', None, None),
    ("event_id", '" a\\u00e9 "', " aé ", " aé "),
    ("event_id", '""', "", ""),
    ("event_id", "-5", "-5", "-5"),
    ("event_id", "1" + "0" * 25, "1" + "0" * 25, "1" + "0" * 25),
    ("event_id", "9" * 45, "9" * 45, "9" * 45),
    ("event_id", '{"a": 1, "a": 2}', None, None),
    ("event_id", '"5\'", "lat": ""', "5'", "5'"),
    ("event_id", "5.0", None, None),
    ("event_id", "true", None, None),
    ("event_id", '["a"]', None, None),
]

TIMESTAMP_CASES = {
    "2025-03-09T12:00:01Z": NOON,
    "2025-03-09T12:00:01": NOON,
    "2025-03-09 12:00:01+00:00": NOON,
    "2025-03-09T07:00:01-05:00": NOON,
    "2025-03-09T17:30:01+0530": NOON,
    "2025-03-09T14:00:01+02": NOON,
    "2025-03-09T12:00:01.5": NOON.replace(microsecond=500000),
    "2025-03-09T12:00:01.123456999Z": NOON.replace(microsecond=123456),
    "2025-03-09T02:30:00": NOON.replace(hour=2, minute=30, second=0),
    "2025-03-09T12:00Z": None,
    "2025-03-09": None,
    "2025": None,
    "12:00:01": None,
    "2025-02-30T12:00:01Z": None,
    "2025-03-09T25:00:01Z": None,
    "2025-03-09T12:00:01 Europe/Paris": None,
    "2025-03-09T12:00:01Z\n": None,
    "now": None,
    "": None,
}

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"bus_id": 7}]',
    '{"bus_id": 7',
    '{"bus_id": 7, "lat": [1,,2]}',
    '{"bus_id": 7,}',
    '{"bus_id": 7} more',
    '{"bus_id": 7}}',
    '{"bus_id": 7}]}',
    '{"bus_id": 7},{"bus_id": 8}',
    '{"bus_id": 7},null]}',
    '{"bus_id": 7},null],"end":0}',
    '{"bus_id": 7} "more',
    '{"bus_id": 7, 1: 2}',
    '{"bus_id": 07}',
    "{'bus_id': 7}",
    b'{"bus_id": 7, "note": "\xff"}',
]


def make_payload_records_df(spark, payloads):
    return make_records_df(
        spark, [record(text, msg_offset=offset) for offset, text in enumerate(payloads)]
    )


def collect_in_offset_order(df):
    return collect_rows(df.orderBy("msg_offset"))


@pytest.fixture(scope="module")
def decoded_fields(spark):
    payloads = [
        f'{{"lon": 1, "{name}": {text}, "driver_id": 2}}'
        for name, text, *_ in FIELD_CASES
    ]
    decoded_df = decode(make_payload_records_df(spark, payloads))
    return collect_in_offset_order(decoded_df), collect_in_offset_order(
        with_coercions(decoded_df)
    )


@pytest.mark.parametrize(
    "index", range(len(FIELD_CASES)), ids=[f"{n}={t}" for n, t, *_ in FIELD_CASES]
)
def test_field_is_parsed_by_json_type_without_affecting_other_fields(
    decoded_fields, index
):
    name, _, *expected = FIELD_CASES[index]
    for rows, value in zip(decoded_fields, expected):
        assert repr(rows[index][name]) == repr(value)
        assert (rows[index]["lon"], rows[index]["driver_id"]) == (1.0, 2)


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    payloads = [
        json.dumps({"timestamp": text, "ingestion_ts": text})
        for text in TIMESTAMP_CASES
    ]
    rows = collect_in_offset_order(decode(make_payload_records_df(spark, payloads)))
    for name in ("event_ts", "ingestion_ts"):
        assert (
            dict(zip(TIMESTAMP_CASES, (row[name] for row in rows))) == TIMESTAMP_CASES
        )


def test_live_jobs_accept_timestamps_without_seconds(spark):
    timestamps = [
        "2025-03-09T12:00Z",
        "2025-03-09 12:00",
        "2025-03-09T14:00+02:00",
        "2025-03-09T12",
    ]
    payloads = [json.dumps({"timestamp": text}) for text in timestamps]
    rows = collect_in_offset_order(
        with_coercions(decode(make_payload_records_df(spark, payloads)))
    )
    assert [row["event_ts"] for row in rows] == [NOON.replace(second=0)] * 3 + [None]


def test_malformed_or_non_object_payloads_decode_to_null_fields(spark):
    *invalid_rows, empty_object_row = collect_in_offset_order(
        decode(make_payload_records_df(spark, [*NON_OBJECT_PAYLOADS, "\n{ }\t"]))
    )
    assert [row["is_object"] for row in invalid_rows] == [False] * len(
        NON_OBJECT_PAYLOADS
    )
    assert {row[name] for row in invalid_rows for name in EVENT_COLUMNS} == {None}
    assert empty_object_row["is_object"]


def corrupt_text(rng, text):
    """Return the text with a few characters randomly inserted, replaced or deleted."""
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text))
        replacement = rng.choice(
            [*'"\\{}[]:,.-+0e \t\n\x01é', "", "", "null", "NaN", "\\u00"]
        )
        text = (
            text[:position] + replacement + text[position + rng.choice([0, 1, 1, 5]) :]
        )
    return text


def parse_with_python(text):
    """Parse with json.loads and return is_object, the event ID, three ints and four floats."""
    try:
        payload = json.loads(text)
    except ValueError:
        payload = None
    fields = payload if isinstance(payload, dict) else {}
    event_id, *values = (fields.get(name) for name in EVENT_COLUMNS[:8])
    return (
        isinstance(payload, dict),
        str(event_id) if type(event_id) in (str, int) else None,
        *(v if type(v) is int and -(2**31) <= v < 2**31 else None for v in values[:3]),
        *(
            float(v) if type(v) in (int, float) or v == "NaN" else None
            for v in values[3:]
        ),
    )


def test_decode_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(14)
    valid_payload = make_payload(make_event(bus_id=123456789), door={"open": [1, "x"]})
    payloads = [corrupt_text(rng, valid_payload) for _ in range(20_000)]
    rows = collect_in_offset_order(decode(make_payload_records_df(spark, payloads)))
    for text, row in zip(payloads, rows):
        actual = tuple(row[name] for name in ("is_object", *EVENT_COLUMNS[:8]))
        assert repr(actual) == repr(parse_with_python(text)), text


@pytest.mark.parametrize(
    "name", ["realtime_monitor", "gold_daily_refresh", "lateness_profile"]
)
def test_jobs_tolerate_extreme_but_well_formed_values(spark, tmp_path, name):
    extremes = [
        {"timestamp": "0001-01-02T00:00:00+14:00"},
        {"timestamp": "9999-12-31T23:59:59.999999-12:00"},
        {"speed_kmh": 1.7e308, "acceleration_ms2": -1.7e308},
        {"lat": 1e300, "lon": 5e-324},
        {"event_id": "\ud800"},
        {"note": "\\" * 200_000},
    ]
    payloads = [make_payload(make_event(), **fields) for fields in extremes]
    payloads.append('{"lat": ' + "[" * 5000 + "]" * 5000 + "}")
    tables = {
        "bus_raw_events": map(record, payloads),
        "bus_events": [],
        "stations": [make_station(0)],
    }
    assert REPORTS[name](spark, add_to_dataset(tmp_path, **tables)).toArrow().num_rows


def test_bronze_preserves_text_and_hex_encodes_invalid_utf8(spark):
    rows = collect_in_offset_order(
        to_bronze_rows(make_payload_records_df(spark, [None, "", " Ñ\n", b"\xff\x00"]))
    )
    assert [row["msg_value"] for row in rows] == [None, "", " Ñ\n", "0xFF00"]


def test_parse_object_members_returns_top_level_keys_and_json_types(spark):
    text = r"""{"a": 1, "b": "1", "c": NaN, "d": "NaN", "e": {"x": 1, "x": 2}, "f": ["\""],
        "g": false, "h": "false", "i": null, "": "\\", "a": "last", "A": -1e3, "'": "{"}"""
    members_df = spark.range(1).select(F.inline(parse_object_members(F.lit(text))))
    keys_by_type = {
        "number": "cA",
        "string": [*"abdh'", ""],
        "object": "e",
        "array": "f",
    }
    keys_by_type |= {"boolean": "g", "null": "i"}
    assert_same_rows(
        members_df,
        [(key, json_type) for json_type, keys in keys_by_type.items() for key in keys],
    )


def test_replay_messages_match_producer_schema_and_format(spark):
    edge_case_event = make_event(
        event_id='a"\nb', driver_id=None, speed_kmh=NAN, ingestion_ts=None, lat=1e-7
    )
    edge_case_event |= {
        "event_ts": datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
        "lon": -0.0,
    }
    normal_event = make_event(
        event_id="plain", event_ts=datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    )
    messages_df = to_replay_messages(
        make_events_df(spark, [edge_case_event, edge_case_event, normal_event])
    )
    lines = [row["value"] for row in collect_rows(messages_df)]
    first, second = (json.loads(line) for line in sorted(lines))
    assert not any("\n" in line for line in lines)
    assert list(first) == list(second) == list(PAYLOAD_FIELDS)
    assert (first["event_id"], first["driver_id"], first["ingestion_ts"]) == (
        'a"\nb',
        None,
        None,
    )
    assert (first["lat"], repr(first["lon"]), first["speed_kmh"]) == (
        1e-7,
        "-0.0",
        "NaN",
    )
    assert first["timestamp"] == "1969-12-31T23:59:59.000500+00:00"
    assert second["timestamp"] == "2025-03-09T02:30:00+00:00"


def test_replay_export_round_trips_exactly(spark, sample_dir):
    exported_df = event_replay_export(spark, sample_dir)
    decoded_df = decode(exported_df.select("msg_value")).select(*EVENT_COLUMNS)
    events_df = Dataset(spark, sample_dir).events.select(*EVENT_COLUMNS)
    assert sorted(map(repr, collect_rows(decoded_df))) == sorted(
        set(map(repr, collect_rows(events_df)))
    )
    for row in collect_rows(exported_df):
        payload = json.loads(row.pop("msg_value"))
        assert list(row.values()) == [
            payload["event_id"],
            payload["timestamp"],
            payload["ingestion_ts"],
        ]
