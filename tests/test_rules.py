"""Edge cases for validation, labelling and window aggregation, with hand-computed expectations."""

import math
from decimal import ROUND_FLOOR, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.geo import great_circle_m, rounded_position
from fleetlake.operators.stations import label_events
from fleetlake.operators.window_metrics import combine_windows, compute_window_metrics
from tests.builders import (
    NAN,
    timestamp_at,
    make_event,
    make_events_df,
    make_station,
    make_stations_df,
)
from tests.compare import assert_same_rows, collect_rows

STATIONS = [
    make_station(0, previous=[(10.0001, 20.0), None, (None, 21.0)]),
    make_station(1, lat=11.0, previous=None, max_speed=None),
    make_station(2, lat=None, lon=None),
    make_station(3, lat=0.0, lon=0.0),
]


def evaluate_cases(spark, cases, result_col):
    """Evaluate a column on one event per case, using the case's fields to override the defaults."""
    events_df = make_events_df(
        spark, [make_event(driver_id=i) | case[0] for i, case in enumerate(cases)]
    )
    labelled_df = label_events(
        events_df, make_stations_df(spark, STATIONS), keep_unknown=True
    )
    actual = [
        row[0] for row in labelled_df.orderBy("driver_id").select(result_col).collect()
    ]
    return [(fields, value) for (fields, _), value in zip(cases, actual)]


def test_first_matching_label_takes_precedence(spark):
    cases = [
        ({}, "NORMAL"),
        ({"lat": 10.0001}, "NORMAL"),
        ({"lat": 10.0000004}, "NORMAL"),
        ({"lat": 10.0000006}, "OFF_ROUTE"),
        ({"lat": 11.0}, "OFF_ROUTE"),
        ({"lat": NAN, "lon": 21.0}, "OFF_ROUTE"),
        ({"lat": 1e300}, "OFF_ROUTE"),
        ({"next_station": 3, "lat": NAN, "lon": NAN}, "OFF_ROUTE"),
        ({"next_station": 3, "lat": -4e-7, "lon": 4e-7}, "NORMAL"),
        ({"next_station": 2}, "OFF_ROUTE"),
        ({"lat": 12.0, "speed_kmh": 90.0, "acceleration_ms2": -9.0}, "OFF_ROUTE"),
        ({"speed_kmh": 50.01, "acceleration_ms2": -9.0}, "OVERSPEED"),
        ({"speed_kmh": 50.0}, "NORMAL"),
        ({"speed_kmh": NAN}, "NORMAL"),
        ({"next_station": 1, "lat": 11.0, "speed_kmh": 200.0}, "NORMAL"),
        ({"acceleration_ms2": -3.01}, "HARSH_BRAKE"),
        ({"acceleration_ms2": -3.0}, "NORMAL"),
        ({"acceleration_ms2": NAN}, "NORMAL"),
        ({"acceleration_ms2": None}, "NORMAL"),
        ({"next_station": -1}, None),
        ({"next_station": 4}, None),
        ({"next_station": None}, None),
    ]
    assert evaluate_cases(spark, cases, "event_type") == cases


def test_risk_level_upper_bounds_are_inclusive(spark):
    cases = [
        ({"speed_kmh": 40.0}, "LOW"),
        ({"speed_kmh": 40.01}, "MEDIUM"),
        ({"speed_kmh": 50.0}, "MEDIUM"),
        ({"speed_kmh": 50.01}, "HIGH"),
        ({"speed_kmh": NAN}, None),
        ({"next_station": 1}, None),
    ]
    assert evaluate_cases(spark, cases, rules.risk_level()) == cases


def test_lake_reject_reason_reports_first_failed_rule(spark):
    cases = [
        ({"lat": -90.0, "lon": 180.0, "speed_kmh": 0.0, "event_id": ""}, None),
        ({"speed_kmh": NAN, "next_station": None, "ingestion_ts": None}, None),
        ({"event_id": None, "bus_id": None}, "event_id"),
        ({"bus_id": None, "lat": None}, "bus_id"),
        ({"lat": None, "lon": None}, "lat"),
        ({"lon": None, "lat": 91.0}, "lon"),
        ({"event_ts": None, "lat": 91.0}, "event_ts"),
        ({"lat": 90.000001, "lon": 181.0}, "lat_range"),
        ({"lat": NAN}, "lat_range"),
        ({"lon": NAN, "speed_kmh": -1.0}, "lon_range"),
        ({"speed_kmh": -0.01}, "speed"),
        ({"speed_kmh": None}, "speed"),
    ]
    assert evaluate_cases(spark, cases, rules.lake_reject_reason()) == cases


def metrics_of(spark, rows):
    return compute_window_metrics(
        make_events_df(spark, rows).withColumn("event_type", F.lit("")), "event_ts"
    )


def test_window_includes_start_and_excludes_end(spark):
    windows_df = metrics_of(
        spark, [make_event(0), make_event(29.999999), make_event(30)]
    )
    assert_same_rows(
        windows_df.select("window_ts", "total_events"),
        [(timestamp_at(30), 2), (timestamp_at(60), 1)],
    )


def test_window_means_are_exact_and_round_ties_toward_positive_infinity(spark):
    speeds = [
        [1.005],
        [2.675],
        [-1.005],
        [0.01, 0.02],
        [10.004999999999999],
        [1.0, NAN],
    ]
    speeds += [[1e300, 1.0], [math.inf, 1.0]]
    rows = [
        make_event(bus_id=bus_id, speed_kmh=v)
        for bus_id, values in enumerate(speeds)
        for v in values
    ]
    expected_means = [1.01, 2.68, -1.0, 0.02, 10.0, NAN, 5e299, math.inf]
    assert_same_rows(
        metrics_of(spark, rows).select("bus_id", "avg_speed"), enumerate(expected_means)
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-9000, 90000), min_size=1, max_size=6), min_size=20)
)
def test_window_means_are_independent_of_batch_split(spark, speed_thousandths):
    rows = [
        make_event(bus_id=n, speed_kmh=v / 1000)
        for n, group in enumerate(speed_thousandths)
        for v in group
    ]
    partial_metrics_df = metrics_of(spark, rows[::2]).unionByName(
        metrics_of(spark, rows[1::2])
    )
    for row in collect_rows(combine_windows(partial_metrics_df)):
        group = speed_thousandths[row["bus_id"]]
        mean = Decimal(sum(group)) / 1000 / len(group) + Decimal("0.005")
        assert row["avg_speed"] == float(mean.quantize(Decimal("0.01"), ROUND_FLOOR))


def test_great_circle_distance_handles_antipodes_and_antimeridian(spark):
    pairs = [
        (0, 8.0, 0.0, -8.0, 180.0),
        (1, 0.0, 179.5, 0.0, -179.5),
        (2, None, 0.0, 0.0, 0.0),
    ]
    pairs_df = spark.createDataFrame(
        pairs, "n int, a double, b double, c double, d double"
    )
    distances_df = pairs_df.select("n", F.round(great_circle_m("a", "b", "c", "d")))
    assert_same_rows(distances_df, [(0, 20_015_087.0), (1, 111_195.0), (2, None)])


def test_event_is_on_route_iff_rounded_position_matches_station(spark):
    microdegrees = range(4_100_000, 4_102_000)
    stations = [make_station(n, lat=n / 1e6) for n in microdegrees]
    midpoint_events = [
        make_event(next_station=n, lat=float(f"{n - 1}.5e-6")) for n in microdegrees
    ]
    labelled_df = label_events(
        make_events_df(spark, midpoint_events), make_stations_df(spark, stations)
    )
    rounded_rows = collect_rows(labelled_df.withColumns(rounded_position()))
    pairs = {
        (row["lat"] == row["next_station"] / 1e6, row["event_type"])
        for row in rounded_rows
    }
    assert pairs == {(True, "NORMAL"), (False, "OFF_ROUTE")}
