"""Test spatial jobs against brute-force implementations and synthetic trips with known ground truth."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import steps
from fleetlake.operators.ordered import Ordering
from fleetlake.operators.stations import label_events
from fleetlake.operators.trellis import Trellis, compute_boundary_costs
from fleetlake.plans.safety.near_misses import find_near_misses
from fleetlake.plans.service.travel import hub_travel_times
from fleetlake.plans.tracks import simplification
from fleetlake.plans.tracks.detours import detour_areas
from fleetlake.plans.tracks.matching import map_matching, match_tracks
from fleetlake.plans.tracks.shapes import propose_stations
from fleetlake.plans.tracks.simplification import simplify_tracks, track_simplification
from fleetlake.sources.dataset import Dataset
from tests.awkward import write_edge_case_dataset
from tests.builders import (
    add_to_dataset,
    make_event,
    make_events_df,
    make_station,
    make_stations_df,
)
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
)

DEGREES_PER_METRE = 1 / 111_195


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


def haversine_metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(
        math.radians, (a["lat"], a["lon"], b["lat"], b["lon"])
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return 12_742_000 * math.asin(
        math.sqrt(
            sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
        )
    )


def douglas_peucker(events):
    """Simplify each track with a sequential reference implementation of Douglas-Peucker."""
    tracks = []
    for row in sorted(
        events, key=lambda e: (e["bus_id"], e["event_ts"], e["event_id"])
    ):
        last = tracks[-1][-1] if tracks else None
        same_bus = last and last["bus_id"] == row["bus_id"]
        if not same_bus or (row["event_ts"] - last["event_ts"]).total_seconds() > 300:
            tracks.append([])
        tracks[-1].append(row)
    for track in tracks:
        lon_scale = math.cos(math.radians(track[0]["lat"]))
        points = [
            complex(row["lon"] * lon_scale, row["lat"]) / DEGREES_PER_METRE
            for row in track
        ]
        retained_indices, segments = {0, len(track) - 1}, [(0, len(track) - 1)]
        while segments:
            first, last = segments.pop()
            chord = points[last] - points[first]
            distances = {}
            for index in range(first + 1, last):
                offset = points[index] - points[first]
                chord_fraction = min(max((offset / chord).real, 0), 1) if chord else 0
                distances[index] = abs(offset - chord_fraction * chord)
            if (max_distance := max(distances.values(), default=0)) > 15:
                pivot = min(
                    index for index, d in distances.items() if d >= max_distance - 1e-6
                )
                retained_indices.add(pivot)
                segments += [(first, pivot), (pivot, last)]
        for row in (track[index] for index in retained_indices):
            start_ts = track[0]["event_ts"]
            yield row["event_id"], row["bus_id"], start_ts, row["event_ts"], row[
                "lat"
            ], row["lon"]


def test_simplified_tracks_match_reference_douglas_peucker(spark, data_dir):
    events = collect_rows(run_sql_definition("unique_events", data_dir))
    assert_same_rows(track_simplification(spark, data_dir), douglas_peucker(events))


def test_distributed_splitting_of_long_tracks_matches_reference(spark):
    rng = random.Random(6)
    rows = [
        make_event(
            n * 7,
            lat=10 + 400 * DEGREES_PER_METRE * math.sin(n / 25),
            lon=20 + rng.randrange(3) * 9 * DEGREES_PER_METRE,
        )
        for n in range(300)
    ]
    rows += [
        make_event(n // 2, bus_id=2, lat=10 + n // 2 * DEGREES_PER_METRE)
        for n in range(200)
    ]
    rows += [
        make_event(9000),
        make_event(0, bus_id=3),
        make_event(300, bus_id=3),
        make_event(600.000001, bus_id=3),
    ]
    events_df = make_events_df(spark, rows + rows[-1:] * 150)
    assert_same_rows(simplify_tracks(events_df, piece_limit=100), douglas_peucker(rows))


def test_split_pass_count_is_independent_of_lap_count(spark, monkeypatch):
    original_split = simplification._split
    pass_counts = Counter()

    def split_spy(*args):
        pass_counts[num_laps] += 1
        return original_split(*args)

    monkeypatch.setattr(simplification, "_split", split_spy)
    polar_points = [
        (n * math.tau / 40, 500 + 150 * math.sin(n * math.tau / 8)) for n in range(40)
    ]
    lap = [
        offset_to_coordinates(radius * math.sin(angle), radius * math.cos(angle))
        for angle, radius in polar_points
    ]
    for num_laps in (4, 64):
        rows = [make_event(5 * n, **point) for n, point in enumerate(lap * num_laps)]
        actual_df = simplify_tracks(make_events_df(spark, rows), piece_limit=100)
        assert_same_rows(actual_df, douglas_peucker(rows))
    assert pass_counts == {4: 1, 64: 1}


def test_simplified_random_tracks_match_reference_with_low_repeat_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(simplification, "_REPEATS_PER_PASS", 20)
    rng = random.Random(7)
    moves = [complex(rng.randint(-1, 1), rng.randint(-1, 1)) * 20 for _ in range(500)]
    rows = [
        make_event(n, **offset_to_coordinates(offset.real, offset.imag))
        for n, offset in enumerate(itertools.accumulate(moves))
    ]
    rows += [
        make_event(n, bus_id=2, **offset_to_coordinates(offset.real, offset.imag))
        for n, offset in enumerate(moves[:160])
    ]
    actual_df = simplify_tracks(make_events_df(spark, rows), piece_limit=60)
    assert_same_rows(actual_df, douglas_peucker(rows))


def test_simplification_handles_laps_exceeding_repeat_limit_before_long_stop(
    spark, monkeypatch
):
    monkeypatch.setattr(simplification, "_REPEATS_PER_PASS", 20)
    lap = [
        offset_to_coordinates(0, 0),
        offset_to_coordinates(400, 0),
        offset_to_coordinates(400, 300),
        offset_to_coordinates(0, 300),
    ]
    rows = [make_event(n, **point) for n, point in enumerate(lap * 40 + lap[:1] * 140)]
    actual_df = simplify_tracks(make_events_df(spark, rows), piece_limit=100)
    assert_same_rows(actual_df, douglas_peucker(rows))


def test_outline_rows_per_task_are_bounded_for_curves_and_lines(spark, monkeypatch):
    original_resolve = simplification._resolve

    def resolve_with_size_check(outline, piece_limit):
        if len(outline) > 150:
            raise ValueError(f"{len(outline)} outline rows in one task")
        return original_resolve(outline, piece_limit)

    monkeypatch.setattr(simplification, "_OUTLINE_ROWS", 150, raising=False)
    monkeypatch.setattr(simplification, "_resolve", resolve_with_size_check)
    tracks = [
        [
            offset_to_coordinates(900 * math.sin(n / 80), 900 * math.cos(n / 80))
            for n in range(240)
        ],
        [offset_to_coordinates(5 * n, 0) for n in range(240)],
        [offset_to_coordinates(5 * n, 40 * (20 < n < 220)) for n in range(240)],
    ]
    rows = [
        make_event(n, bus_id=bus_id, **point)
        for bus_id, track in enumerate(tracks)
        for n, point in enumerate(track)
    ]
    actual_df = simplify_tracks(make_events_df(spark, rows), piece_limit=100)
    assert_same_rows(actual_df, douglas_peucker(rows))


def test_detour_areas_match_flood_fill(spark, data_dir):
    events_by_id = {
        row["event_id"]: row
        for row in collect_rows(run_sql_definition("unique_events", data_dir))
    }
    events_by_cell = defaultdict(list)
    for off_route_event in collect_rows(
        run_sql_definition("off_route_events", data_dir)
    ):
        if off_route_event["distance_m"] is None or off_route_event["distance_m"] > 100:
            row = events_by_id[off_route_event["event_id"]]
            events_by_cell[
                round(row["lat"] * 1e6) // 1000, round(row["lon"] * 1e6) // 1000
            ].append(row)
    dense_cells = {cell for cell, rows in events_by_cell.items() if len(rows) >= 3}
    expected = []
    while dense_cells:
        area = [min(dense_cells)]
        dense_cells.remove(area[0])
        for y, x in area:
            neighbours = dense_cells & set(
                itertools.product(range(y - 1, y + 2), range(x - 1, x + 2))
            )
            dense_cells -= neighbours
            area += neighbours
        rows = [row for cell in area for row in events_by_cell[cell]]
        centroid = (
            math.fsum(row[axis] for row in rows) / len(rows) for axis in ("lat", "lon")
        )
        expected.append(
            (
                *area[0],
                len(area),
                len(rows),
                len({r["bus_id"] for r in rows}),
                *centroid,
            )
        )
    assert expected
    assert_same_rows(detour_areas(spark, data_dir), expected)


def test_hub_travel_times_match_bellman_ford(spark, data_dir):
    stations = collect_rows(Dataset(spark, data_dir).stations)
    stations_with_coords = [
        row for row in stations if row["lat"] is not None and row["lon"] is not None
    ]
    segments = collect_rows(run_sql_definition("segment_travel_times", data_dir))
    edges = [
        (segment["from_station"], segment["to_station"], segment["median_s"])
        for segment in segments
    ]
    edges += [
        (a["station_no"], b["station_no"], haversine_metres(a, b) / 1.25)
        for a, b in itertools.permutations(stations_with_coords, 2)
        if abs(a["lat"] - b["lat"]) < 0.01 and haversine_metres(a, b) <= 150
    ]
    min_costs = {min(row["station_no"] for row in stations): 0.0}
    changed = True
    while changed:
        changed = False
        for source, target, cost in edges:
            if min_costs.get(source, math.inf) + cost < min_costs.get(target, math.inf):
                min_costs[target], changed = min_costs[source] + cost, True
    expected = [
        (row["station_no"], min_costs.get(row["station_no"])) for row in stations
    ]
    assert_same_rows(hub_travel_times(spark, data_dir), expected)


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_near_misses_in_dense_data_match_all_pairs_scan(spark, tmp_path, crowd):
    rng = random.Random(9)
    rows = [
        make_event(
            rng.randrange(240) / 4,
            event_id=f"{rng.getrandbits(40):010x}",
            bus_id=rng.choice([7, 7, 7, 7, 1, 2]),
            lat=10
            + DEGREES_PER_METRE
            * rng.choice([0, 0, 0, 30, -30, rng.uniform(-2500, 2500)]),
            acceleration_ms2=rng.choice([0.0, -4.0]),
        )
        for _ in range(1500)
    ]
    dataset_dir = add_to_dataset(tmp_path, bus_events=rows)
    actual_df = find_near_misses(Dataset(spark, dataset_dir).events, crowd)
    assert_matches_definition(actual_df, "near_miss_candidates", dataset_dir)


def offset_to_coordinates(north_m, east_m=0.0):
    return {
        "lat": round(north_m * DEGREES_PER_METRE, 6),
        "lon": round(east_m * DEGREES_PER_METRE, 6),
    }


def build_two_way_route():
    """Build a route with four northbound stations 300 m apart and four southbound ones 30 m to the east."""
    northbound = [offset_to_coordinates(30 * n) for n in range(1, 41)]
    points = northbound + [offset_to_coordinates(30 * n, 30) for n in range(40, 0, -1)]
    coords = [tuple(point.values()) for point in points]
    return points, [
        make_station(n, *coords[10 * n + 9], coords[10 * n : 10 * n + 9])
        for n in range(8)
    ]


def test_matching_distinguishes_drift_and_jumps_from_detours(spark):
    points, stations = build_two_way_route()
    expected = {n: ("ON_ROUTE", n % 80 // 10) for n in range(400)}
    # The trip crosses a time slice boundary, and about half of its events have a null next_station.
    rows = [make_event(5 * n, event_id=str(n), **points[n % 80]) for n in expected]
    for n, row in enumerate(rows):
        row["next_station"] = expected[n][1] if n % 80 % 10 == 9 or n < 200 else None
    for n in (4, 244, 335):
        rows[n] |= offset_to_coordinates(30 * (n % 80 + 1), 24)
        expected[n] = "DRIFT", expected[n][1]
    for n, outlier in ((15, {"lat": 90.0}), (103, offset_to_coordinates(5000, 5000))):
        rows[n] |= outlier
        expected[n] = "JUMP", expected[n][1]
    for n, west_m in zip(range(172, 181), (70, 120, 160, 200, 200, 200, 160, 120, 70)):
        rows[n] |= offset_to_coordinates(30 * (n % 80 + 1), -west_m)
        expected[n] = "DETOUR", None

    matched_df = match_tracks(
        make_events_df(spark, rows + rows[:9]), make_stations_df(spark, stations)
    )
    actual = collect_rows(matched_df)
    assert len(actual) == len(expected)
    assert {
        int(r["event_id"]): (r["match_type"], r["matched_station"]) for r in actual
    } == expected


def test_long_track_matching_is_independent_of_slice_size(spark, monkeypatch):
    rng, (_, stations) = random.Random(8), build_two_way_route()
    # GPS noise is zero at the south end of the street and increases northwards.
    north_offsets = [n * 7 % 1200 for n in range(5000)]
    east_offsets = [
        5000 if rng.random() < 0.02 else rng.gauss(0, (north_m / 150) ** 2)
        for north_m in north_offsets
    ]
    rows = [
        make_event(n, next_station=None, **offset_to_coordinates(*offset))
        for n, offset in enumerate(zip(north_offsets, east_offsets))
    ]

    def run_matching(slice_seconds):
        ordering = Ordering.by_time(["bus_id"], ["event_ts", "event_id"], slice_seconds)
        monkeypatch.setattr(steps, "bus_ordering", lambda: ordering)
        return match_tracks(
            make_events_df(spark, rows), make_stations_df(spark, stations)
        ).toArrow()

    baseline = run_matching(86400)
    assert len(baseline) == 5000 and len(baseline["match_type"].unique()) == 4
    for slice_seconds in (1, 37):
        assert_same_rows(run_matching(slice_seconds), baseline)


def test_trellis_selects_minimum_cost_path():
    rng = np.random.default_rng(3)
    for _ in range(50):
        layer_sizes = rng.integers(1, 4, 6)
        num_states = layer_sizes.sum()
        emission_costs, transition_costs = rng.integers(
            0, 10**9, num_states
        ), rng.integers(0, 10**9, (num_states, num_states))
        paths = map(
            np.array,
            itertools.product(
                *np.split(np.arange(num_states), np.cumsum(layer_sizes)[:-1])
            ),
        )
        min_cost, best_path = min(
            (emission_costs[p].sum() + transition_costs[p[:-1], p[1:]].sum(), list(p))
            for p in paths
        )
        trellis = Trellis(
            np.arange(6) == 0,
            layer_sizes,
            emission_costs,
            lambda source, target: transition_costs[source, target],
        )
        (entry_costs,), (exit_costs,) = compute_boundary_costs(trellis.transfers())
        assert trellis.transfers()[0].min() == min_cost
        assert list(trellis.best_states(entry_costs, exit_costs)) == best_path


def test_matching_follows_route_through_station_with_null_route_id(spark):
    points, stations = build_two_way_route()
    stations[1]["route_id"] = None
    rows = [
        make_event(5 * n, event_id=str(n), next_station=None, **points[n])
        for n in range(39)
    ]
    matched_df = match_tracks(
        make_events_df(spark, rows), make_stations_df(spark, stations)
    )
    approach_df = matched_df.filter(F.col("event_id").cast("int").between(10, 18))
    assert_same_rows(
        approach_df.select("match_type", "matched_station"), [("ON_ROUTE", 1)] * 9
    )


def test_matching_recovers_masked_stations_in_sample(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    labelled_by_id = {
        row["event_id"]: row
        for row in collect_rows(label_events(dataset.events, dataset.stations))
    }
    masked_df = dataset.events.withColumn("next_station", F.lit(None).cast("bigint"))
    is_correct = [
        row["matched_station"] == expected["next_station"]
        for row in collect_rows(match_tracks(masked_df, dataset.stations))
        if (expected := labelled_by_id.get(row["event_id"]))
        and expected["event_type"] != "OFF_ROUTE"
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_most_isolated_off_route_events_in_sample_are_not_detours(spark, sample_dir):
    match_types = {
        row["event_id"]: row["match_type"]
        for row in collect_rows(map_matching(spark, sample_dir))
    }
    assert len(match_types) == run_sql_definition("unique_events", sample_dir).num_rows
    isolated_counts = Counter(
        match_types[episode["first_event_id"]]
        for episode in collect_rows(run_sql_definition("incident_episodes", sample_dir))
        if episode["event_type"] == "OFF_ROUTE" and episode["event_count"] == 1
    )
    assert isolated_counts["DETOUR"] < 0.03 * isolated_counts.total()


@pytest.mark.parametrize("noise_m", [0, 2])
def test_corrupted_stations_are_corrected_from_trips(spark, noise_m):
    rng = random.Random(12)
    points, expected_stations = build_two_way_route()
    rows = []
    for bus_id, (n, point) in itertools.product(range(40), enumerate(points[:40])):
        # One bus in ten takes a detour; one of those emits more events than all other buses combined.
        detour_offset = (
            80 * DEGREES_PER_METRE if bus_id % 10 == 0 and 12 <= n <= 16 else 0
        )
        for _ in range(50 if bus_id == 0 else 1):
            lat, lon = (
                value + rng.gauss(0, noise_m) * DEGREES_PER_METRE
                for value in point.values()
            )
            reading = {
                "lat": lat,
                "lon": lon + detour_offset,
                "speed_kmh": 0.0 if n % 10 == 9 else 20.0,
            }
            rows.append(
                make_event(5 * n, bus_id=bus_id, next_station=n // 10, **reading)
            )
    corrupted_stations = [dict(row) for row in expected_stations]
    corrupted_stations[1]["previous"] = None
    corrupted_stations[2]["previous"] = [
        *expected_stations[2]["previous"][:5],
        offset_to_coordinates(780, 60),
        *expected_stations[2]["previous"][6:],
    ]
    corrupted_stations[3]["lat"] = None

    proposed = propose_stations(
        make_events_df(spark, rows), make_stations_df(spark, corrupted_stations)
    )
    proposed = collect_rows(proposed.orderBy("station_no"))
    expected_verdicts = ["CONFIRMED", *["CORRECTED"] * 3, *["TOO_FEW_TRIPS"] * 4]
    assert [row["verdict"] for row in proposed] == expected_verdicts
    for actual, expected in zip(proposed, expected_stations):
        pairs = zip(
            [actual, *actual["previous"]],
            [expected, *expected["previous"]],
            strict=True,
        )
        assert max(haversine_metres(*pair) for pair in pairs) <= 2 * noise_m


def test_proposed_stations_reduce_off_route_events_for_holdout_buses(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    train_df = dataset.events.filter("bus_id % 3 > 0")
    holdout_df = dataset.events.filter("bus_id % 3 = 0")
    count_before, count_after = (
        label_events(holdout_df, stations_df).filter("event_type = 'OFF_ROUTE'").count()
        for stations_df in (
            dataset.stations,
            propose_stations(train_df, dataset.stations),
        )
    )
    assert count_after < 0.97 * count_before
