"""Tests comparing skew-resistant operators with Python reference implementations on random rows."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fleetlake.functions.numeric import floor_div
from fleetlake.operators import graphs, ordered, steps
from fleetlake.operators.chains import sessionize
from fleetlake.operators.distribution import (
    count_where,
    mean,
    percentile,
    build_cumulative_counts,
)
from fleetlake.operators.graphs import connected_components, shortest_paths
from fleetlake.operators.ordered import (
    Ordering,
    collapse_runs,
    with_previous,
    with_running_aggregate,
)
from fleetlake.operators.spans import aggregate_around_anchors
from tests.builders import timestamp_at, make_event, make_events_df
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    """Return random (key, position, value) rows, skewed towards key 1 and including null keys."""
    rng = random.Random(3)
    positions = rng.sample(range(-400, 400), 500)
    return [
        (rng.choice([1, 1, 1, 2, None]), p, rng.choice([1, 1, 1, 1, 2, None]))
        for p in positions
    ]


@pytest.fixture(params=[(1, False), (9, False), (9, True), (1000, False)], ids=str)
def ordering(request, spark):
    slice_width, descending = request.param
    return Ordering(["key"], ["place"], floor_div("place", slice_width), descending)


def make_df_with_duplicates(spark, rows):
    """Create a DataFrame from the rows, duplicating every third row."""
    return spark.createDataFrame(
        rows + rows[::3], "key int, place bigint, value bigint"
    )


def group_sorted_rows_by_key(rows, descending):
    by_key = defaultdict(list)
    for key, position, value in sorted(
        rows, key=lambda row: row[1], reverse=descending
    ):
        by_key[key].append((position, value))
    return by_key.items()


def test_previous_rows_are_found_across_slice_boundaries(spark, rows, ordering):
    expected = [
        (key, position, *previous)
        for key, sequence in group_sorted_rows_by_key(rows, ordering.descending)
        for previous, (position, _) in zip([(None, None), *sequence], sequence)
    ]
    lagged_df = with_previous(make_df_with_duplicates(spark, rows), ordering, "value")
    assert_same_rows(
        lagged_df.select("key", F.col("place").alias("own"), "previous.*"), expected
    )


def test_running_totals_accumulate_across_slice_boundaries(spark, rows, ordering):
    def sum_values(items):
        return sum(value for _, value in items if value) or None

    expected = [
        (key, *sequence[index], sum_values(sequence[:index]), sum_values(sequence))
        for key, sequence in group_sorted_rows_by_key(rows, ordering.descending)
        for index in range(len(sequence))
    ]
    df = make_df_with_duplicates(spark, rows).distinct()
    assert_same_rows(
        with_running_aggregate(df, ordering, F.col("value"), F.sum), expected
    )


@pytest.mark.parametrize(("values", "least_rows"), [((1, 2), 3), ((2,), 1)])
def test_runs_are_merged_across_slice_boundaries(
    spark, rows, ordering, values, least_rows
):
    runs = [
        (key, [position for position, _ in group])
        for key, sequence in group_sorted_rows_by_key(rows, ordering.descending)
        for value, group in itertools.groupby(sequence, lambda item: item[1])
        if value in values
    ]
    result_df = collapse_runs(
        make_df_with_duplicates(spark, rows).withColumn("total", F.col("place")),
        ordering,
        lambda previous, current: previous["value"] == current["value"],
        lambda row: row["value"].isin(*values),
        least_rows,
        measures={"total": F.sum},
    )
    boundary_cols = F.col("first.place").alias("from"), F.col("last.place").alias("to")
    expected_runs = [(key, run) for key, run in runs if len(run) >= least_rows]
    assert_same_rows(
        result_df.select("key", *boundary_cols, "row_count", "total"),
        [(key, run[0], run[-1], len(run), sum(run)) for key, run in expected_runs],
    )


@pytest.mark.parametrize("crowded_rows", [50, ordered.CROWDED_ROWS])
@pytest.mark.parametrize("within_seconds", [None, 3])
def test_with_previous_event_deduplicates_with_or_without_skew_handling(
    spark, monkeypatch, crowded_rows, within_seconds
):
    rng = random.Random(4)
    seconds = itertools.accumulate(
        rng.choice([0, 1, 3, 3.000001, 30, 400]) for _ in range(400)
    )
    rows = [make_event(second) for second in seconds]
    expected = [(rows[0]["event_id"], None)]
    for previous, current in itertools.pairwise(rows):
        gap_seconds = (current["event_ts"] - previous["event_ts"]).total_seconds()
        is_recent = gap_seconds <= (within_seconds or math.inf)
        expected.append(
            (current["event_id"], previous["event_id"] if is_recent else None)
        )

    monkeypatch.setattr(ordered, "CROWDED_ROWS", crowded_rows)
    events_df = make_events_df(spark, rows + rows[::2] + rows[7:8] * 200)
    result_df = steps.with_previous_event(events_df, within_seconds=within_seconds)
    assert_same_rows(
        result_df.select("event_id", F.col("previous.event_id").alias("before")),
        expected,
    )


def test_skewed_timestamp_is_split_across_slices_and_preserves_order(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 1000)
    rows = (
        [make_event(-1)]
        + [make_event(0.000001) for _ in range(20_000)]
        + [make_event(1)]
    )
    events_df = make_events_df(spark, rows)
    deduplicated_df, ordering, is_skewed = steps.order_events_by_bus(events_df)
    assert is_skewed
    assert (
        deduplicated_df.groupBy(ordering.slice_no)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )

    event_ids = [row["event_id"] for row in rows]
    result_df = steps.with_previous_event(events_df).select(
        "event_id", F.col("previous.event_id").alias("before")
    )
    assert_same_rows(result_df, zip(event_ids, [None, *event_ids]))


def test_session_continues_at_max_gap_and_splits_one_microsecond_later(spark):
    events_df = make_events_df(
        spark, [make_event(s) for s in (0, 0, 120, 240, 360.000001, 361, 900)]
    )
    assert_same_rows(
        sessionize(events_df, ["bus_id"], "event_ts", 120),
        [
            (1, timestamp_at(0), timestamp_at(240), 4),
            (1, timestamp_at(360.000001), timestamp_at(361), 2),
            (1, timestamp_at(900), timestamp_at(900), 1),
        ],
    )


def test_percentiles_match_numpy_across_magnitudes(spark):
    rng = random.Random(5)
    groups = {
        1: [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(400)],
        2: [float(rng.randrange(4)) for _ in range(101)],
        3: [7.5],
        None: [0.0, -0.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (4, None)], "key int, x double")
    quantiles = [0.0, 0.15, 0.5, 0.99, 1.0]
    agg_exprs = [count_where(), mean(), *map(percentile, quantiles)]
    result_df = build_cumulative_counts(df, ["key"], "x").groupBy("key").agg(*agg_exprs)
    expected = [
        (
            key,
            len(values) + 1,
            math.fsum(values) / len(values),
            *np.quantile(values, quantiles),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, [*expected, (4, 1, *[None] * 6)])


def test_aggregate_around_anchors_matches_brute_force(spark):
    rng = random.Random(8)
    seconds = [rng.randrange(200) + rng.choice([0, 0, 1e-6, -1e-6]) for _ in range(300)]
    rows = [
        make_event(s, bus_id=rng.randrange(3), speed_kmh=float(rng.randrange(90)))
        for s in seconds
    ]

    def aggregate_window(anchor, direction):
        speeds = [
            row["speed_kmh"]
            for row in rows
            if row["bus_id"] == anchor["bus_id"] and row["speed_kmh"] > 20
            if 0
            < direction * (row["event_ts"] - anchor["event_ts"]).total_seconds()
            <= 10
        ]
        return len(speeds), max(speeds, default=None)

    result_df = aggregate_around_anchors(
        make_events_df(spark, rows),
        keys=["bus_id"],
        time="event_ts",
        seconds=10,
        is_anchor=F.col("speed_kmh") < 60,
        carry=["event_id"],
        is_sample=F.col("speed_kmh") > 20,
        measures={"top": (F.max, "speed_kmh")},
    )
    assert_same_rows(
        result_df.drop("bus_id", "event_ts"),
        [
            (r["event_id"], *aggregate_window(r, -1), *aggregate_window(r, 1))
            for r in rows
            if r["speed_kmh"] < 60
        ],
    )


@pytest.mark.parametrize("block_edges", [40, 10_000])
def test_shortest_paths_match_bellman_ford(spark, block_edges):
    rng = random.Random(11)
    edges = [(node, node + 1, float(rng.randrange(3))) for node in range(60)]
    edges += [
        (rng.randrange(90), rng.randrange(70), rng.uniform(0, 60)) for _ in range(60)
    ]
    distances = {0: 0.0}
    for _, (source, target, cost) in itertools.product(range(90), edges):
        if source in distances:
            distances[target] = min(
                distances.get(target, math.inf), distances[source] + cost
            )
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint, cost double")
    assert_same_rows(
        shortest_paths(edges_df, spark.range(1).toDF("node"), block_edges),
        distances.items(),
    )


@pytest.mark.parametrize("block_edges", [60, 10_000])
def test_connected_components_are_labelled_by_min_node_id(spark, block_edges):
    nodes = random.Random(13).sample(range(-500, 500), 300)
    paths = [nodes[:200], nodes[200:290], nodes[290:299], nodes[299:] * 2]
    edges = [edge for path in paths for edge in itertools.pairwise(path)]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
    expected = {(node, min(path)) for path in paths for node in path}
    assert_same_rows(connected_components(edges_df, block_edges), expected)


def test_graph_smaller_than_one_block_is_partitioned_across_cores(
    spark, monkeypatch, tmp_path
):
    def log_edge_count(edges):
        with (tmp_path / str(TaskContext.get().taskAttemptId())).open("a") as log:
            print(len(edges), file=log)
        return edges

    contract = graphs._contract_block
    explore = graphs._explore_block
    monkeypatch.setattr(
        graphs, "_contract_block", lambda edges: contract(log_edge_count(edges))
    )
    monkeypatch.setattr(
        graphs,
        "_explore_block",
        lambda nodes, edges: explore(nodes, log_edge_count(edges)),
    )
    hub = F.col("id") - F.col("id") % 100
    edges_df = spark.range(60_000).select(
        hub.alias("source"), F.col("id").alias("target"), F.lit(1.0).alias("cost")
    )
    components_df = connected_components(edges_df)
    paths_df = shortest_paths(edges_df, spark.range(0, 60_000, 100).toDF("node"))
    assert_same_rows(
        components_df, [(node, node - node % 100) for node in range(60_000)]
    )
    assert_same_rows(
        paths_df, [(node, float(node % 100 > 0)) for node in range(60_000)]
    )
    assert (
        max(sum(map(int, log.read_text().split())) for log in tmp_path.iterdir())
        < 40_000
    )
