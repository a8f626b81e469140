"""Tests for model holdout accuracy, determinism and data leakage, and for sketch error bounds."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.plans.models import TRAIN_CUTOFF
from fleetlake.plans.models.anomalies import score_bus_days
from fleetlake.plans.models.brake_risk import predict_braking
from fleetlake.plans.models.driver_styles import (
    FEATURE_COLUMNS,
    cluster_styles,
    compute_driver_features,
)
from fleetlake.plans.models.speed_forecast import forecast_speeds
from fleetlake.plans.models.travel_time import predict_travel_times
from fleetlake.plans.safety.incidents import approx_off_route_cells
from fleetlake.plans.service.activity_sketches import approx_active_fleet
from fleetlake.plans.service.traffic import approx_speed_quantiles
from fleetlake.sources.dataset import Dataset
from fleetlake.statements import build_statement
from tests.awkward import BEFORE_MIDNIGHT, write_edge_case_dataset
from tests.builders import timestamp_at
from tests.compare import assert_same_rows, run_sql_definition, collect_rows, run_sql

PREDICTORS = {
    "predicted_s": (predict_travel_times, "arrival_ts", ["bus_id", "from_station"]),
    "brake_probability": (predict_braking, "event_ts", ["event_id"]),
    "predicted_speed": (forecast_speeds, "hour_ts", ["station_no"]),
}


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def query(data, columns, definition, clauses=""):
    return run_sql(
        f"SELECT {columns} FROM ({build_statement(definition)}) {clauses}",
        data.location,
    )


def compute_relative_mae(actual, predicted, train_targets):
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return (
        np.abs(actual - predicted).mean()
        / np.abs(actual - np.median(train_targets)).mean()
    )


def test_travel_time_predictions_beat_median_baseline(data):
    result = predict_travel_times(data.events, data.stations).toArrow()
    leg_filter = "WHERE to_stop = (from_stop + 1) % stop_count"
    columns = "bus_id, from_station, from_ts, to_station, travel_s"
    holdout_set = query(
        data, columns, "successive_visits", f"{leg_filter} AND from_ts >= '2025-03-08'"
    )
    train_set = query(
        data, "travel_s", "successive_visits", f"{leg_filter} AND to_ts < '2025-03-08'"
    )
    assert_same_rows(result.drop_columns("predicted_s"), holdout_set)
    assert (
        compute_relative_mae(result["actual_s"], result["predicted_s"], train_set[0])
        < 0.7
    )


def test_speed_forecasts_beat_median_baseline(data):
    result = forecast_speeds(data.events, data.stations).toArrow()
    columns = (
        "station_no, date_trunc('hour', event_ts) AS hour, count(*), avg(speed_kmh)"
    )
    clauses = (
        "WHERE isfinite(speed_kmh) AND speed_kmh > 0 GROUP BY 1, 2 HAVING count(*) >= 5"
    )
    holdout_set = query(
        data, columns, "labelled_events", f"{clauses} AND hour >= '2025-03-08'"
    )
    train_set = query(
        data, columns, "labelled_events", f"{clauses} AND hour < '2025-03-08'"
    )
    assert_same_rows(result.drop_columns("predicted_speed"), holdout_set)
    assert (
        compute_relative_mae(
            result["actual_speed"], result["predicted_speed"], train_set[3]
        )
        < 0.8
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_brake_risk_has_high_roc_auc_and_matches_base_rate(spark, data_root, size):
    data = Dataset(spark, str(data_root / size))
    result = predict_braking(data.events, data.stations).toArrow()
    holdout_set = query(
        data,
        "previous.event_id, bus_id, previous.event_ts, coalesce(acceleration_ms2 < -3, false)",
        "successive_events",
        "WHERE elapsed_s > 0 AND elapsed_s <= 30 AND previous.event_ts >= '2025-03-08'",
    )
    assert_same_rows(result.drop_columns("brake_probability"), holdout_set)
    labels = result["brakes_next"].to_pandas()
    probabilities = result["brake_probability"].to_pandas()
    roc_auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc > 0.85
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.3)


@pytest.mark.parametrize("output", PREDICTORS)
def test_predictions_are_independent_of_row_order_and_future_data(
    spark, sample_dir, output
):
    predict, time_col, key_cols = PREDICTORS[output]
    data = Dataset(spark, sample_dir)
    as_of_ts = TRAIN_CUTOFF + timedelta(days=1)
    truncated_df = data.events.where(F.col("event_ts") < as_of_ts).repartition(5)
    result_dfs = (
        predict(events_df, data.stations) for events_df in (truncated_df, data.events)
    )
    truncated_rows, full_rows = (
        set(df.select(*key_cols, time_col, output).collect()) for df in result_dfs
    )
    assert truncated_rows and truncated_rows < full_rows


@pytest.mark.parametrize("output", PREDICTORS)
@pytest.mark.parametrize("trained_seconds", [0, 900])
def test_predictions_are_finite_and_positive_with_edge_case_or_empty_training_data(
    spark, tmp_path, output, trained_seconds
):
    data = Dataset(spark, write_edge_case_dataset(tmp_path))
    predict = PREDICTORS[output][0]
    cutoff = timestamp_at(BEFORE_MIDNIGHT + trained_seconds)
    predictions = (
        predict(data.events, data.stations, cutoff).toArrow()[output].to_numpy()
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions > 0).all()
    )


def test_style_clusters_are_compact_ordered_and_deterministic(data):
    styles = cluster_styles(
        compute_driver_features(data.events, data.stations)
    ).toArrow()
    expected_features = query(
        data,
        """driver_id, avg(speed_kmh / max_speed), avg((speed_kmh > max_speed)::INT),
        avg((acceleration_ms2 < -3)::INT), avg(abs(acceleration_ms2))""",
        "labelled_events",
        """WHERE driver_id IS NOT NULL AND isfinite(speed_kmh + acceleration_ms2)
        AND speed_kmh > 0 AND max_speed > 0 GROUP BY 1 HAVING count(*) >= 30""",
    )
    assert_same_rows(styles.drop_columns("style_no"), expected_features)
    repartitioned_df = data.events.repartition(7)
    assert_same_rows(
        styles, cluster_styles(compute_driver_features(repartitioned_df, data.stations))
    )

    features = styles.to_pandas().set_index("style_no")[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby("style_no").mean()
    squared_distances = pd.DataFrame(
        {n: ((scaled_features - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["speed_ratio"].is_monotonic_increasing
    )
    assert (squared_distances.idxmin(axis=1) == scaled_features.index).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * (scaled_features**2).to_numpy().sum()
    )


def test_identical_drivers_share_one_cluster(spark):
    features_df = (
        spark.range(5)
        .toDF("driver_id")
        .withColumns(dict.fromkeys(FEATURE_COLUMNS, F.lit(0.1)))
    )
    assert_same_rows(cluster_styles(features_df).select("style_no"), [(1,)] * 5)


def test_faults_that_pass_rule_checks_are_flagged_with_correct_top_signal(data):
    baseline = collect_rows(score_bus_days(data.events, data.stations))
    assert sum(row["is_anomaly"] for row in baseline) < 0.1 * len(baseline)
    flagged_buses = {row["bus_id"] for row in baseline if row["is_anomaly"]}
    healthy_buses = sorted(
        {row["bus_id"] for row in baseline if row["event_count"] > 200} - flagged_buses
    )
    speed_fault_bus, accel_fault_bus, modem_fault_bus = random.Random(1).sample(
        healthy_buses, 3
    )

    # Synthetic faults: a speedometer reading 40% of true speed, a stuck accelerometer and a slow modem.
    def inject_fault(bus_id, column, value):
        return {
            column: F.when(F.col("bus_id") == bus_id, value).otherwise(F.col(column))
        }

    faulty_df = data.events.withColumns(
        inject_fault(speed_fault_bus, "speed_kmh", F.col("speed_kmh") * 0.4)
        | inject_fault(accel_fault_bus, "acceleration_ms2", F.lit(2.5))
        | inject_fault(
            modem_fault_bus,
            "ingestion_ts",
            F.col("ingestion_ts") + F.expr("INTERVAL 20 SECONDS"),
        )
    )
    top_signals_by_bus = defaultdict(set)
    for row in collect_rows(score_bus_days(faulty_df, data.stations)):
        if row["is_anomaly"]:
            top_signals_by_bus[row["bus_id"]].add(row["top_signal"])
    assert "speedometer_error_kmh" in top_signals_by_bus[speed_fault_bus]
    assert top_signals_by_bus[accel_fault_bus] == {"accelerometer_error"}
    assert top_signals_by_bus[modem_fault_bus] == {"log_upload_delay"}


@pytest.fixture(scope="module")
def labelled_rows(data):
    return collect_rows(run_sql_definition("labelled_rows", data.location))


def test_approx_distinct_counts_are_within_five_percent(spark, data, labelled_rows):
    groups = defaultdict(list)
    for row in labelled_rows:
        if row["route_id"] is not None:
            for date in (row["event_ts"].date(), None):
                groups[row["route_id"], date].append(row)
    estimates = collect_rows(approx_active_fleet(spark, data.location))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["route_id"], estimate["event_date"]]
        assert estimate["row_count"] == len(rows)
        for name, id_col in {
            "events": "event_id",
            "buses": "bus_id",
            "drivers": "driver_id",
        }.items():
            exact_count = len({row[id_col] for row in rows} - {None})
            assert estimate[f"approx_{name}"] == pytest.approx(exact_count, rel=0.05)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data, labelled_rows):
    groups = defaultdict(list)
    for row in labelled_rows:
        if row["route_id"] is not None and row["speed_kmh"] > 0:
            groups[row["route_id"], row["event_ts"].hour].append(row["speed_kmh"])
    estimates = collect_rows(approx_speed_quantiles(spark, data.location))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        speeds = sorted(groups[estimate["route_id"], estimate["hour_of_day"]])
        assert estimate["speed_count"] == len(speeds)
        for percent in (15, 50, 85):
            value = estimate[f"p{percent}_speed"]
            assert value in speeds
            assert (
                bisect.bisect_left(speeds, value)
                <= (percent + 1) / 100 * len(speeds) + 1
            )
            assert (
                bisect.bisect_right(speeds, value)
                >= (percent - 1) / 100 * len(speeds) - 1
            )


def test_heavy_hitters_are_cells_with_at_least_half_a_percent_of_off_route_events(
    spark, data, labelled_rows
):
    cell_counts = Counter(
        (round(row["lat"] * 1e6) // 1000, round(row["lon"] * 1e6) // 1000)
        for row in labelled_rows
        if row["event_type"] == "OFF_ROUTE"
    )
    total = cell_counts.total()
    expected = [
        (*cell, count, total)
        for cell, count in cell_counts.items()
        if count * 200 >= total
    ]
    assert expected
    assert_same_rows(approx_off_route_cells(spark, data.location), expected)
