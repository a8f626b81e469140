"""Predict the probability of harsh braking in a bus's next reading."""

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import great_circle_m, position_key
from fleetlake.functions.numeric import clamp, finite_or_null
from fleetlake.functions.rules import is_harsh_brake
from fleetlake.operators.stations import join_stations, on_route_position_keys
from fleetlake.operators.steps import with_previous_event
from fleetlake.plans.models import TRAIN_CUTOFF
from fleetlake.schemas import MEASUREMENT_COLUMNS
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

HORIZON_SECONDS = 30
L2_REG_PARAM = 1e-5

# Smooth each driver's braking rate with this many pseudo-observations at the base rate.
DRIVER_EFFECT_PRIOR = 40
BASE_BRAKE_RATE = 0.05

# Cap on the number of approach points remaining before a stop, and their approximate spacing.
NEAR_POINTS = 5
POINT_SPACING_M = 30

# Quantized predictors from which the model's features are derived.
_PREDICTOR_COLUMNS = ("speed", "over_limit", "acceleration", "points_left", "habit")


def predict_braking(
    events: DataFrame, stations: DataFrame, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return the next-reading harsh braking label and probability for readings from ``cutoff`` on.

    A logistic regression is trained on readings whose next reading precedes the cutoff. They are
    pre-aggregated into a bounded number of predictor combinations, so the history is scanned once
    regardless of the number of training iterations.
    """
    examples = materialize(_build_examples(events, stations))
    is_training = F.col("next_ts") < cutoff
    driver_effects = materialize(_estimate_driver_effects(examples.filter(is_training)))
    enriched_examples = examples.join(
        driver_effects, ["driver_id", "braking"], "left"
    ).fillna(0.0, "habit")
    training_counts = (
        enriched_examples.filter(is_training)
        .groupBy(*_PREDICTOR_COLUMNS)
        .agg(F.count("*").alias("readings"), F.count_if("brakes_next").alias("brakes"))
    )
    log_odds = _fit_log_odds(materialize(training_counts))
    return enriched_examples.filter(F.col("event_ts") >= cutoff).select(
        "event_id",
        "bus_id",
        "event_ts",
        "brakes_next",
        (1 / (1 + F.exp(-log_odds))).alias("brake_probability"),
    )


def harsh_brake_model(spark: SparkSession, location: Location) -> DataFrame:
    """Return predicted harsh braking probabilities and actual outcomes for the holdout period."""
    data = Dataset(spark, location)
    return predict_braking(data.events, data.stations)


def _build_examples(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a labelled example for each reading followed by another within ``HORIZON_SECONDS``.

    Predictors use only the reading itself and its station.
    """
    value_columns = ("driver_id", "next_station", *MEASUREMENT_COLUMNS)
    steps = with_previous_event(events, *value_columns, within_seconds=HORIZON_SECONDS)
    readings = steps.filter(F.col("elapsed_s") > 0).select(
        "bus_id",
        "previous.*",
        F.col("event_ts").alias("next_ts"),
        is_harsh_brake().eqNullSafe(True).alias("brakes_next"),
    )
    station_position = F.struct("lat", "lon").alias("own")
    enriched_readings = join_stations(
        readings,
        stations,
        "max_speed",
        station_position,
        on_route_position_keys().alias("keys"),
        how="left",
    )
    point_index = F.array_position("keys", position_key())
    points_left = F.when(
        point_index > 0, F.pmod(1 - point_index, F.size("keys"))
    ).otherwise(great_circle_m("lat", "lon", "own.lat", "own.lon") / POINT_SPACING_M)
    speed = F.col("speed_kmh")
    return enriched_readings.select(
        "event_id",
        "bus_id",
        "driver_id",
        "event_ts",
        "next_ts",
        "brakes_next",
        is_harsh_brake().eqNullSafe(True).alias("braking"),
        _quantize(speed, step=4, low=0, high=100, missing=28).alias("speed"),
        _quantize(speed - F.col("max_speed"), 8, low=-40, high=24, missing=-16).alias(
            "over_limit"
        ),
        _quantize(F.col("acceleration_ms2"), 1, low=-8, high=8, missing=0).alias(
            "acceleration"
        ),
        _quantize(points_left, 1, low=0, high=NEAR_POINTS, missing=NEAR_POINTS).alias(
            "points_left"
        ),
    )


def _estimate_driver_effects(training_examples: DataFrame) -> DataFrame:
    """Estimate each driver's tendency to start and to continue harsh braking.

    Each effect is the quantized log ratio of the driver's smoothed rate to the base rate.
    """
    smoothed_rate = (
        F.count_if("brakes_next") + DRIVER_EFFECT_PRIOR * BASE_BRAKE_RATE
    ) / (F.count("*") + DRIVER_EFFECT_PRIOR)
    driver_effect = _quantize(
        F.log(smoothed_rate / BASE_BRAKE_RATE), 0.5, low=-4, high=3, missing=0
    )
    return training_examples.groupBy("driver_id", "braking").agg(
        driver_effect.alias("habit")
    )


def _quantize(
    value: Column, step: float, low: float, high: float, missing: float
) -> Column:
    imputed = F.coalesce(finite_or_null(value), F.lit(missing))
    return F.rint(clamp(imputed, low, high) / step) * step


def _feature_columns() -> dict[str, Column]:
    """Return the model's feature expressions by name.

    Speed interacts with distance to the stop, because how much a bus slows depends on both.
    """
    log_speed = F.log(F.col("speed") / 30 + 0.1)
    acceleration = F.col("acceleration") / 4
    deceleration = F.least(acceleration, F.lit(0))
    driver_effect = F.col("habit")
    features = {
        "log_speed": log_speed,
        "log_speed_squared": log_speed**2,
        "excess": F.col("over_limit") / 20,
        "slowing": deceleration,
        "slowing_squared": deceleration**2,
        "gaining": F.greatest(acceleration, F.lit(0)),
        "habitual": driver_effect,
        "habitual_when_slowing": driver_effect * deceleration,
    }
    for points in range(NEAR_POINTS):
        indicator = (F.col("points_left") == points).cast("double")
        features |= {
            f"at_{points}": indicator,
            f"log_speed_at_{points}": indicator * log_speed,
        }
    return features


def _fit_log_odds(training_counts: DataFrame) -> Column:
    """Fit the logistic regression and return its log-odds as a column expression.

    Falls back to the smoothed base rate if the labels or the predictors do not vary.
    """
    totals = training_counts.agg(
        F.sum("readings"), F.sum("brakes"), F.count("*")
    ).first()
    reading_count, brake_count, group_count = (total or 0 for total in totals)
    if brake_count in (0, reading_count) or group_count == 1:
        smoothed_rate = (brake_count + BASE_BRAKE_RATE) / (reading_count + 1)
        return F.lit(math.log(smoothed_rate / (1 - smoothed_rate)))

    features = _feature_columns()
    training_data = training_counts.withColumns(
        {**features, "label": F.col("brakes") / F.col("readings")}
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training_data
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="readings", regParam=L2_REG_PARAM
    )
    model = estimator.fit(vectors)
    # Round for reproducibility: the last digits depend on the order in which partial sums merge.
    terms = (
        round(float(c), 5) * value
        for c, value in zip(model.coefficients, features.values())
    )
    return sum(terms, F.lit(round(model.intercept, 5)))
