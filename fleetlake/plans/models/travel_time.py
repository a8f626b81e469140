"""Predict a bus's travel time to the next station when it arrives at the current one."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import utc_hour
from fleetlake.functions.geo import great_circle_m
from fleetlake.operators.ordered import Ordering, with_previous_within
from fleetlake.operators.visits import MAX_HOP_SECONDS, find_legs
from fleetlake.plans.models import TRAIN_CUTOFF
from fleetlake.plans.models.effects import EffectsModel, clipped_residual
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

# The baseline uses only station coordinates, so it also covers segments with no history.
NOMINAL_STOP_SECONDS = 30
NOMINAL_M_PER_S = 7
NOMINAL_LENGTH_M = 350

PRIORS = {("hour",): 20, ("zone_id", "hour"): 40, ("bus_id",): 10, ("to_station",): 8}


def predict_travel_times(
    events: DataFrame, stations: DataFrame, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return actual and predicted travel seconds for legs starting at or after ``cutoff``.

    The distance-based baseline is scaled by hour, zone, bus and segment effects, fitted on legs
    that ended before the cutoff. An autoregressive term on the residual of the bus's immediately
    preceding leg then adjusts for the current driver and traffic.
    """
    examples = materialize(_build_examples(events, stations))
    is_training = F.col("to_ts") < cutoff
    model = EffectsModel.fit(examples.filter(is_training), "log_ratio", PRIORS)

    estimated = model.estimate(examples).withColumn(
        "surprise", clipped_residual("log_ratio")
    )
    ordering = Ordering.by_time(["bus_id"], ["from_ts", "from_station"])
    is_consecutive = F.col("previous.to_ts") == F.col("from_ts")
    lagged = materialize(
        with_previous_within(estimated, ordering, MAX_HOP_SECONDS, "to_ts", "surprise")
        .withColumn(
            "last_surprise",
            F.when(is_consecutive, F.col("previous.surprise")).otherwise(0.0),
        )
        .drop("previous")
    )
    log_ratio = F.col("estimate") + _fit_residual_autoregression(
        lagged.filter(is_training)
    ) * F.col("last_surprise")
    return lagged.filter(F.col("from_ts") >= cutoff).select(
        "bus_id",
        "from_station",
        F.col("from_ts").alias("arrival_ts"),
        "to_station",
        F.col("travel_s").alias("actual_s"),
        (F.col("nominal_s") * F.exp(log_ratio)).alias("predicted_s"),
    )


def travel_time_model(spark: SparkSession, location: Location) -> DataFrame:
    """Compare predicted and actual travel times to the next station over the holdout period."""
    data = Dataset(spark, location)
    return predict_travel_times(data.events, data.stations)


def _build_examples(events: DataFrame, stations: DataFrame) -> DataFrame:
    origins = stations.select("station_no", "lat", "lon").toDF(
        "from_station", "lat_a", "lon_a"
    )
    destinations = stations.select(
        F.col("station_no").alias("to_station"), "lat", "lon", "zone_id"
    )
    length_m = F.coalesce(
        great_circle_m("lat_a", "lon_a", "lat", "lon"), F.lit(NOMINAL_LENGTH_M)
    )
    nominal_s = F.least(
        length_m / NOMINAL_M_PER_S + NOMINAL_STOP_SECONDS, F.lit(MAX_HOP_SECONDS)
    )
    return (
        find_legs(events, stations)
        .join(origins, "from_station")
        .join(destinations, "to_station")
        .select(
            "bus_id",
            "from_station",
            "to_station",
            "zone_id",
            "from_ts",
            "to_ts",
            "travel_s",
            utc_hour("from_ts").alias("hour"),
            nominal_s.alias("nominal_s"),
            F.log(F.greatest("travel_s", F.lit(1.0)) / nominal_s).alias("log_ratio"),
        )
    )


def _fit_residual_autoregression(training_data: DataFrame) -> float:
    """Return the least-squares AR(1) coefficient of the leg residuals, clipped to [0, 1]."""
    residual, prev_residual = (
        F.rint(F.col(c) * 1000).cast("bigint") for c in ("surprise", "last_surprise")
    )
    slope = training_data.agg(
        F.try_divide(
            F.sum(residual * prev_residual), F.sum(prev_residual * prev_residual)
        )
    ).first()[0]
    return min(max(slope or 0.0, 0.0), 1.0)
