"""Forecast the hourly mean speed of buses approaching each station."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import HOUR, period_start, add_seconds, utc_hour
from fleetlake.functions.rules import is_moving
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import join_stations
from fleetlake.plans.models import TRAIN_CUTOFF
from fleetlake.plans.models.effects import EffectsModel
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

MIN_HOURLY_EVENTS = 5

# The baseline uses only the speed limit, so it also covers stations with no traffic history.
NOMINAL_SHARE_OF_LIMIT = 0.6
NOMINAL_LIMIT_KMH = 50

PRIORS = {("hour",): 10, ("zone_id",): 20, ("zone_id", "hour"): 30, ("station_no",): 10}


def forecast_speeds(
    events: DataFrame, stations: DataFrame, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return actual and forecast mean speeds per station and hour from ``cutoff`` onwards.

    Only station-hours with at least ``MIN_HOURLY_EVENTS`` events are used. The speed-limit baseline
    is scaled by hour-of-day, zone and station effects, fitted on hours that ended by the cutoff.
    """
    hour_ts = period_start("event_ts", HOUR).alias("hour_ts")
    hourly_speeds = (
        deduplicate_events(
            events.filter(is_moving()), "next_station", hour_ts, "speed_kmh"
        )
        .groupBy("next_station", "hour_ts")
        .agg(
            F.count("*").alias("event_count"), F.avg("speed_kmh").alias("actual_speed")
        )
        .filter(F.col("event_count") >= MIN_HOURLY_EVENTS)
    )
    limit = F.when(F.col("max_speed") > 0, F.col("max_speed")).otherwise(
        NOMINAL_LIMIT_KMH
    )
    nominal_speed = limit * NOMINAL_SHARE_OF_LIMIT
    examples = materialize(
        join_stations(hourly_speeds, stations, "zone_id", "max_speed")
    ).withColumns(
        {
            "hour": utc_hour("hour_ts"),
            "log_ratio": F.log(F.col("actual_speed") / nominal_speed),
        }
    )
    training_data = examples.filter(add_seconds("hour_ts", HOUR) <= cutoff)
    model = EffectsModel.fit(training_data, "log_ratio", PRIORS)
    return model.estimate(examples.filter(F.col("hour_ts") >= cutoff)).select(
        "station_no",
        "hour_ts",
        "event_count",
        "actual_speed",
        (nominal_speed * F.exp("estimate")).alias("predicted_speed"),
    )


def station_speed_forecast(spark: SparkSession, location: Location) -> DataFrame:
    """Compare forecast and actual hourly speeds per station over the holdout period."""
    data = Dataset(spark, location)
    return forecast_speeds(data.events, data.stations)
