"""Detect days when a bus's telemetry deviates from the fleet's, even if no event violates a rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between, utc_date
from fleetlake.functions.numeric import clamp, finite_or_null
from fleetlake.functions.rules import is_moving
from fleetlake.operators.distribution import percentile, build_cumulative_counts
from fleetlake.operators.stations import join_stations
from fleetlake.operators.steps import with_previous_event, step_distance_m
from fleetlake.schemas import MEASUREMENT_COLUMNS
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

ANOMALY_SCORE_THRESHOLD = 5.0

# Consecutive readings are compared only if they are at most this far apart.
MAX_STEP_SECONDS = 30
MAX_STEP_M = 500

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_STDDEV = 1e-3


def score_bus_days(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute an ``anomaly_score`` per bus and day, and identify the most anomalous signal.

    The baseline is the fleet-wide median of each signal's daily mean. Deviations are scaled by the
    between-day spread, estimated from the IQR so that outliers do not inflate it, combined with the
    day's sampling error, so that days with few readings are not flagged by chance. The score is the
    largest absolute robust z-score across signals.
    """
    daily_signals = materialize(_aggregate_daily_signals(events, stations))
    baselines = (
        build_cumulative_counts(daily_signals, ["signal"], "observed")
        .groupBy("signal")
        .agg(
            percentile(0.5).alias("typical"),
            ((percentile(0.75) - percentile(0.25)) / _IQR_PER_STDDEV).alias("spread"),
        )
    )
    pooled_variance = F.try_divide(
        F.sum(F.col("variance") * F.col("samples")), F.sum("samples")
    )
    signal_variances = daily_signals.groupBy("signal").agg(
        pooled_variance.alias("noise")
    )
    sampling_variance = F.try_divide(F.greatest("noise", "variance"), "samples")
    scale = F.sqrt(F.col("spread") ** 2 + sampling_variance + _MIN_STDDEV**2)
    deviation = F.abs(F.col("observed") - F.col("typical")) / scale
    score = F.col("worst.deviation")
    return (
        daily_signals.join(baselines.join(signal_variances, "signal"), "signal")
        .withColumn("deviation", F.round(deviation, 6))
        .groupBy("bus_id", "service_date", "event_count")
        .agg(
            F.max(F.struct("deviation", "signal", "observed", "typical")).alias(
                "worst"
            ),
            F.count_if(F.col("deviation") >= ANOMALY_SCORE_THRESHOLD).alias(
                "unusual_signals"
            ),
        )
        .select(
            "bus_id",
            "service_date",
            "event_count",
            score.alias("anomaly_score"),
            (score >= ANOMALY_SCORE_THRESHOLD).alias("is_anomaly"),
            "unusual_signals",
            F.col("worst.signal").alias("top_signal"),
            "worst.observed",
            "worst.typical",
        )
    )


def telemetry_anomalies(spark: SparkSession, location: Location) -> DataFrame:
    """Score each bus and day for anomalies that the fixed rules miss."""
    data = Dataset(spark, location)
    return score_bus_days(data.events, data.stations)


def _signal_columns() -> dict[str, Column]:
    """Return the per-event signal expressions, which are null where a signal does not apply."""
    elapsed = F.col("elapsed_s")
    distance = F.col("step_m")
    speed = finite_or_null("speed_kmh")
    prev_speed = finite_or_null("previous.speed_kmh")
    acceleration = finite_or_null("acceleration_ms2")
    latency = seconds_between("event_ts", "ingestion_ts")
    is_valid_step = (elapsed > 0) & (distance <= MAX_STEP_M)
    speedometer_error = (speed + prev_speed) / 2 - F.try_divide(distance * 3.6, elapsed)
    accelerometer_error = F.abs(
        acceleration - F.try_divide(speed - prev_speed, elapsed)
    )
    is_incomplete = F.col("driver_id").isNull() | F.col("station_no").isNull()
    return {
        "log_report_interval": F.when(is_valid_step, F.log(elapsed + 0.1)),
        "silence_share": elapsed.isNull(),
        "position_jump_share": distance > MAX_STEP_M,
        "stuck_reading_share": F.when(
            is_moving(), (distance == 0) & (speed == prev_speed)
        ),
        "standing_share": speed == 0,
        "share_of_limit": F.when(
            is_moving(), clamp(F.try_divide(speed, "max_speed"), 0, 2)
        ),
        "speedometer_error_kmh": F.when(
            is_valid_step, clamp(speedometer_error, -20, 20)
        ),
        "accelerometer_error": F.when(is_valid_step, clamp(accelerometer_error, 0, 5)),
        "incomplete_share": is_incomplete | speed.isNull() | acceleration.isNull(),
        "log_upload_delay": F.log1p(F.abs(latency)),
        "clock_ahead_share": latency < 0,
    }


def _aggregate_daily_signals(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each signal's mean, variance and sample count per bus and day."""
    value_columns = ("driver_id", "next_station", *MEASUREMENT_COLUMNS, "ingestion_ts")
    steps = with_previous_event(events, *value_columns, within_seconds=MAX_STEP_SECONDS)
    signals = {name: value.cast("double") for name, value in _signal_columns().items()}
    summaries = [
        F.struct(
            F.lit(name).alias("signal"),
            F.avg(name).alias("observed"),
            F.var_pop(name).alias("variance"),
            F.count(name).alias("samples"),
        )
        for name in signals
    ]
    return (
        join_stations(steps, stations, "max_speed", how="left")
        .withColumn("step_m", step_distance_m())
        .withColumns(signals)
        .groupBy("bus_id", utc_date("event_ts").alias("service_date"))
        .agg(F.count("*").alias("event_count"), F.array(*summaries).alias("signals"))
        .select("bus_id", "service_date", "event_count", F.inline("signals"))
    )
