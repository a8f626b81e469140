"""Analyse speed changes and the speeds before and after harsh braking events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.numeric import finite_or_null, is_finite
from fleetlake.functions.rules import HARSH_BRAKE, has_event_type
from fleetlake.operators.ordered import with_overlapping_slices, is_skewed
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.spans import AFTER, BEFORE, aggregate_around_anchors
from fleetlake.operators.stations import label_events
from fleetlake.operators.steps import bus_ordering, with_previous_event
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

CONTEXT_SECONDS = 10


def derive_speed_change(events: DataFrame) -> DataFrame:
    """Return the rate of speed change since the previous event and the reported acceleration.

    Both are in km/h per second, despite the column name ``acceleration_ms2``.
    """
    delta = finite_or_null("speed_kmh") - finite_or_null("previous.speed_kmh")
    return (
        with_previous_event(events, "speed_kmh", "acceleration_ms2")
        .filter(F.col("previous").isNotNull())
        .select(
            "event_id",
            "bus_id",
            "event_ts",
            "acceleration_ms2",
            "elapsed_s",
            delta.alias("speed_delta"),
            F.try_divide(delta, "elapsed_s").alias("kmh_per_s"),
        )
    )


def speeds_around_brakes(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each harsh brake with the bus's maximum speed just before and minimum just after.

    Events are shuffled once into overlapping time slices per bus that cover each brake's context
    window. If the slices are skewed, events are instead pre-aggregated by bus and timestamp.
    """
    labelled = label_events(events, stations, keep_unknown=True)
    columns = (
        "bus_id",
        "event_ts",
        "speed_kmh",
        has_event_type(HARSH_BRAKE).alias("is_brake"),
    )
    if is_skewed(events, bus_ordering()):
        brakes = _brake_context_by_timestamp(deduplicate_events(labelled, *columns))
    else:
        brakes = _brake_context_by_slice(labelled.select("event_id", *columns))
    return brakes.select(
        "event_id",
        "bus_id",
        "event_ts",
        "before_count",
        F.col("before_top").alias("top_speed_before"),
        "after_count",
        F.col("after_low").alias("low_speed_after"),
    )


def speed_change(spark: SparkSession, location: Location) -> DataFrame:
    """Report each bus's rate of speed change between consecutive readings."""
    return derive_speed_change(Dataset(spark, location).events)


def harsh_brake_context(spark: SparkSession, location: Location) -> DataFrame:
    """Report the speeds just before and after each harsh braking event."""
    data = Dataset(spark, location)
    return speeds_around_brakes(data.events, data.stations)


def _brake_context_by_slice(readings: DataFrame) -> DataFrame:
    sliced = with_overlapping_slices(
        readings, "event_ts", CONTEXT_SECONDS, CONTEXT_SECONDS
    )
    partition_keys = ["bus_id", "_slice"]
    return aggregate_around_anchors(
        sliced.repartition(*partition_keys).dropDuplicates(
            [*partition_keys, "event_id"]
        ),
        keys=partition_keys,
        time="event_ts",
        seconds=CONTEXT_SECONDS,
        is_anchor=F.col("is_brake") & F.col("_at_home"),
        carry=["event_id"],
        is_sample=is_finite("speed_kmh"),
        measures={"top": (F.max, "speed_kmh"), "low": (F.min, "speed_kmh")},
    )


def _brake_context_by_timestamp(readings: DataFrame) -> DataFrame:
    """Compute brake context once per bus and timestamp to handle skew from stuck clocks."""
    readings = materialize(readings)
    speed = finite_or_null("speed_kmh")
    timestamp_stats = readings.groupBy("bus_id", "event_ts").agg(
        F.count(speed).alias("speeds"),
        F.max(speed).alias("highest"),
        F.min(speed).alias("lowest"),
        F.bool_or("is_brake").alias("has_brake"),
    )
    contexts = aggregate_around_anchors(
        timestamp_stats,
        keys=["bus_id"],
        time="event_ts",
        seconds=CONTEXT_SECONDS,
        is_anchor=F.col("has_brake"),
        is_sample=F.col("speeds") > 0,
        measures={
            "top": (F.max, "highest"),
            "low": (F.min, "lowest"),
            "events": (F.sum, "speeds"),
        },
    ).withColumns(
        {f"{side}_count": F.zeroifnull(f"{side}_events") for side in (BEFORE, AFTER)}
    )
    return readings.filter("is_brake").join(
        materialize(contexts), ["bus_id", "event_ts"]
    )
