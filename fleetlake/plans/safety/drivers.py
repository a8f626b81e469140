"""Driver incident rates, shifts, driving hours and shift conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import clock, rules
from fleetlake.operators.chains import sessionize
from fleetlake.operators.distribution import build_cumulative_counts
from fleetlake.operators.ordered import Ordering, with_running_aggregate
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import label_events
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

SHIFT_GAP_SECONDS = 300

# A gap in a driver's events, across all buses, must exceed this to count as a break.
BREAK_SECONDS = 900


def score_drivers(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Count incidents per driver and rank by descending incident rate; ties share a rank."""
    labelled = label_events(_filter_with_driver(events), stations)
    incident_count = sum(F.col(name) for name in rules.INCIDENT_COUNTS)
    driver_stats = materialize(
        deduplicate_events(labelled, "driver_id", "bus_id", "event_type")
        .groupBy("driver_id")
        .agg(*rules.label_counts(), F.count_distinct("bus_id").alias("bus_count"))
        .withColumn("incident_rate", incident_count / F.col("total_events"))
    )
    ranks = build_cumulative_counts(driver_stats, [], "incident_rate").select(
        F.col("value").alias("incident_rate"),
        (F.col("total") - F.col("below") - F.col("weight") + 1).alias("rate_rank"),
    )
    return driver_stats.join(ranks, "incident_rate").select(
        *driver_stats.columns, "rate_rank"
    )


def compare_with_peers(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each driver's incidents with those expected from peer rates by station and hour.

    Peer counts are the group totals minus the driver's own, which avoids a pairwise self-join.
    """
    peer_keys = ["station_no", "hour_of_day"]
    deduplicated = deduplicate_events(
        label_events(_filter_with_driver(events), stations),
        "driver_id",
        "station_no",
        clock.utc_hour("event_ts").alias("hour_of_day"),
        (~rules.has_event_type(rules.NORMAL)).alias("is_incident"),
    )
    driver_counts = materialize(
        deduplicated.groupBy(*peer_keys, "driver_id").agg(
            F.count("*").alias("events"), F.count_if("is_incident").alias("incidents")
        )
    )
    group_totals = driver_counts.groupBy(*peer_keys).agg(
        F.sum("events").alias("all_events"), F.sum("incidents").alias("all_incidents")
    )
    peer_events = F.col("all_events") - F.col("events")
    peer_rate = F.try_divide(F.col("all_incidents") - F.col("incidents"), peer_events)
    metrics = {
        "compared_events": F.col("events"),
        "observed": F.col("incidents"),
        "expected": F.col("events") * peer_rate,
    }
    sums = [
        F.sum(F.when(peer_events > 0, v).otherwise(0)).alias(k)
        for k, v in metrics.items()
    ]
    return (
        driver_counts.join(group_totals, peer_keys)
        .groupBy("driver_id")
        .agg(*sums)
        .withColumn("risk_ratio", F.try_divide("observed", "expected"))
    )


def reconstruct_shifts(events: DataFrame) -> DataFrame:
    """Sessionize events into shifts per driver and bus, with the rest time before each shift.

    ``rest_s`` is negative if a shift starts before all of the driver's earlier shifts have ended.
    """
    deduplicated = deduplicate_events(
        _filter_with_driver(events), "bus_id", "driver_id", "event_ts"
    )
    by_start = Ordering.by_time(["driver_id"], ["start_ts", "bus_id"], clock.HOUR)
    return with_running_aggregate(
        materialize(_sessionize_shifts(deduplicated)), by_start, F.col("end_ts"), F.max
    ).select(
        "bus_id",
        "driver_id",
        "start_ts",
        "end_ts",
        F.col("row_count").alias("event_count"),
        clock.seconds_between("before", "start_ts").alias("rest_s"),
    )


def compute_driving_hours(events: DataFrame) -> DataFrame:
    """Compute each driver's daily driving time and longest stint without a break.

    Changing buses does not end a stint, and a stint counts towards the day on which it began.
    """
    stints = sessionize(
        _filter_with_driver(events), ["driver_id"], "event_ts", BREAK_SECONDS
    )
    duration_micros = clock.micros_between("start_ts", "end_ts")
    return stints.groupBy(
        "driver_id", clock.utc_date("start_ts").alias("service_date")
    ).agg(
        F.min("start_ts").alias("first_ts"),
        F.max("end_ts").alias("last_ts"),
        F.count("*").alias("stint_count"),
        (F.sum(duration_micros) / clock.MICROS_PER_SECOND).alias("driving_s"),
        (F.max(duration_micros) / clock.MICROS_PER_SECOND).alias("longest_stint_s"),
    )


def find_overlapping_shifts(events: DataFrame) -> DataFrame:
    """Find pairs of overlapping shifts for the same driver on different buses.

    Two shifts overlap if and only if one starts during the other. Each start is joined only to
    the shifts active in its five-minute bucket, which avoids comparing shifts that are far apart.
    """
    shifts = _sessionize_shifts(_filter_with_driver(events)).filter(
        F.col("end_ts") > F.col("start_ts")
    )
    shift = F.struct("start_ts", "bus_id", "end_ts")
    first_period, last_period = (
        clock.period_index(ts_col, SHIFT_GAP_SECONDS)
        for ts_col in ("start_ts", "end_ts")
    )
    active_shifts = shifts.select(
        "driver_id",
        shift.alias("earlier"),
        F.explode(F.sequence(first_period, last_period)).alias("period"),
    )
    shift_starts = shifts.select(
        "driver_id", shift.alias("later"), first_period.alias("period")
    )
    earlier, later = F.col("earlier"), F.col("later")
    return (
        shift_starts.join(active_shifts, ["driver_id", "period"])
        .filter((earlier < later) & (later["start_ts"] < earlier["end_ts"]))
        .select(
            "driver_id",
            F.least(earlier["bus_id"], later["bus_id"]).alias("bus_a"),
            F.greatest(earlier["bus_id"], later["bus_id"]).alias("bus_b"),
            later["start_ts"].alias("overlap_start"),
            F.least(earlier["end_ts"], later["end_ts"]).alias("overlap_end"),
        )
        .withColumn("overlap_s", clock.seconds_between("overlap_start", "overlap_end"))
    )


def driver_scorecard(spark: SparkSession, location: Location) -> DataFrame:
    """Rank drivers by their rate of overspeed, harsh-brake and off-route events."""
    dataset = Dataset(spark, location)
    return score_drivers(dataset.events, dataset.stations)


def driver_peer_comparison(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each driver's incidents with those of peers at the same stations and hours."""
    dataset = Dataset(spark, location)
    return compare_with_peers(dataset.events, dataset.stations)


def driver_shifts(spark: SparkSession, location: Location) -> DataFrame:
    """Return shifts per driver and bus, with the rest time before each shift."""
    return reconstruct_shifts(Dataset(spark, location).events)


def driver_hours(spark: SparkSession, location: Location) -> DataFrame:
    """Return each driver's daily driving time and longest stint without a break."""
    return compute_driving_hours(Dataset(spark, location).events)


def driver_conflicts(spark: SparkSession, location: Location) -> DataFrame:
    """Return shift overlaps in which a driver appears to be driving two buses at once."""
    return find_overlapping_shifts(Dataset(spark, location).events)


def _filter_with_driver(events: DataFrame) -> DataFrame:
    return events.filter(F.col("driver_id").isNotNull())


def _sessionize_shifts(events: DataFrame) -> DataFrame:
    return sessionize(events, ["bus_id", "driver_id"], "event_ts", SHIFT_GAP_SECONDS)
