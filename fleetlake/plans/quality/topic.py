"""Audit the message topic for missing offsets, duplicate payloads, late data and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import HOUR, period_start, seconds_between
from fleetlake.functions.jsontext import parse_object_members, decode_utf8_or_hex
from fleetlake.functions.numeric import floor_div
from fleetlake.functions.rules import (
    LIVE_REQUIRED_COLUMNS,
    lake_reject_reason,
    live_reject_reason,
)
from fleetlake.operators.ordered import (
    Ordering,
    rebalance_if_skewed,
    with_previous,
    with_running_aggregate,
)
from fleetlake.operators.payloads import decode, decode_valid_events, with_coercions
from fleetlake.operators.stations import join_stations
from fleetlake.schemas import ARRIVAL_ORDER, PAYLOAD_FIELDS
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

LATENESS_ALLOWANCES = (0, 10, 30, 60, 600, 3600)
OFFSETS_PER_SLICE = 100_000


def audit_partitions(records: DataFrame) -> DataFrame:
    """Summarise each partition's offset range, offset gaps, out-of-order timestamps and resends."""
    lagged = with_previous(records.select(*ARRIVAL_ORDER), _offset_order(), "msg_ts")
    gap_size = F.coalesce(
        F.col("msg_offset") - F.col("previous.msg_offset") - 1, F.lit(0)
    )
    offset_stats = lagged.groupBy("msg_partition").agg(
        F.count("*").alias("record_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        F.count_if(gap_size > 0).alias("hole_count"),
        F.count_if(F.col("msg_ts") < F.col("previous.msg_ts")).alias("backward_steps"),
    )
    return offset_stats.join(_count_resends(records), "msg_partition", "left").fillna(
        0, "resent_count"
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per top-level field and JSON type."""
    members = records.select(
        "msg_ts", F.inline(parse_object_members(decode_utf8_or_hex("msg_value")))
    )
    return (
        members.groupBy(F.col("name").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*PAYLOAD_FIELDS))
    )


def reconcile_branches(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Count records accepted by the lake, the live jobs, both or neither, per arrival hour."""
    decoded = decode(records, ["event_id", *LIVE_REQUIRED_COLUMNS])
    decoded = decoded.withColumn("lake", lake_reject_reason().isNull())
    enriched = join_stations(with_coercions(decoded), stations, how="left")
    lake_accepted = F.col("lake")
    live_accepted = F.col("live")
    return (
        enriched.withColumn("live", live_reject_reason().isNull())
        .groupBy(period_start("msg_ts", HOUR).alias("hour_ts"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(lake_accepted & live_accepted).alias("both_count"),
            F.count_if(lake_accepted & ~live_accepted).alias("lake_only_count"),
            F.count_if(~lake_accepted & live_accepted).alias("live_only_count"),
            F.count_if(~lake_accepted & ~live_accepted).alias("neither_count"),
        )
    )


def profile_lateness(
    records: DataFrame, allowances: tuple[int, ...] = LATENESS_ALLOWANCES
) -> DataFrame:
    """Count valid events each lateness allowance would drop under three watermark strategies.

    Lateness is measured against the event's own arrival time, the maximum event time previously
    seen in its partition, and the maximum event time previously seen for its bus.
    """
    required_columns = ["bus_id", "event_ts"]
    events = materialize(
        decode_valid_events(records, required_columns).select(
            *ARRIVAL_ORDER, *required_columns
        )
    )

    def compute_lateness(
        ordering: Ordering, output_col: str, *extra_columns: Column
    ) -> DataFrame:
        with_running_max = with_running_aggregate(
            events, ordering, F.col("event_ts"), F.max
        )
        return with_running_max.select(
            seconds_between("event_ts", "before").alias(output_col), *extra_columns
        )

    arrival_lateness = seconds_between("event_ts", "msg_ts").alias("behind_arrival")
    by_partition = compute_lateness(
        _offset_order(), "behind_partition", arrival_lateness
    )
    by_bus = compute_lateness(
        rebalance_if_skewed(events, Ordering.by_time(["bus_id"], ARRIVAL_ORDER)),
        "behind_bus",
    )
    lateness_columns = ("behind_arrival", "behind_partition", "behind_bus")
    allowance_stats = [
        F.struct(
            F.lit(allowance).alias("allowance_s"),
            F.count("behind_arrival").alias("record_count"),
            *(
                F.count_if(F.col(name) > allowance).alias(name)
                for name in lateness_columns
            ),
        )
        for allowance in allowances
    ]
    combined = by_partition.unionByName(by_bus, allowMissingColumns=True)
    return combined.agg(F.array(*allowance_stats).alias("rows")).select(
        F.inline("rows")
    )


def topic_offset_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report missing offsets, resent payloads and out-of-order timestamps per topic partition."""
    return audit_partitions(Dataset(spark, location).records)


def payload_field_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Report schema drift: the observed payload fields and types, and when each first appeared."""
    return profile_fields(Dataset(spark, location).records)


def branch_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile hourly record counts between the lake and live branches."""
    data = Dataset(spark, location)
    return reconcile_branches(data.records, data.stations)


def lateness_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Report how many events each candidate lateness allowance would drop."""
    return profile_lateness(Dataset(spark, location).records)


def _offset_order() -> Ordering:
    return Ordering(
        ["msg_partition"], ["msg_offset"], floor_div("msg_offset", OFFSETS_PER_SLICE)
    )


def _count_resends(records: DataFrame) -> DataFrame:
    """Count resends per partition as its payload count minus the payloads first seen there.

    Payloads are compared by SHA-256, so only digests are shuffled rather than full messages.
    """
    payloads = records.filter(F.length("msg_value") > 0)
    first_occurrences = payloads.groupBy(F.unhex(F.sha2("msg_value", 256))).agg(
        F.min(F.struct("msg_ts", "msg_partition")).alias("first")
    )
    return (
        payloads.select("msg_partition", F.lit(1).alias("resent"))
        .unionByName(
            first_occurrences.select("first.msg_partition", F.lit(-1).alias("resent"))
        )
        .groupBy("msg_partition")
        .agg(F.sum("resent").alias("resent_count"))
    )
