"""Correct event timestamps from vehicles whose clocks ran ahead or were reset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.functions.clock import DAY, MICROS_PER_SECOND, micros_between, utc_date
from fleetlake.operators.distribution import build_cumulative_counts
from fleetlake.operators.rows import deduplicate_events
from fleetlake.scratch import materialize
from fleetlake.sinks.tables import Table, Warehouse, cluster_for_write
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location

# Latency above this threshold indicates a clock reset rather than a late upload.
CLOCK_RESET_THRESHOLD_SECONDS = 30 * DAY


def repair_clocks(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``clock_state`` and ``repaired_ts``.

    An event timestamped after its ingestion is ``ahead``. For ``ahead`` and ``reset`` events, the
    repaired time is the ingestion time minus the median latency of the bus's ``sound`` events.
    Events with no ingestion time are ``unchecked``.
    """
    latency = micros_between("event_ts", "ingestion_ts")
    state = (
        F.when(latency.isNull(), "unchecked")
        .when(latency < 0, "ahead")
        .when(latency > CLOCK_RESET_THRESHOLD_SECONDS * MICROS_PER_SECOND, "reset")
        .otherwise("sound")
    )
    valid_latencies = deduplicate_events(
        events.filter(state == "sound"), "bus_id", latency.alias("latency")
    )
    lower_median = F.max(F.when(2 * F.col("below") < F.col("total"), F.col("value")))
    cumulative_counts = build_cumulative_counts(valid_latencies, ["bus_id"], "latency")
    median_latencies = materialize(
        cumulative_counts.groupBy("bus_id").agg(lower_median.alias("usual"))
    )
    estimated_ts = F.timestamp_micros(
        F.unix_micros("ingestion_ts") - F.zeroifnull("usual")
    )
    repaired_ts = F.when(state.isin("ahead", "reset"), estimated_ts).otherwise(
        F.col("event_ts")
    )
    return (
        deduplicate_events(events, *events.drop("event_id").columns)
        .join(median_latencies, "bus_id", "left")
        .select(
            *events.columns,
            state.alias("clock_state"),
            repaired_ts.alias("repaired_ts")
        )
    )


def store_repaired(silver: Source, target: Table) -> None:
    """Overwrite ``target`` with the repaired events, partitioned by ``repaired_date``."""
    events = repair_clocks(silver.read()).withColumn(
        "repaired_date", utc_date("repaired_ts")
    )
    target.replace(
        cluster_for_write(events, "repaired_date", "bus_id", "repaired_ts"),
        "repaired_date",
    )


def clock_repair(spark: SparkSession, location: Location) -> DataFrame:
    """Return each event's original timestamp, clock state and repaired timestamp."""
    target = Warehouse.temporary(spark).table(names.SILVER_REPAIRED)
    store_repaired(Dataset(spark, location).silver, target)
    return target.read().select(
        "event_id", "bus_id", "event_ts", "clock_state", "repaired_ts"
    )
