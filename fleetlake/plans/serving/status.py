"""The status table: one row per bus and millisecond, sorted by descending event time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.functions.clock import (
    hour_partition,
    seconds_between,
    truncate_to_millis,
)
from fleetlake.functions.geo import rounded_position
from fleetlake.operators.live import last_written
from fleetlake.operators.rows import first_per_key, top_n_per_key
from fleetlake.operators.stations import label_events
from fleetlake.schemas import (
    ARRIVAL_ORDER,
    MEASUREMENT_COLUMNS,
    STATUS_SCHEMA,
    STATUS_COLUMNS,
    STATUS_KEY,
)
from fleetlake.scratch import materialize
from fleetlake.sinks.accumulating import AccumulatingTable
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location

# Each row stores its source message's metadata so that a replay cannot overwrite a later write.
STATUS_TABLE_SCHEMA = f"""
    {STATUS_SCHEMA}, msg_ts timestamp, msg_partition int, msg_offset bigint,
    backfilled boolean, event_hour bigint
"""


def open_status_table(table: Table) -> AccumulatingTable:
    event_hour = hour_partition("event_ts")
    sort_order = ["bus_id", F.desc("event_ts")]
    return AccumulatingTable(
        table,
        STATUS_TABLE_SCHEMA,
        STATUS_KEY,
        "event_hour",
        event_hour,
        last_written,
        sort_order,
    )


def read_status(table: Source) -> DataFrame:
    """Read the current row per bus and millisecond. Filters on either key are pushed down."""
    return last_written(table.read()).select(*STATUS_COLUMNS)


def to_status_rows(labelled_events: DataFrame, backfilled: bool = False) -> DataFrame:
    """Convert labelled events to status rows with millisecond times and 32-bit measurements."""
    return labelled_events.withColumns(
        {
            "event_ts": truncate_to_millis("event_ts"),
            **{name: F.col(name).cast("float") for name in MEASUREMENT_COLUMNS},
            **{
                name: F.lit(None)
                for name in ARRIVAL_ORDER
                if name not in labelled_events.columns
            },
            "backfilled": F.lit(backfilled),
        }
    )


def seed_status(snapshot: Source, target: Table) -> None:
    """Seed ``target`` from a snapshot of the previous serving store, preserving existing rows."""
    table = open_status_table(target)
    rows = to_status_rows(snapshot.read())
    if target.has_rows():
        rows = rows.join(table.stored_beside(rows), list(STATUS_KEY), "left_anti")
    table.append(rows)


def history_to_status_rows(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert historical events to the status rows the live job would write, keeping duplicates."""
    is_complete = F.col("driver_id").isNotNull() & F.col("acceleration_ms2").isNotNull()
    labelled_events = label_events(events.filter(is_complete), stations).withColumns(
        rounded_position()
    )
    return to_status_rows(labelled_events, backfilled=True)


def backfill_status(silver: Source, stations: DataFrame, target: Table) -> None:
    """Backfill rows missing from ``target`` using the event history, preserving existing rows.

    The deduplication and the anti join share one shuffle.
    """
    table = open_status_table(target)
    events = silver.read()
    rows = first_per_key(
        history_to_status_rows(events, stations), STATUS_KEY, _latest_ingestion_order()
    )
    table.append(rows.join(table.stored_beside(events), list(STATUS_KEY), "left_anti"))


def find_drift(status: DataFrame, events: DataFrame, stations: DataFrame) -> DataFrame:
    """Find stored rows whose key is in the history but whose values match none of its events.

    A backfill does not update these rows, so they reveal station list changes and bad writes.
    ``differing`` lists the columns that differ from the most recently ingested event.
    """
    value_columns = [name for name in STATUS_COLUMNS if name not in STATUS_KEY]
    stored = status.select(*STATUS_KEY, F.struct(*value_columns).alias("stored"))
    differences = [
        F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in value_columns
    ]
    joined = history_to_status_rows(events, stations).join(stored, list(STATUS_KEY))
    # Deduplicate on a separate key column so that Spark can still split a skewed join key.
    joined = joined.withColumns(
        {"key": F.struct(*STATUS_KEY), "differing": F.concat_ws(",", *differences)}
    )
    is_mismatch = F.col("differing") != ""
    return (
        first_per_key(joined, ["key"], [is_mismatch, *_latest_ingestion_order()])
        .filter(is_mismatch)
        .select(
            *STATUS_KEY,
            "event_id",
            F.col("stored.event_type").alias("stored_type"),
            F.col("event_type").alias("history_type"),
            "differing",
        )
    )


def get_latest_rows(status: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows per bus, ranked by ``recency`` (1 is the latest)."""
    rows = status.select(*STATUS_COLUMNS)
    return top_n_per_key(rows, ["bus_id"], [F.desc("event_ts")], count, "recency")


def get_latest_with_age(status: DataFrame) -> DataFrame:
    """Return each bus's latest row and its age in seconds relative to the table's latest event."""
    latest_rows = materialize(get_latest_rows(status, 1).drop("recency"))
    max_event_ts = latest_rows.agg(F.max("event_ts")).scalar()
    return latest_rows.withColumn("age_s", seconds_between("event_ts", max_event_ts))


def latest_status(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's latest stored status and its age."""
    return get_latest_with_age(Dataset(spark, location).status)


def recent_status(spark: SparkSession, location: Location) -> DataFrame:
    """Return the latest three status rows per bus."""
    return get_latest_rows(Dataset(spark, location).status, 3)


def status_backfill(spark: SparkSession, location: Location) -> DataFrame:
    """Return the stored status table with missing rows backfilled from the event history."""
    dataset = Dataset(spark, location)
    status_table = Warehouse.temporary(spark).table(names.STATUS)
    seed_status(dataset.status_snapshot, status_table)
    backfill_status(dataset.silver, dataset.stations, status_table)
    return status_table.read().select(*STATUS_COLUMNS, "backfilled")


def status_drift(spark: SparkSession, location: Location) -> DataFrame:
    """Return the stored status rows that conflict with the event history."""
    dataset = Dataset(spark, location)
    return find_drift(dataset.status, dataset.events, dataset.stations)


def _latest_ingestion_order() -> list[Column]:
    return [F.desc("ingestion_ts"), F.desc("event_id")]
