"""Silver layer: typed, validated events and a quarantine for rejected records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import utc_date
from fleetlake.functions.jsontext import decode_utf8_or_hex
from fleetlake.functions.rules import LAKE_VALIDATED_COLUMNS, lake_reject_reason
from fleetlake.operators.ordered import Ordering, is_skewed
from fleetlake.operators.payloads import decode, decode_valid_events
from fleetlake.operators.rows import first_per_key
from fleetlake.schemas import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    RECORD_KEY,
    SILVER_WITH_ORIGIN_SCHEMA,
    TOPIC_NAME,
)
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source, Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries


def add_lineage_columns(
    events: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the lineage columns. All rows share one ``processed_at``, which defaults to now."""
    processed_ts = F.lit(processed_at or datetime.now(UTC))
    return events.withColumns(
        {"processed_at": processed_ts, "source_topic": F.lit(TOPIC_NAME)}
    )


def deduplicate_by_first_arrival(events: DataFrame) -> DataFrame:
    """Keep the first record to reach the topic for each ``event_id``."""
    return first_per_key(events, ["event_id"], ARRIVAL_ORDER)


def find_rejected_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the records that fail validation, each with the first rule it violates."""
    return (
        decode(records, LAKE_VALIDATED_COLUMNS)
        .withColumns(
            {
                "reason": lake_reject_reason(),
                "msg_value": decode_utf8_or_hex("msg_value"),
            }
        )
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "reason", "msg_value", *extra_columns)
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, add ``event_date`` and a ``copies`` count, and sort by day, bus and time.

    A single range shuffle both colocates duplicates and sets the file layout. Range partitioning
    cannot split the hot keys of a retry storm, so only skewed input is pre-aggregated in an extra
    shuffle.
    """
    sort_columns = ["event_date", "bus_id", "event_ts", "event_id"]
    origin_columns = [name for name in RECORD_KEY if name in events.columns]
    columns = [*EVENT_COLUMNS, "processed_at", "source_topic", *origin_columns]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        keys = [*sort_columns, "source_topic"]
        first_values = [
            F.first(name).alias(name) for name in columns if name not in keys
        ]
        return df.groupBy(keys).agg(*first_values, F.sum("copies").alias("copies"))

    copies = F.col("copies") if "copies" in events.columns else F.lit(1)
    counted_events = events.withColumns(
        {"event_date": utc_date("event_ts"), "copies": copies}
    )
    if is_skewed(events, Ordering.by_time(["bus_id"], ["event_ts"])):
        counted_events = merge_duplicates(counted_events)
    deduplicated = merge_duplicates(counted_events.repartitionByRange(*sort_columns))
    return deduplicated.sortWithinPartitions(sort_columns).select(
        *columns, "copies", "event_date"
    )


def rebuild_silver(bronze: Source, silver: Table) -> None:
    """Replace ``silver`` with all valid ``bronze`` events, including duplicates. Needs no shuffle."""
    events = add_lineage_columns(decode_valid_events(bronze.read()))
    silver.replace(
        events.select(*EVENT_COLUMNS, "processed_at", "source_topic", *RECORD_KEY)
    )


def quarantine_rejects(bronze: Source, quarantine: Table) -> None:
    """Replace ``quarantine`` with the ``bronze`` records that ``rebuild_silver`` rejects."""
    quarantine.replace(find_rejected_records(bronze.read()))


def start_silver_merge(
    topic: Topic, silver: Table, run: StreamRun, processed_at: datetime | None = None
) -> StreamingQuery:
    """Start an insert-only merge of new valid events into ``silver``, keyed on ``event_id``.

    The checkpoint only avoids rereading old records. Existing rows are never rewritten, and rows
    appended by a failed or repeated run are detected by the next, so the merge is idempotent.
    """
    if silver.has_rows():
        stored = silver.read()
        silver.create(
            stored.schema.toDDL(), "event_date" if "copies" in stored.columns else None
        )
    else:
        silver.create(SILVER_WITH_ORIGIN_SCHEMA)

    def write_batch(events: DataFrame, stage: Stage) -> None:
        batch = stage.once("events", events)
        # A small batch uses a broadcast join. A large one reuses the shuffle on event_id.
        stored_ids, batch_ids = (
            df.select("event_id").distinct() for df in (silver.read(), batch)
        )
        matched_ids = stored_ids.join(batch_ids, "event_id", "left_semi")
        new_events = deduplicate_by_first_arrival(batch).join(
            matched_ids, "event_id", "left_anti"
        )
        # These two columns are written only if the table was produced by compact_silver.
        compaction_columns = {"event_date": utc_date("event_ts"), "copies": F.lit(1)}
        silver.append(
            add_lineage_columns(new_events, processed_at).withColumns(
                compaction_columns
            )
        )

    valid_events = decode_valid_events(topic.stream()).select(
        *EVENT_COLUMNS, *ARRIVAL_ORDER
    )
    return run.for_each_batch(valid_events, write_batch)


def compact_silver(silver: Source, target: Table) -> None:
    """Replace ``target`` with the deduplicated history, partitioned by day and sorted by bus."""
    target.replace(compact_events(silver.read()), partition="event_date")


def decode_payloads(spark: SparkSession, location: Location) -> DataFrame:
    """Decode every topic record without validation, for debugging invalid messages."""
    return decode(Dataset(spark, location).records).select(*RECORD_KEY, *EVENT_COLUMNS)


def silver_rebuild(spark: SparkSession, location: Location) -> DataFrame:
    """Rebuild the silver table from the topic's records and return it."""
    silver = Warehouse.temporary(spark).table(names.SILVER)
    rebuild_silver(Dataset(spark, location).topic, silver)
    return silver.read().drop("processed_at", *RECORD_KEY)


def silver_rejects(spark: SparkSession, location: Location) -> DataFrame:
    """Return the quarantine table of invalid records and their rejection reasons."""
    quarantine = Warehouse.temporary(spark).table(names.QUARANTINE)
    quarantine_rejects(Dataset(spark, location).topic, quarantine)
    return quarantine.read()


def silver_incremental_merge(spark: SparkSession, location: Location) -> DataFrame:
    """Merge the topic's new events into a copy of the stored history and return the result."""
    data = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    silver = warehouse.table(names.SILVER)
    silver.replace(data.events)
    run = StreamRun(warehouse.checkpoint("silver-merge"))
    merged_at = datetime.now(UTC)
    await_queries(start_silver_merge(data.topic, silver, run, merged_at))
    is_new = F.col("processed_at").eqNullSafe(merged_at)
    return silver.read().select(*EVENT_COLUMNS, is_new.alias("is_new"))


def silver_compaction(spark: SparkSession, location: Location) -> DataFrame:
    """Compact the stored history into deduplicated daily partitions and return the result."""
    target = Warehouse.temporary(spark).table(names.SILVER_BY_DAY)
    compact_silver(Dataset(spark, location).silver, target)
    return target.read().select(*EVENT_COLUMNS, "event_date", "copies")
