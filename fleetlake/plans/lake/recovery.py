"""Recover events quarantined only for batched payloads, wrong casing or nonstandard formatting."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake import names
from fleetlake.functions.rules import lake_reject_reason
from fleetlake.operators.payloads import decode_leniently
from fleetlake.operators.rows import first_per_key, anti_join_on_keys, anti_join_stored
from fleetlake.plans.lake.silver import (
    rebuild_silver,
    find_rejected_records,
    add_lineage_columns,
)
from fleetlake.schemas import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    RECORD_KEY,
    SILVER_WITH_ORIGIN_SCHEMA,
)
from fleetlake.scratch import materialize
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location


def recover_quarantined(bronze: Source, silver: Table, quarantine: Table) -> DataFrame:
    """Reparse rejected records leniently and append the recovered events to ``silver``.

    For each ``event_id`` missing from ``silver``, the earliest message is appended and returned
    with its source position. No values are imputed: records without a valid message stay in
    ``quarantine``. Reruns are idempotent, but rebuilding ``silver`` drops the recovered events.
    """
    rejected = materialize(find_rejected_records(bronze.read(), "msg_ts"))
    messages = decode_leniently(rejected.drop("reason")).drop("msg_value")
    valid_events = materialize(messages.filter(lake_reject_reason().isNull()))
    silver.create(SILVER_WITH_ORIGIN_SCHEMA)
    deduplicated = first_per_key(
        valid_events, ["event_id"], [*ARRIVAL_ORDER, "element_no"]
    )
    recovered = materialize(anti_join_stored(deduplicated, silver.read(), ["event_id"]))
    silver.append(add_lineage_columns(recovered))
    quarantine.replace(
        anti_join_on_keys(rejected, valid_events, RECORD_KEY).drop("msg_ts")
    )
    return recovered.select("event_id", *RECORD_KEY, "element_no", *EVENT_COLUMNS[1:])


def quarantine_recovery(spark: SparkSession, location: Location) -> DataFrame:
    """Return the events recoverable from quarantine, with references to their source messages."""
    topic = Dataset(spark, location).topic
    warehouse = Warehouse.temporary(spark)
    silver = warehouse.table(names.SILVER)
    quarantine = warehouse.table(names.QUARANTINE)
    rebuild_silver(topic, silver)
    return recover_quarantined(topic, silver, quarantine)
