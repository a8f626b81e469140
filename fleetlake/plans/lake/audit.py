"""Write-audit-publish: publish rebuilt daily silver partitions only if no events are lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.functions.clock import utc_date
from fleetlake.operators.payloads import decode_valid_events
from fleetlake.plans.lake.silver import add_lineage_columns
from fleetlake.schemas import EVENT_COLUMNS, SILVER_EVENT_SCHEMA
from fleetlake.scratch import materialize
from fleetlake.sinks.tables import (
    Table,
    Warehouse,
    partition_filter,
    cluster_for_write,
    collect_partition_values,
)
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location

PUBLISHED_SCHEMA = f"{SILVER_EVENT_SCHEMA}, event_date date"

_COUNT_COLUMNS = ("stored_rows", "candidate_rows", "lost_events", "new_events")


def audit_days(stored: DataFrame, candidate: DataFrame) -> DataFrame:
    """Count the events lost and gained by replacing each ``event_date``, and set its ``outcome``."""
    tagged_dfs = [
        df.select("event_date", "event_id", F.lit(df is stored).alias("is_old"))
        for df in (stored, candidate)
    ]
    before, after = F.col("before"), F.col("after")
    outcome = (
        F.when(F.col("candidate_rows") == 0, "untouched")
        .when(F.col("lost_events") > 0, "held")
        .otherwise("published")
    )
    counts = (
        F.sum(before),
        F.sum(after),
        F.count_if(after == 0),
        F.count_if(before == 0),
    )
    return (
        DataFrame.unionByName(*tagged_dfs)
        .groupBy("event_date", "event_id")
        .agg(
            F.count_if("is_old").alias("before"),
            F.count_if(~F.col("is_old")).alias("after"),
        )
        .groupBy("event_date")
        .agg(*(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)))
        .withColumn("outcome", outcome)
    )


def publish_audited(bronze: Source, target: Table, held: Table, report: Table) -> None:
    """Rebuild silver from ``bronze`` and overwrite the ``target`` partitions that lose no events.

    The full rebuild is staged and audited before any partition changes. Rows from partitions that
    fail the audit go to ``held``, and the audit results go to ``report``. A partition's files are
    swapped in only once fully written.
    """
    target.create(PUBLISHED_SCHEMA, "event_date")
    candidate = materialize(
        _with_event_date(
            add_lineage_columns(
                decode_valid_events(bronze.read()).select(*EVENT_COLUMNS)
            )
        )
    )
    audit = materialize(audit_days(target.read(), candidate))

    def collect_dates(outcome: str) -> list[str]:
        return collect_partition_values(
            audit.filter(F.col("outcome") == outcome), "event_date"
        )

    held.replace(
        candidate.filter(
            partition_filter(candidate, "event_date", collect_dates("held"))
        )
    )
    published_dates = collect_dates("published")
    published_events = candidate.filter(
        partition_filter(candidate, "event_date", published_dates)
    )
    target.overwrite_partitions(
        _cluster_events(published_events), "event_date", published_dates
    )
    final_counts = target.read().groupBy("event_date").count()
    report.replace(
        audit.join(final_counts, "event_date", "left").select(
            *audit.columns, F.zeroifnull("count").alias("final_rows")
        )
    )


def silver_audited_publish(spark: SparkSession, location: Location) -> DataFrame:
    """Run write-audit-publish on a copy of the history and return the outcome for each day."""
    data = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    table_names = names.SILVER_PUBLISHED, names.SILVER_HELD, names.SILVER_AUDIT
    target, held, report = map(warehouse.table, table_names)
    target.create(PUBLISHED_SCHEMA, "event_date")
    target.append(_cluster_events(_with_event_date(data.events)))
    publish_audited(data.topic, target, held, report)
    return report.read()


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_ts"))


def _cluster_events(events: DataFrame) -> DataFrame:
    return cluster_for_write(events, "event_date", "bus_id", "event_ts")
