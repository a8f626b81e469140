"""Status table retention: archive expired rows while keeping each bus's last known status."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.functions.clock import hour_partition
from fleetlake.operators.live import last_written
from fleetlake.operators.rows import anti_join_stored
from fleetlake.plans.serving.status import open_status_table, read_status, seed_status
from fleetlake.schemas import ARRIVAL_ORDER, STATUS_KEY
from fleetlake.scratch import StoragePath, create_scratch_dir
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources.dataset import Dataset, Location

REPORT_CUTOFF = datetime(2025, 3, 10, 12, tzinfo=UTC)


def archive_expired(status: Table, archive: Table, cutoff: datetime) -> None:
    """Move rows older than ``cutoff`` to ``archive``, except for each bus's latest row.

    A naive cutoff is treated as UTC. Rows are deleted from ``status`` only after they are archived.
    An interrupted run is resumed by the next one, using the data staged alongside ``archive``.
    """
    status_table = open_status_table(status)
    archive_table = open_status_table(archive)
    cutoff_ts = F.lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))
    is_before_cutoff = (F.col("event_hour") <= hour_partition(cutoff_ts)) & (
        F.col("event_ts") < cutoff_ts
    )
    runs_dir = (
        f"{archive.location}-runs"
        if archive.location
        else create_scratch_dir(status.spark)
    )
    run_path = f"{runs_dir}/{len(StoragePath(status.spark, f'{runs_dir}/*.finished').matches())}"
    stage = Stage(status.spark, run_path)

    latest_per_bus = (
        status_table.read().groupBy("bus_id").agg(F.max("event_ts").alias("newest_ts"))
    )
    candidates = last_written(status_table.read().filter(is_before_cutoff)).join(
        stage.once("newest", latest_per_bus), "bus_id"
    )
    expired = stage.once(
        "expired", candidates.filter(F.col("event_ts") < F.col("newest_ts"))
    )
    version_keys = [*STATUS_KEY, *ARRIVAL_ORDER]
    archive_table.append(
        anti_join_stored(expired, archive_table.stored_beside(expired), version_keys)
    )
    status_table.exchange(expired, expired.limit(0), stage)

    StoragePath(status.spark, f"{run_path}.finished").create_file()
    stage.discard()
    if stage.resumed:
        archive_expired(status, archive, cutoff)


def status_retention(spark: SparkSession, location: Location) -> DataFrame:
    """Apply retention at ``REPORT_CUTOFF`` and return all status rows with an ``archived`` flag."""
    status, archive = map(
        Warehouse.temporary(spark).table, (names.STATUS, names.STATUS_ARCHIVE)
    )
    seed_status(Dataset(spark, location).status_snapshot, status)
    archive_expired(status, archive, REPORT_CUTOFF)
    retained, archived = (
        read_status(table).withColumn("archived", F.lit(table is archive))
        for table in (status, archive)
    )
    return retained.unionByName(archived)
