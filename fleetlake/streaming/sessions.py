"""Sessionize topic records to track when each bus is online."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import add_seconds, utc_date
from fleetlake.operators.chains import sessionize, merge_spans
from fleetlake.operators.payloads import decode
from fleetlake.operators.rows import filter_matching_buses, get_time_range
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

SESSION_GAP_SECONDS = 120
SESSION_SCHEMA = """
    bus_id bigint, start_ts timestamp, end_ts timestamp, record_count bigint, end_date date
"""


def start_bus_sessions(topic: Topic, target: Table, run: StreamRun) -> StreamingQuery:
    """Merge each batch's sessions with stored sessions that overlap or are within the session gap.

    Open sessions are stored as regular rows, so they are visible immediately and survive a
    restart. The table is partitioned by session end date: regardless of a session's length, a
    batch can only affect it if it ends no earlier than one gap before the batch's first record.
    """
    sessions_table = KeyedTable(
        target, SESSION_SCHEMA, ["bus_id", "end_ts"], "end_date", utc_date("end_ts")
    )
    run.check_owns(target)

    def write_batch(records: DataFrame, stage: Stage) -> None:
        batch_sessions = sessionize(records, ["bus_id"], "msg_ts", SESSION_GAP_SECONDS)
        batch_sessions = stage.once(
            "arrived", batch_sessions.withColumnRenamed("row_count", "record_count")
        )
        cutoff_ts = add_seconds(
            get_time_range(batch_sessions, "start_ts").first, -SESSION_GAP_SECONDS
        )
        recent_sessions = sessions_table.read().filter(
            (F.col("end_date") >= utc_date(cutoff_ts)) & (F.col("end_ts") >= cutoff_ts)
        )
        stored_sessions = stage.once(
            "stored",
            filter_matching_buses(recent_sessions, batch_sessions).drop("end_date"),
        )
        merged_sessions = merge_spans(
            stored_sessions.unionByName(batch_sessions),
            ["bus_id"],
            SESSION_GAP_SECONDS,
            ["record_count"],
        )
        sessions_table.exchange(stored_sessions, merged_sessions, stage)

    bus_records = decode(topic.stream(), ["bus_id"]).filter(F.col("bus_id").isNotNull())
    return run.for_each_batch(bus_records.select("bus_id", "msg_ts"), write_batch)


def stream_bus_sessions(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's online sessions, using a two-minute inactivity gap."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.BUS_SESSIONS)
    await_queries(
        start_bus_sessions(
            dataset.topic, target, StreamRun(warehouse.checkpoint("sessions"))
        )
    )
    return target.read().drop("end_date")
