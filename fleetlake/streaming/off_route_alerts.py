"""Raise alerts for buses that stay off route, and clear them when the bus returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import DAY, HOUR, period_index
from fleetlake.functions.rules import OFF_ROUTE, has_event_type
from fleetlake.operators.live import decode_live_events
from fleetlake.operators.ordered import (
    Ordering,
    rebalance_if_skewed,
    with_running_aggregate,
)
from fleetlake.operators.rows import anti_join_on_keys, get_time_range, top_n_per_key
from fleetlake.schemas import ARRIVAL_ORDER, RECORD_KEY
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.run import StreamRun, await_queries

ALERT_THRESHOLD = 3
ALERT_SCHEMA = """
    msg_partition int, msg_offset bigint, bus_id bigint, started_ts timestamp, raised_ts timestamp,
    cleared_ts timestamp, off_route_count bigint, cleared_day bigint
"""
_ARRIVAL_STRUCT = "struct<msg_ts: timestamp, msg_partition: int, msg_offset: bigint>"
SEQUENCE_SCHEMA = f"""
    bus_id bigint, opening array<{_ARRIVAL_STRUCT}>, off_route_count bigint, cleared_by {_ARRIVAL_STRUCT},
    cleared_ts timestamp, cleared_hour bigint
"""
JOURNAL_SCHEMA = """
    bus_id bigint, msg_ts timestamp, msg_partition int, msg_offset bigint, off_route boolean,
    msg_hour bigint
"""

# Partition value for rows that are not cleared yet. It sorts after every real day and hour.
OPEN_PERIOD_SENTINEL = 999_999_999

_RECORD_COLUMNS = ("bus_id", *ARRIVAL_ORDER, "off_route")


def start_off_route_alerts(
    topic: Topic,
    stations: DataFrame,
    target: Table,
    journal: Table,
    sequences: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Write each alert to ``target`` when raised, and update it as its sequence grows or clears.

    ``sequences`` has one row per sequence of consecutive off-route records: its first three
    records, its length and the record that cleared it. Each batch updates these rows
    incrementally, regardless of sequence length.

    A bus's records are spread across topic partitions, so an out-of-order record can fall in the
    middle of a sequence. ``journal`` therefore stores each record's arrival position and off-route
    flag. A batch rereads only the records at or after each bus's horizon, which is that bus's
    earliest ``msg_ts`` in the batch.
    """
    cleared_hour = _cleared_period(HOUR)
    cleared_day = _cleared_period(DAY)
    journal_table = KeyedTable(
        journal, JOURNAL_SCHEMA, RECORD_KEY, "msg_hour", period_index("msg_ts", HOUR)
    )
    sequences_table = KeyedTable(
        sequences,
        SEQUENCE_SCHEMA,
        ["bus_id", "cleared_by"],
        "cleared_hour",
        cleared_hour,
    )
    alerts_table = KeyedTable(
        target, ALERT_SCHEMA, [*RECORD_KEY, "cleared_ts"], "cleared_day", cleared_day
    )

    def write_batch(records: DataFrame, stage: Stage) -> None:
        records = stage.once("records", records)
        min_msg_ts = get_time_range(records, "msg_ts").first
        horizons = records.groupBy("bus_id").agg(F.min("msg_ts").alias("horizon"))

        def read_since_horizon(
            table: KeyedTable, partition_col: str, ts_col: str
        ) -> DataFrame:
            def is_null_or_at_least(cutoff_ts: Column) -> Column:
                return F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff_ts)

            recent_rows = table.read().filter(
                F.col(partition_col) >= period_index(min_msg_ts, HOUR)
            )
            candidates = recent_rows.filter(is_null_or_at_least(min_msg_ts)).join(
                horizons, "bus_id"
            )
            return stage.once(
                table.table.name,
                candidates.filter(is_null_or_at_least(F.col("horizon"))),
            )

        stored_records = read_since_horizon(journal_table, "msg_hour", "msg_ts").select(
            *_RECORD_COLUMNS
        )
        old_sequences = read_since_horizon(
            sequences_table, "cleared_hour", "cleared_ts"
        )
        new_records = anti_join_on_keys(records, stored_records, RECORD_KEY)
        suffix_records = stored_records.unionByName(new_records).withColumn(
            "weight", F.lit(1)
        )
        combined = stage.once(
            "together",
            _build_prefix_records(old_sequences, stored_records).unionByName(
                suffix_records
            ),
        )
        new_sequences = stage.once(
            "sequences",
            _aggregate_sequences(
                stage.once("strays", _assign_off_route_sequences(combined))
            ),
        )
        alerts_table.exchange(
            _build_alerts(old_sequences), _build_alerts(new_sequences), stage
        )
        sequences_table.exchange(old_sequences, new_sequences, stage)
        journal_table.append(new_records, stage)

    flagged_events = decode_live_events(topic.stream(), stations).withColumn(
        "off_route", has_event_type(OFF_ROUTE)
    )
    return run.for_each_batch(flagged_events.select(*_RECORD_COLUMNS), write_batch)


def stream_off_route_alerts(spark: SparkSession, location: Location) -> DataFrame:
    """Return each bus's sequences of three or more off-route records, and when each was cleared."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    table_names = (
        names.OFF_ROUTE_ALERTS,
        names.ROUTE_VERDICTS,
        names.OFF_ROUTE_SEQUENCES,
    )
    target, *state_tables = map(warehouse.table, table_names)
    run = StreamRun(warehouse.checkpoint("off-route-alerts"))
    await_queries(
        start_off_route_alerts(
            dataset.topic, dataset.stations, target, *state_tables, run
        )
    )
    return target.read().drop("cleared_day")


def _cleared_period(period_seconds: int) -> Column:
    return F.coalesce(
        period_index("cleared_ts", period_seconds), F.lit(OPEN_PERIOD_SENTINEL)
    )


def _build_prefix_records(sequences: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Summarise the part of a sequence before its bus's horizon as up to three weighted records.

    Each bus has at most one such sequence. ``stored_records`` holds the journal records at or
    after the horizon.
    """
    before_horizon = F.filter(
        "opening", lambda record: record["msg_ts"] < F.col("horizon")
    )
    prefixes = sequences.withColumn("opening", before_horizon).filter(
        F.size("opening") > 0
    )
    suffix_counts = (
        stored_records.join(prefixes.select("bus_id", "cleared_by"), "bus_id")
        .filter(
            F.col("cleared_by").isNull()
            | (F.struct(*ARRIVAL_ORDER) < F.col("cleared_by"))
        )
        # Group by a separate key to avoid relying on the join's partitions, which Spark may split.
        .groupBy(F.struct("bus_id").alias("key"))
        .agg(F.count("*").alias("beyond"))
        .select("key.bus_id", "beyond")
    )
    extra_weight = F.col("off_route_count") - F.zeroifnull("beyond") - F.size("opening")
    return (
        prefixes.join(suffix_counts, "bus_id", "left")
        .select("*", F.posexplode("opening").alias("place", "record"))
        .select(
            "bus_id",
            "record.*",
            F.lit(True).alias("off_route"),
            (1 + F.when(F.col("place") == 0, extra_weight).otherwise(0)).alias(
                "weight"
            ),
        )
    )


def _assign_off_route_sequences(records: DataFrame) -> DataFrame:
    """Return off-route records with a ``sequence`` key: the bus and its next on-route record."""
    on_route_arrival = F.when(~F.col("off_route"), F.struct(*ARRIVAL_ORDER))
    descending_order = rebalance_if_skewed(
        records, Ordering.by_time(["bus_id"], ARRIVAL_ORDER, descending=True)
    )
    sequence_key = F.struct("bus_id", F.col("before").alias("cleared_by"))
    return (
        with_running_aggregate(records, descending_order, on_route_arrival, F.min)
        .filter("off_route")
        .select(*ARRIVAL_ORDER, "weight", sequence_key.alias("sequence"))
    )


def _aggregate_sequences(off_route_records: DataFrame) -> DataFrame:
    lengths = off_route_records.groupBy("sequence").agg(
        F.sum("weight").alias("off_route_count")
    )
    first_records = (
        top_n_per_key(
            off_route_records, ["sequence"], ARRIVAL_ORDER, ALERT_THRESHOLD, "record_no"
        )
        .groupBy("sequence")
        .agg(F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER))).alias("opening"))
    )
    cleared_ts = F.col("sequence.cleared_by.msg_ts").alias("cleared_ts")
    return first_records.join(lengths, "sequence").select(
        "sequence.*", "opening", "off_route_count", cleared_ts
    )


def _build_alerts(sequences: DataFrame) -> DataFrame:
    first_record = F.get("opening", 0)
    trigger_record = F.get("opening", ALERT_THRESHOLD - 1)
    return sequences.filter(F.col("off_route_count") >= ALERT_THRESHOLD).select(
        *(first_record[name].alias(name) for name in RECORD_KEY),
        "bus_id",
        first_record["msg_ts"].alias("started_ts"),
        trigger_record["msg_ts"].alias("raised_ts"),
        "cleared_ts",
        "off_route_count",
    )
