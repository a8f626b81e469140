"""Passenger arrival board: each bus's estimated arrival times at downstream stations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import names
from fleetlake.functions.clock import MINUTE, period_index, add_seconds
from fleetlake.operators.chains import merge_spans
from fleetlake.operators.live import is_within_clock_tolerance, decode_live_events
from fleetlake.operators.rows import (
    first_per_key,
    filter_matching_buses,
    get_time_range,
)
from fleetlake.operators.stations import add_stop_numbers
from fleetlake.operators.visits import VISIT_GAP_SECONDS, find_station_visits
from fleetlake.plans.service.travel import measure_segments
from fleetlake.scratch import materialize
from fleetlake.sinks.keyed import KeyedTable
from fleetlake.sinks.stage import Stage
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source, Topic
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.streaming.fleet_board import BOARD_SHARDS
from fleetlake.streaming.run import StreamRun, await_queries

ARRIVALS_SCHEMA = """
    bus_id bigint, station_no bigint, from_station bigint, arrival_ts timestamp,
    stops_ahead int, expected_s double, shard int
"""
VISITS_SCHEMA = """
    bus_id bigint, station_no bigint, start_ts timestamp, end_ts timestamp, end_period bigint
"""

# Extending a visit rewrites its partition, so partitions are sized to hold few visits per bus.
_PERIOD_SECONDS = 10 * MINUTE
_VISIT_KEY = ["bus_id", "station_no"]


def find_downstream_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum median travel times downstream of each station, up to the first segment with no data."""
    stops = add_stop_numbers(stations).withColumnRenamed("station_no", "from_station")
    segments = materialize(
        measure_segments(events, stations).join(stops, "from_station")
    )
    hops = segments.filter(F.col("stop_count") > 1).select(
        "*",
        F.explode(F.sequence(F.lit(1), F.col("stop_count") - 1)).alias("stops_ahead"),
    )
    from_stop = F.pmod(F.col("stop_no") + F.col("stops_ahead") - 1, "stop_count").alias(
        "stop_no"
    )
    cumulative_window = Window.partitionBy("from_station").orderBy("stops_ahead")
    join_keys = ["route_id", "stop_no"]
    return (
        hops.select("from_station", "stops_ahead", "route_id", from_stop)
        .join(
            segments.select(
                *join_keys, F.col("to_station").alias("station_no"), "median_s"
            ),
            join_keys,
        )
        .withColumn("expected_s", F.sum("median_s").over(cumulative_window))
        .withColumn("timed", F.row_number().over(cumulative_window))
        .filter(F.col("timed") == F.col("stops_ahead"))
        .select("from_station", "station_no", "stops_ahead", "expected_s")
    )


def start_arrival_board(
    topic: Topic,
    stations: DataFrame,
    silver: Source,
    target: Table,
    visits: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain arrival estimates in ``target`` for the stations after each bus's latest stop.

    Estimates use median travel times from ``silver`` at job start. ``visits`` stores the visit
    history, because a late record can merge two visits and make an earlier one the latest.
    """
    downstream = materialize(find_downstream_stations(silver.read(), stations))
    shard = F.pmod(F.hash("bus_id"), F.lit(BOARD_SHARDS))
    period = _period("end_ts")
    board_table = KeyedTable(target, ARRIVALS_SCHEMA, _VISIT_KEY, "shard", shard)
    visits_table = KeyedTable(
        visits, VISITS_SCHEMA, [*_VISIT_KEY, "end_ts"], "end_period", period
    )

    def write_batch(events: DataFrame, stage: Stage) -> None:
        spans = find_station_visits(events, stations).toDF(
            *_VISIT_KEY, "start_ts", "end_ts"
        )
        spans = stage.once("spans", spans)

        def read_recent_visits(min_end_ts: Column) -> DataFrame:
            is_recent = (F.col("end_period") >= _period(min_end_ts)) & (
                F.col("end_ts") >= min_end_ts
            )
            return filter_matching_buses(
                visits_table.read().filter(is_recent), spans
            ).select(*spans.columns)

        lookback_start = add_seconds(
            get_time_range(spans, "start_ts").first, -VISIT_GAP_SECONDS
        )
        existing = stage.once("old", read_recent_visits(lookback_start))
        merged = stage.once(
            "new",
            merge_spans(existing.unionByName(spans), _VISIT_KEY, VISIT_GAP_SECONDS),
        )
        visits_table.exchange(existing, merged, stage)

        candidates = read_recent_visits(get_time_range(merged, "start_ts").first)
        latest = first_per_key(
            candidates, ["bus_id"], [F.desc("start_ts"), F.desc("station_no")]
        )
        latest = latest.withColumnsRenamed(
            {"station_no": "from_station", "start_ts": "arrival_ts"}
        )
        old_estimates = stage.once(
            "shown", filter_matching_buses(board_table.read(), spans)
        )
        board_table.exchange(
            old_estimates,
            stage.once("expected", latest.join(downstream, "from_station")),
            stage,
        )

    in_tolerance = decode_live_events(topic.stream(), stations).filter(
        is_within_clock_tolerance()
    )
    positions = in_tolerance.select("bus_id", "next_station", "lat", "lon", "event_ts")
    return run.for_each_batch(positions, write_batch)


def stream_arrival_board(spark: SparkSession, location: Location) -> DataFrame:
    """Return the estimated seconds from each bus's latest stop to each downstream station."""
    dataset = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table(names.ARRIVAL_BOARD)
    visits = warehouse.table(names.STATION_VISITS)
    run = StreamRun(warehouse.checkpoint("arrival-board"))
    await_queries(
        start_arrival_board(
            dataset.topic, dataset.stations, dataset.silver, target, visits, run
        )
    )
    return target.read().drop("shard")


def _period(timestamp: Column | str) -> Column:
    return period_index(timestamp, _PERIOD_SECONDS)
