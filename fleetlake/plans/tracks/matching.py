"""Map matching with a hidden Markov model, based on Newson and Krumm (2009).

Each event's hidden state is either a road near its GPS fix or a detour. The most likely state
sequence stays close to the fixes, covers a road distance similar to the distance between them,
and rarely changes road. A single off-road fix is therefore classified as GPS drift, while a
series of them has a lower cost as a detour.

Each track is matched as a whole, regardless of length. Its slices are solved in parallel using
the two passes of ``operators.trellis``, and the slice boundaries do not affect the result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.functions.geo import great_circle_m
from fleetlake.operators.ordered import Ordering, with_neighbours
from fleetlake.operators.sequences import map_sequences
from fleetlake.operators.steps import order_events_by_bus
from fleetlake.operators.trellis import Trellis, compute_boundary_costs
from fleetlake.plans.tracks.roads import find_nearby_roads
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

SEARCH_RADIUS_M = 100
ON_ROUTE_M = 5
MAX_SPEED_M_PER_S = 55

# After a longer gap, the previous position is uninformative and a new track starts.
TRACK_GAP_SECONDS = 60

# Costs are negative log-likelihoods. Position errors are mostly small, with a long tail of drift.
POSITION_SIGMA_M = 5.0
DRIFT_COST = 3.0
DRIFT_SCALE_M = 40.0
PROGRESS_SCALE_M = 30.0
OTHER_STATION_COST = 1.0
DETOUR_COST = 2.0
LEAVE_OR_REJOIN_COST = 4.0
CHANGE_ROAD_COST = 8.0

_COST_SCALE = 1_000_000
_SLICE_KEY = ["bus_id", "_slice"]
_TRANSFER_SCHEMA = (
    "bus_id bigint, _slice bigint, opens boolean, entries int, costs array<bigint>"
)
_BOUNDARY_SCHEMA = (
    "bus_id bigint, _slice bigint, entering array<bigint>, leaving array<bigint>"
)
_EVENT_COLUMNS = ["event_id", "bus_id", "event_ts", "lat", "lon"]


def match_tracks(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Match each event to its most likely position on the route network.

    ``match_type`` is ON_ROUTE if the GPS fix agrees with that position, DRIFT if it is offset
    from it, and JUMP if it is a distant outlier relative to neighbouring fixes. DETOUR means the
    bus actually left the route, in which case the matched columns are null.
    """
    readings, ordering, _ = order_events_by_bus(events, "lat", "lon", "next_station")
    candidate_roads = materialize(find_nearby_roads(events, stations, SEARCH_RADIUS_M))
    fixes = materialize(
        _clean_gps_fixes(
            readings.join(candidate_roads, ["lat", "lon"], "left"), ordering
        )
    )
    transfers = map_sequences(
        _build_sequences(fixes), _compute_transfer_matrices, _TRANSFER_SCHEMA
    )
    sorted_transfers = transfers.repartition("bus_id").sortWithinPartitions(_SLICE_KEY)
    sequences = _build_sequences(
        fixes,
        materialize(
            map_sequences(
                sorted_transfers, _compute_slice_boundary_costs, _BOUNDARY_SCHEMA
            )
        ),
    )
    schema = sequences.select(
        *_EVENT_COLUMNS, "is_jump", F.get("roads", 0).alias("road")
    ).schema
    offset_m = great_circle_m("lat", "lon", "road.lat", "road.lon")
    match_type = (
        F.when(F.col("is_jump"), "JUMP")
        .when(F.col("road").isNull(), "DETOUR")
        .when(offset_m <= ON_ROUTE_M, "ON_ROUTE")
        .otherwise("DRIFT")
    )
    routes = stations.select("station_no", "route_id")
    return (
        map_sequences(sequences, _decode_roads, schema.toNullable())
        .join(routes, F.col("road.station_no") == F.col("station_no"), "left")
        .select(
            *_EVENT_COLUMNS,
            match_type.alias("match_type"),
            "route_id",
            F.col("station_no").alias("matched_station"),
            F.col("road.lat").alias("matched_lat"),
            F.col("road.lon").alias("matched_lon"),
            F.col("road.along_m").alias("along_route_m"),
            offset_m.alias("offset_m"),
        )
    )


def map_matching(spark: SparkSession, location: Location) -> DataFrame:
    """Match every event to its most likely route position, distinguishing drift from detours."""
    dataset = Dataset(spark, location)
    return match_tracks(dataset.events, dataset.stations)


def _distance_m(a: Column, b: Column) -> Column:
    return great_circle_m(a["lat"], a["lon"], b["lat"], b["lon"])


def _clean_gps_fixes(readings: DataFrame, ordering: Ordering) -> DataFrame:
    """Select the position to match for each event, replacing GPS jumps with a neighbouring fix.

    If a track continues into the next slice, the last event is copied there as an overlap row,
    which is excluded from the matching output.
    """
    fix = F.struct("event_ts", "event_id", "lat", "lon", "roads", "_slice")
    prev_fix = F.col("before")
    next_fix = F.col("after")

    def seconds_to(other: Column) -> Column:
        return F.abs(seconds_between(other["event_ts"], "event_ts"))

    def keep_if_same_track(column: str) -> Column:
        return F.when(seconds_to(F.col(column)) <= TRACK_GAP_SECONDS, F.col(column))

    def is_unreachable(other: Column) -> Column:
        return (
            _distance_m(other, fix)
            > 2 * SEARCH_RADIUS_M + seconds_to(other) * MAX_SPEED_M_PER_S
        )

    # If a fix has only one neighbour, the one with no candidate roads is treated as the outlier.
    prev_unreachable = F.col("from_before")
    next_unreachable = F.col("to_after")
    is_jump = F.coalesce(
        prev_unreachable & next_unreachable,
        (prev_unreachable | next_unreachable) & F.col("roads").isNull(),
        F.lit(False),
    )
    slice_ids = F.array_distinct(F.array_compact(F.array("_slice", next_fix["_slice"])))
    return (
        with_neighbours(readings, ordering, "lat", "lon", "roads")
        .withColumns(
            {
                "before": keep_if_same_track("previous"),
                "after": keep_if_same_track("following"),
            }
        )
        .withColumns(
            {
                "from_before": is_unreachable(prev_fix),
                "to_after": is_unreachable(next_fix),
            }
        )
        .withColumn("is_jump", is_jump)
        .withColumn(
            "trusted",
            F.when(F.col("is_jump"), F.coalesce(prev_fix, next_fix)).otherwise(fix),
        )
        .select(
            *_EVENT_COLUMNS,
            "is_jump",
            "trusted.roads",
            F.struct("trusted.lat", "trusted.lon").alias("position"),
            F.coalesce("next_station", F.lit(-1)).alias("next_station"),
            prev_fix.isNotNull().alias("follows"),
            F.posexplode(slice_ids).alias("copy_no", "_slice"),
        )
    )


def _build_sequences(
    fixes: DataFrame, boundary_costs: DataFrame | None = None
) -> DataFrame:
    """Sort each slice's fixes, setting ``opens`` and any ``boundary_costs`` on its first row."""
    slice_window = Window.partitionBy(_SLICE_KEY).orderBy("event_ts", "event_id")
    prev_position = F.col("left_from")
    rows = fixes.withColumn(
        "left_from", F.lag("position").over(slice_window)
    ).withColumns(
        {
            "opens": prev_position.isNull(),
            "moved_m": F.zeroifnull(_distance_m(prev_position, F.col("position"))),
            "reported": F.col("copy_no") == 0,
        }
    )
    if boundary_costs is not None:
        first_row_costs = {
            name: F.when(F.col("opens"), F.col(name))
            for name in ("entering", "leaving")
        }
        rows = rows.join(boundary_costs, _SLICE_KEY).withColumns(first_row_costs)
    return rows.drop("position", "left_from").sortWithinPartitions(
        *_SLICE_KEY, "event_ts", "event_id"
    )


def _compute_transfer_matrices(events: pa.Table) -> pa.Table:
    """Compute each slice's transfer matrix. A slice with no overlap row ``opens`` a new chain."""
    first_rows = events.filter(events["opens"])
    matrices = _CandidateStates(events).trellis().transfers()
    return pa.table(
        {
            **{name: first_rows[name] for name in _SLICE_KEY},
            "opens": first_rows["reported"],
            "entries": pa.array([len(matrix) for matrix in matrices], pa.int32()),
            "costs": [matrix.ravel() for matrix in matrices],
        }
    )


def _compute_slice_boundary_costs(slices: pa.Table) -> pa.Table:
    """Compute each slice's entry and exit costs, given all the other slices in its chain."""
    flat_costs = slices["costs"].to_numpy()
    entry_counts = slices["entries"].to_numpy()
    entry_costs, exit_costs = [], []
    for chain in np.split(
        np.arange(len(flat_costs)), np.flatnonzero(slices["opens"].to_numpy())[1:]
    ):
        chain_entry_costs, chain_exit_costs = compute_boundary_costs(
            [flat_costs[i].reshape(entry_counts[i], -1) for i in chain]
        )
        entry_costs += chain_entry_costs
        exit_costs += chain_exit_costs
    keys = {name: slices[name] for name in _SLICE_KEY}
    return pa.table({**keys, "entering": entry_costs, "leaving": exit_costs})


def _decode_roads(events: pa.Table) -> pa.Table:
    """Add each event's most likely ``road`` and drop overlap rows."""
    states = _CandidateStates(events)
    boundary_costs = (
        pc.list_flatten(events[name]).to_numpy() for name in ("entering", "leaving")
    )
    road = states.roads_of(states.trellis().best_states(*boundary_costs))
    matched = events.select([*_EVENT_COLUMNS, "is_jump"]).append_column("road", road)
    return matched.filter(events["reported"])


class _CandidateStates:
    """Consecutively indexed hidden states: each event's candidate roads, then its detour state."""

    def __init__(self, events: pa.Table):
        self._events = events
        self._roads = pc.list_flatten(events["roads"]).combine_chunks()
        self._sizes = pc.list_value_length(events["roads"]).fill_null(0).to_numpy() + 1
        self._event = np.repeat(np.arange(len(events)), self._sizes)
        self._on_road = np.ones(len(self._event), bool)
        self._on_road[np.cumsum(self._sizes) - 1] = False

    def roads_of(self, states: np.ndarray) -> pa.Array:
        return self._roads.take(
            pa.array(states - self._event[states], mask=~self._on_road[states])
        )

    def trellis(self) -> Trellis:
        on_road = self._on_road
        offset_m, line, along_m = map(self._of_road, ("offset_m", "line", "along_m"))
        moved_m = self._of_event("moved_m")
        has_prev_fix = self._of_event("follows")
        loop_m = np.maximum(self._of_road("loop_m"), 1)
        is_other_station = self._of_road("station_no") != self._of_event("next_station")
        emission_cost = OTHER_STATION_COST * is_other_station + np.minimum(
            (offset_m / POSITION_SIGMA_M) ** 2 / 2,
            DRIFT_COST + offset_m / DRIFT_SCALE_M,
        )
        emission_cost = np.where(on_road, emission_cost, DETOUR_COST) * self._of_event(
            "reported"
        )

        def transition_cost(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
            progress_m = (along_m[dst] - along_m[src] + loop_m[dst] / 2) % loop_m[
                dst
            ] - loop_m[dst] / 2
            road_cost = np.abs(progress_m - moved_m[dst]) / PROGRESS_SCALE_M
            road_cost = np.where(line[src] == line[dst], road_cost, np.inf).clip(
                max=CHANGE_ROAD_COST
            )
            leave_or_rejoin_cost = LEAVE_OR_REJOIN_COST * (on_road[src] != on_road[dst])
            return _to_integer_costs(
                np.where(on_road[src] & on_road[dst], road_cost, leave_or_rejoin_cost)
                * has_prev_fix[dst]
            )

        return Trellis(
            self._events["opens"].to_numpy(),
            self._sizes,
            _to_integer_costs(emission_cost),
            transition_cost,
        )

    def _of_road(self, name: str) -> np.ndarray:
        values = np.zeros(len(self._event))
        values[self._on_road] = self._roads.field(name).to_numpy()
        return values

    def _of_event(self, name: str) -> np.ndarray:
        return self._events[name].to_numpy()[self._event]


def _to_integer_costs(costs: np.ndarray) -> np.ndarray:
    return np.rint(costs * _COST_SCALE).astype(np.int64)
