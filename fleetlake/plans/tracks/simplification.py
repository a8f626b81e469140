"""Track simplification with the Douglas-Peucker algorithm.

The algorithm splits a piece (a contiguous range of a track) at the event farthest from its chord
and processes the two halves independently. A track too large for one task is therefore split until
each piece fits, and only then simplified in NumPy. The result does not depend on the size limit.

The farthest event lies on the convex hull of any block of events that contains it. The blocks of a
long track are therefore reduced in parallel to outlines (their convex hull candidates), and one
pass resolves as many split levels as those outlines determine, regardless of the number of laps.
Outlines too large for one task stay distributed, and an aggregation finds their piece's next split.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index
from fleetlake.functions.geo import METRES_PER_DEGREE
from fleetlake.operators.chains import preaggregate_spans, with_session_start
from fleetlake.operators.proximity import TIE_TOLERANCE_M
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.sequences import (
    first_true_indices,
    map_sequences,
    concat_ranges,
)
from fleetlake.operators.steps import order_events_by_bus
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location

TOLERANCE_M = 15
TRACK_GAP_SECONDS = 300
MAX_EVENTS_PER_PIECE = 1_000_000

# Outlines drop events more than this margin inside the hull approximated from this many directions.
_OUTLINE_MARGIN_M = 1000 * TIE_TOLERANCE_M
_OUTLINE_DIRECTIONS = 64
# Approximate limit on events at repeated positions that one pass processes per piece.
_REPEATS_PER_PASS = 1_000_000
# Maximum outline rows per task. Leaves room for the repeats above plus one more block of them.
_OUTLINE_ROWS = 2_500_000

_POINT_SCHEMA = "event_ts timestamp, event_id string, lat double, lon double"
_OUTLINE_SCHEMA = f"""
    piece string, {_POINT_SCHEMA}, x double, y double,
    offset bigint, is_repeat boolean, encloses boolean
"""
_SPLIT_SCHEMA = f"""
    piece string, first struct<{_POINT_SCHEMA}>, last struct<{_POINT_SCHEMA}>,
    row_count bigint, is_straight boolean
"""
_POINT_COLUMNS = ("event_ts", "event_id", "lat", "lon")
_OUTPUT_COLUMNS = ["event_id", "bus_id", "track_start_ts", "event_ts", "lat", "lon"]


def simplify_tracks(
    events: DataFrame, piece_limit: int = MAX_EVENTS_PER_PIECE
) -> DataFrame:
    """Return the events needed to draw each track within the tolerance. A long gap ends a track.

    Tracks with more than ``piece_limit`` events are split first, and only those are rescanned.
    """
    points = order_events_by_bus(events, "lat", "lon").rows
    pieces = materialize(_sessionize_tracks(points))
    is_oversized = F.col("row_count") > piece_limit
    if not pieces.filter(is_oversized).isEmpty():
        long_track_points = _join_piece_events(pieces.filter(is_oversized), points)
        long_track_points = materialize(
            deduplicate_events(long_track_points, *points.columns[1:])
        )
        while not pieces.filter(is_oversized).isEmpty():
            split_pieces = _split(
                pieces.filter(is_oversized), long_track_points, piece_limit
            )
            pieces = materialize(pieces.filter(~is_oversized).unionByName(split_pieces))

    is_first = F.col("event_id") == F.col("first.event_id")
    is_last = F.col("event_id") == F.col("last.event_id")
    piece_window = Window.partitionBy("piece").orderBy("event_ts", "event_id")
    x, y = _project_to_plane(F.col("lat"), F.col("lon"))
    sequences = (
        _join_piece_events(pieces, points)
        .filter(~F.col("is_straight") | is_first | is_last)
        .select(
            *_OUTPUT_COLUMNS,
            "piece",
            x.alias("x"),
            y.alias("y"),
            is_first.alias("opens"),
            # A split point belongs to both halves, so only the earlier half emits it.
            (~is_first | F.col("opens_track")).alias("reported"),
        )
        .withColumn(
            "is_copy",
            F.lag("event_id").over(piece_window).eqNullSafe(F.col("event_id")),
        )
        .filter(~F.col("is_copy"))
        .sortWithinPartitions("piece", "event_ts", "event_id")
        .drop("piece", "is_copy")
    )
    return map_sequences(
        sequences, _run_douglas_peucker, sequences.select(_OUTPUT_COLUMNS).schema
    )


def track_simplification(spark: SparkSession, location: Location) -> DataFrame:
    """Simplify each bus's tracks to the points needed to draw them within 15 metres."""
    return simplify_tracks(Dataset(spark, location).events)


def _sessionize_tracks(events: DataFrame) -> DataFrame:
    """Return one piece per track, with its ``first`` and ``last`` event and a row count bound."""
    point = F.struct(*_POINT_COLUMNS)
    endpoints = F.min(point).alias("first"), F.max(point).alias("last")
    spans = preaggregate_spans(
        events, ["bus_id"], "event_ts", TRACK_GAP_SECONDS, *endpoints
    )
    return (
        with_session_start(spans, ["bus_id"], TRACK_GAP_SECONDS)
        .groupBy("bus_id", F.col("chain_ts").alias("track_start_ts"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.cos(F.radians(F.min("first")["lat"])).alias("lon_scale"),
            F.lit(True).alias("opens_track"),
            F.lit(False).alias("is_straight"),
        )
    )


def _join_piece_events(pieces: DataFrame, points: DataFrame) -> DataFrame:
    """Join pieces to their events, endpoints included. Joining on period reduces per-bus skew."""
    first, last = (
        period_index(f"{end}.event_ts", TRACK_GAP_SECONDS) for end in ("first", "last")
    )
    piece_periods = pieces.select(
        "*",
        F.col("first.event_id").alias("piece"),
        F.explode(F.sequence(first, last)).alias("period"),
    )
    return (
        points.withColumn("period", period_index("event_ts", TRACK_GAP_SECONDS))
        .join(piece_periods, ["bus_id", "period"])
        .filter(F.struct(*_POINT_COLUMNS).between(F.col("first"), F.col("last")))
    )


def _project_to_plane(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Return metres east and north of the piece's first event, using its track's projection."""
    east = (lon - F.col("first.lon")) * F.col("lon_scale")
    return east * METRES_PER_DEGREE, (lat - F.col("first.lat")) * METRES_PER_DEGREE


def _split(pieces: DataFrame, points: DataFrame, piece_limit: int) -> DataFrame:
    """Run one pass, splitting each piece at least once unless it fits the limit or is straight."""
    x, y = _project_to_plane(F.col("lat"), F.col("lon"))
    sort_columns = "piece", "event_ts", "event_id"
    block_count = math.ceil(pieces.agg(F.sum("row_count")).first()[0] / piece_limit)
    outlines = materialize(
        _join_piece_events(pieces, points)
        .select("piece", *_POINT_COLUMNS, x.alias("x"), y.alias("y"))
        .repartitionByRange(block_count, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(_compute_partition_outlines, _OUTLINE_SCHEMA)
        .withColumn("block", F.spark_partition_id())
    )
    repeats = F.col("repeats")
    piece_window = Window.partitionBy("piece")

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(piece_window.orderBy("block")) - F.col(column)

    retained_count = F.col("rows") - F.when(F.col("has_repeats"), 0).otherwise(repeats)
    blocks = materialize(
        outlines.groupBy("piece", "block")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_repeat").alias("repeats"),
            (F.max("offset") + 1).alias("events"),
        )
        .withColumn(
            "has_repeats",
            (sum_preceding("repeats") < _REPEATS_PER_PASS) | (repeats == 0),
        )
        .withColumn("events_before", sum_preceding("events"))
        .withColumn("fits", F.sum(retained_count).over(piece_window) <= _OUTLINE_ROWS)
        .drop("rows", "repeats", "events")
    )
    candidates = outlines.join(blocks, ["piece", "block"]).filter(
        "has_repeats OR NOT is_repeat"
    )
    segments = (
        candidates.filter("fits")
        .select(*outlines.columns, "has_repeats")
        .groupBy("piece")
        .applyInArrow(lambda outline: _resolve(outline, piece_limit), _SPLIT_SCHEMA)
    )
    if not blocks.filter("NOT fits").isEmpty():
        segments = segments.unionByName(
            _split_once(pieces, candidates.filter("NOT fits"))
        )
    track_columns = ["bus_id", "track_start_ts", "lon_scale", "opens_track"]
    return (
        segments.join(
            pieces.select(F.col("first.event_id").alias("piece"), *track_columns),
            "piece",
        )
        .withColumn("opens_track", F.expr("opens_track AND first.event_id = piece"))
        .select(*pieces.columns)
    )


def _split_once(pieces: DataFrame, outlines: DataFrame) -> DataFrame:
    """Split each piece in ``outlines`` at its farthest event, leaving straight pieces whole."""

    def distance_to_chord(*coords: pa.Array) -> pa.Array:
        x, y, end_x, end_y = (coord.to_numpy() for coord in coords)
        return pa.array(_distance_to_segment(x + 1j * y, 0j, end_x + 1j * end_y))

    def make_segment(
        first: str, last: str, row_count: Column, is_straight: bool = False
    ) -> Column:
        return F.struct(
            F.col(first).alias("first"),
            F.col(last).alias("last"),
            row_count.alias("row_count"),
            F.lit(is_straight).alias("is_straight"),
        )

    chords = pieces.select(
        F.col("first.event_id").alias("piece"), "first", "last", "lon_scale"
    )
    end = _project_to_plane(F.col("last.lat"), F.col("last.lon"))
    # Broadcast the few oversized pieces; a shuffle join would send each piece's rows to one task.
    distances = outlines.join(F.broadcast(chords), "piece").select(
        "piece",
        F.struct(*_POINT_COLUMNS).alias("point"),
        (F.col("events_before") + F.col("offset") + 1).alias("event_no"),
        F.arrow_udf(distance_to_chord, "double")("x", "y", *end).alias("distance"),
    )
    max_distances = distances.groupBy("piece").agg(
        F.max("distance").alias("reach"), F.max("event_no").alias("size")
    )
    halves = F.array(
        make_segment("first", "pivot", F.col("pivot_no")),
        make_segment("pivot", "last", F.col("size") - F.col("pivot_no") + 1),
    )
    unsplit = F.array(make_segment("first", "last", F.lit(2), is_straight=True))
    return (
        distances.join(F.broadcast(max_distances), "piece")
        .filter(F.col("distance") >= F.col("reach") - TIE_TOLERANCE_M)
        .groupBy("piece", "reach", "size")
        .agg(
            F.min_by("point", "event_no").alias("pivot"),
            F.min("event_no").alias("pivot_no"),
        )
        .join(chords, "piece")
        .select(
            "piece",
            F.inline(F.when(F.col("reach") > TOLERANCE_M, halves).otherwise(unsplit)),
        )
    )


def _compute_partition_outlines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the outline of each piece's events within one partition."""
    if batches := list(batches):
        table, start = pa.Table.from_batches(batches), 0
        for size in table["piece"].value_counts().field("counts").to_pylist():
            yield from _compute_block_outline(table.slice(start, size)).to_batches()
            start += size


def _compute_block_outline(block: pa.Table) -> pa.Table:
    """Return a block's endpoints and the events near its convex hull where the position changed."""
    coords = _to_complex_positions(block)
    rotations = np.exp(
        -2j * np.pi * np.arange(_OUTLINE_DIRECTIONS) / _OUTLINE_DIRECTIONS
    )
    hull_idx = [np.argmax((coords * rotation).real) for rotation in rotations]
    edges = [
        (a, b - a)
        for a, b in zip(coords[hull_idx], np.roll(coords[hull_idx], -1))
        if a != b
    ]
    is_interior = np.full(len(coords), bool(edges))
    for vertex, edge in edges:
        is_interior &= (
            (coords - vertex) * edge.conjugate()
        ).imag > _OUTLINE_MARGIN_M * abs(edge)

    keep_mask = ~is_interior & (coords != np.roll(coords, 1))
    is_repeat = np.ones(len(coords), bool)
    is_repeat[np.unique(coords, return_index=True)[1]] = False
    encloses = np.isin(coords, coords[hull_idx]) & ~is_repeat & is_interior.any()
    keep_mask[[0, -1]], is_repeat[-1] = True, False
    new_columns = {
        "offset": np.arange(len(coords)),
        "is_repeat": is_repeat,
        "encloses": encloses,
    }
    return pa.table(
        {**dict(zip(block.column_names, block.columns)), **new_columns}
    ).filter(keep_mask)


def _resolve(outline: pa.Table, piece_limit: int) -> pa.Table:
    """Split one piece repeatedly while its outline is enough to determine the split points.

    A segment only partly covers its first and last blocks. An event pruned from those blocks is
    closer to the chord than some hull vertex (flagged ``encloses``), so it only matters if that
    vertex is farther than every known event in the segment. If so, the segment is deferred to the
    next pass.

    A segment is also deferred if it starts in a block whose repeats were dropped, because it may
    start after the only remaining row for a position. It covers later blocks from their start, so
    it includes the first occurrence of each position it visits there.
    """
    outline = outline.sort_by([("block", "ascending"), ("offset", "ascending")])
    coords = _to_complex_positions(outline)
    offset = outline["offset"].to_numpy()
    has_repeats = outline["has_repeats"].to_numpy()
    encloses = outline["encloses"].to_numpy()
    block = np.cumsum(offset == 0) - 1
    event_no = np.cumsum(np.where(offset == 0, 1, np.diff(offset, prepend=0)))
    hulls = np.split(
        coords[encloses], np.searchsorted(block[encloses], np.arange(block[-1]) + 1)
    )
    unique_coords, coord_ids = np.unique(coords, return_inverse=True)
    sorted_keys = np.sort(
        np.append(
            coord_ids * len(coords) + np.arange(len(coords)),
            len(unique_coords) * len(coords),
        )
    )
    base_keys = np.arange(len(unique_coords)) * len(coords)

    def find_candidates(first: int, last: int) -> np.ndarray:
        """Return interior row indices, keeping only the first per position for a long segment."""
        if last - first <= len(unique_coords):
            return np.arange(first + 1, last)
        indices = (
            sorted_keys[np.searchsorted(sorted_keys, base_keys + first, "right")]
            - base_keys
        )
        return indices[indices < last]

    stack, segments = [(0, len(coords) - 1)], []
    while stack:
        first, last = stack.pop()
        size = event_no[last] - event_no[first] + 1
        is_straight = False
        if size > piece_limit and has_repeats[first]:
            indices = find_candidates(first, last)
            distance = _distance_to_segment(
                coords[indices], coords[first], coords[last]
            )
            hull_vertices = np.append(hulls[block[first]], hulls[block[last]])
            max_distance = distance.max(initial=0)
            pruned_bound = (
                _distance_to_segment(hull_vertices, coords[first], coords[last]).max(
                    initial=0
                )
                - TIE_TOLERANCE_M
            )
            is_straight = max(max_distance, pruned_bound) <= TOLERANCE_M
            if pruned_bound <= max_distance and not is_straight:
                pivot = indices[distance >= max_distance - TIE_TOLERANCE_M].min()
                stack += [(first, pivot), (pivot, last)]
                continue
        segments.append((first, last, 2 if is_straight else size, is_straight))

    starts, ends, sizes, straight_flags = map(np.array, zip(*segments))
    utc_ts = outline["event_ts"].cast(pa.timestamp("us", "UTC"))
    points = (
        outline.select(list(_POINT_COLUMNS))
        .set_column(0, "event_ts", utc_ts)
        .to_struct_array()
    )
    return pa.table(
        [
            outline["piece"].take(starts),
            points.take(starts),
            points.take(ends),
            sizes,
            straight_flags,
        ],
        ["piece", "first", "last", "row_count", "is_straight"],
    )


def _to_complex_positions(table: pa.Table) -> np.ndarray:
    return table["x"].to_numpy() + 1j * table["y"].to_numpy()


def _distance_to_segment(
    coords: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute point-to-segment distances, with all coordinates given as complex numbers."""
    offset, chord = coords - start, end - start
    length_squared = np.maximum(chord.real**2 + chord.imag**2, np.finfo(float).tiny)
    fraction = (
        np.clip((offset * chord.conjugate()).real, 0, length_squared) / length_squared
    )
    return np.abs(offset - fraction * chord)


def _run_douglas_peucker(pieces: pa.Table) -> pa.Table:
    """Run Douglas-Peucker vectorized across all pieces, one split level per iteration."""
    coords = _to_complex_positions(pieces)
    first = np.flatnonzero(pieces["opens"].to_numpy())
    last = np.append(first[1:], len(coords)) - 1
    keep_mask = np.zeros(len(coords), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        interior_idx, offsets = concat_ranges(first + 1, sizes)
        distance = _distance_to_segment(
            coords[interior_idx],
            np.repeat(coords[first], sizes),
            np.repeat(coords[last], sizes),
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        pivot = interior_idx[
            first_true_indices(
                distance >= np.repeat(max_distance - TIE_TOLERANCE_M, sizes), offsets
            )
        ]
        needs_split = max_distance > TOLERANCE_M
        keep_mask[pivot[needs_split]] = True
        first = np.append(first[needs_split], pivot[needs_split])
        last = np.append(pivot[needs_split], last[needs_split])
    return pieces.select(_OUTPUT_COLUMNS).filter(
        keep_mask & pieces["reported"].to_numpy()
    )
