"""Skew-tolerant window operators that avoid sorting an entire key in one task.

A window partitioned by bus would send a third of the table to one task for a hot bus. Instead,
each key is split into slices along its sort order. Slices are processed in parallel, and only one
or two rows from each go through a window over the whole key, to propagate results across slice
boundaries. The results are identical to those of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, add_seconds, seconds_between
from fleetlake.operators.rows import semi_join_null_safe
from fleetlake.scratch import materialize

SLICE_SECONDS = 300

# Row count at which a slice is considered skewed, regardless of table size.
CROWDED_ROWS = 100_000

# A skewed ordering gets up to 2**12 - 1 extra split points, or up to 2**18 - 1 for extreme skew.
_MIN_SPLIT_BITS = 12
_MAX_SPLIT_BITS = 18

# Ratio of slice length to overlap length for overlapping slices.
_SLICE_TO_OVERLAP_RATIO = 10

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Ordering:
    """A total ``order`` within each ``keys`` group, along which ``slice_no`` is non-decreasing."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column
    descending: bool = False

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        slice_seconds: int = SLICE_SECONDS,
        descending: bool = False,
    ) -> "Ordering":
        """Create an ordering sliced into fixed intervals of its leading timestamp column."""
        return cls(keys, order, period_index(order[0], slice_seconds), descending)

    def sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_slice", self.slice_no)

    def within_slice(self, *leading_cols: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(
            *leading_cols, *self._sort(self.order)
        )

    def across_slices(self, *tie_breakers: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *self._sort(["_slice"]), *tie_breakers
        )

    def ties_with(self, other: Column) -> Column:
        """Check whether the current row has the same sort key as the struct ``other``."""
        is_tie = F.lit(True)
        for name in self.order:
            is_tie &= other[name].eqNullSafe(F.col(name))
        return is_tie

    def _sort(self, names: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.descending else F.asc(name) for name in names]


def is_skewed(df: DataFrame, ordering: Ordering) -> bool:
    """Check whether any slice would be a straggler. Runs a job that reads only keys and slices."""
    slice_counts = df.groupBy(*ordering.keys, ordering.slice_no).count()
    return (slice_counts.agg(F.max("count")).first()[0] or 0) >= CROWDED_ROWS


def split_skewed_slices(df: DataFrame, ordering: Ordering) -> Ordering:
    """Add a bounded number of split points to ``ordering``, hash-sampled from its skewed slices.

    Split points follow the row distribution, so they can split even rows that share a timestamp.
    Their placement does not affect the results of the operators below.
    """
    sliced = ordering.sliced(df)
    slice_key = [*ordering.keys, "_slice"]
    skewed_slices = (
        sliced.groupBy(slice_key).count().filter(F.col("count") >= CROWDED_ROWS)
    )
    skewed_slices = materialize(skewed_slices)
    skew_factor = (skewed_slices.agg(F.sum("count")).first()[0] or 0) // CROWDED_ROWS
    bits = min(max(skew_factor.bit_length(), _MIN_SPLIT_BITS), _MAX_SPLIT_BITS)
    sort_key = F.struct(*ordering.order)
    candidates = semi_join_null_safe(sliced, skewed_slices, slice_key).select(
        sort_key.alias("place")
    )
    # Downsample first so that each task does not emit a full set of candidate split points.
    stride = max(1, skew_factor * CROWDED_ROWS >> bits)
    sampled = candidates.filter(
        F.pmod(F.xxhash64("place"), F.lit(stride)) == 0
    ).distinct()
    selected = sampled.orderBy(F.xxhash64("place")).limit(2**bits - 1)
    splits_df = selected.agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    # Serialise the split points as JSON so the plan has one constant, not thousands of literals.
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    splits_json = splits_df.select(F.to_json("cuts", json_options)).first()[0]
    splits = F.from_json(
        F.lit(splits_json), splits_df.schema["cuts"].dataType, json_options
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splits, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = F.lit([2**bit for bit in reversed(range(bits))])
    return replace(
        ordering, slice_no=ordering.slice_no + F.aggregate(steps, F.lit(0), bisect)
    )


def rebalance_if_skewed(df: DataFrame, ordering: Ordering) -> Ordering:
    """Apply ``split_skewed_slices`` if any slice is skewed, else return ``ordering`` unchanged."""
    return split_skewed_slices(df, ordering) if is_skewed(df, ordering) else ordering


def with_overlapping_slices(
    df: DataFrame, time: str, look_back: int, look_ahead: int = 0
) -> DataFrame:
    """Add ``_slice``, replicating rows to pad slices by ``look_back`` and ``look_ahead`` seconds.

    ``_at_home`` is true for exactly one copy of each row.
    """
    width = (look_back + look_ahead) * _SLICE_TO_OVERLAP_RATIO
    first, last = (
        period_index(add_seconds(time, offset), width)
        for offset in (-look_ahead, look_back)
    )
    replicated = df.withColumn("_slice", F.explode(F.sequence(first, last)))
    return replicated.withColumn(
        "_at_home", F.col("_slice") == period_index(time, width)
    )


def with_previous(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's sort key and ``columns``, or null.

    Rows that tie on the sort key are treated as duplicates, and only one is kept.
    """
    row = F.struct(*ordering.order, *columns)
    slice_window = ordering.within_slice()
    lagged = ordering.sliced(df).withColumns(
        {
            "previous": F.lag(row).over(slice_window),
            "_closes": F.lead("_slice").over(slice_window).isNull(),
        }
    )
    is_slice_start = F.col("previous").isNull()
    first_rows = (
        lagged.filter(is_slice_start | F.col("_closes"))
        .withColumn("_across", F.lag(row).over(ordering.across_slices("_closes")))
        .filter(is_slice_start)
        .select(*df.columns, F.col("_across").alias("previous"))
    )
    remaining_rows = lagged.filter(
        ~is_slice_start & ~ordering.ties_with(F.col("previous"))
    )
    return remaining_rows.select(*df.columns, "previous").unionByName(first_rows)


def with_neighbours(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Like ``with_previous``, but also add the ``following`` row. Requires an ascending order.

    The row and both structs also include their own ``_slice``.
    """
    row = F.struct(*ordering.order, *columns, "_slice")
    slice_window = ordering.within_slice()
    key_window = ordering.across_slices(*ordering.order)
    neighbours = {"previous": F.lag(row), "following": F.lead(row)}
    windowed = (
        ordering.sliced(df)
        .withColumn("previous", F.lag(F.struct(*ordering.order)).over(slice_window))
        .filter(~ordering.ties_with(F.col("previous")))
        .withColumns(
            {name: expr.over(slice_window) for name, expr in neighbours.items()}
        )
    )
    is_boundary = F.col("previous").isNull() | F.col("following").isNull()
    filled_cols = {
        name: F.coalesce(name, expr.over(key_window))
        for name, expr in neighbours.items()
    }
    return windowed.filter(~is_boundary).unionByName(
        windowed.filter(is_boundary).withColumns(filled_cols)
    )


def with_previous_within(
    df: DataFrame, ordering: Ordering, seconds: int, *columns: str
) -> DataFrame:
    """Like ``with_previous`` for a time ordering, but null when the gap exceeds ``seconds``.

    The bounded lookback needs only one sort: each slice starts with a copy of the prior one's tail.
    """
    time_col = ordering.order[0]
    previous = F.col("previous")
    is_recent = seconds_between(previous[time_col], time_col) <= seconds
    preceding = F.lag(F.struct(*ordering.order, *columns)).over(ordering.within_slice())
    return (
        with_overlapping_slices(df, time_col, look_back=seconds)
        .withColumn("previous", preceding)
        .filter(F.col("_at_home") & ~ordering.ties_with(previous))
        .select(*df.columns, F.when(is_recent, previous).alias("previous"))
    )


def with_running_aggregate(
    df: DataFrame, ordering: Ordering, value: Column, agg_func: Aggregate
) -> DataFrame:
    """Aggregate ``value`` over each key's preceding rows (``before``) and all rows (``overall``).

    ``agg_func`` must be able to merge its own partial results, like ``F.sum``, ``F.min`` and
    ``F.max``. ``before`` is null for a key's first row. Reads ``df`` twice.
    """
    sliced = ordering.sliced(df).withColumn("_value", value)
    key_window = ordering.across_slices()
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    # Prepend a seed row to each slice that holds the aggregate of all preceding slices.
    seed_rows = (
        sliced.groupBy(*ordering.keys, "_slice")
        .agg(agg_func("_value").alias("_total"))
        .select(
            *ordering.keys,
            "_slice",
            agg_func("_total")
            .over(key_window.rowsBetween(*preceding_frame))
            .alias("_value"),
            agg_func("_total")
            .over(key_window.rowsBetween(*full_frame))
            .alias("_overall"),
            F.lit(True).alias("_leads"),
        )
    )
    slice_window = ordering.within_slice(F.asc_nulls_last("_leads")).rowsBetween(
        *preceding_frame
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "before": agg_func("_value").over(slice_window),
                "overall": F.first("_overall").over(slice_window),
            }
        )
        .filter(F.col("_leads").isNull())
        .select(*df.columns, "before", "overall")
    )


def collapse_runs(
    df: DataFrame,
    ordering: Ordering,
    is_same_run: Callable[[Column, Column], Column],
    wanted: Callable[[Column], Column],
    min_rows: int = 1,
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Collapse maximal runs in which adjacent rows satisfy ``is_same_run(earlier, later)``.

    Returns the keys, the ``first`` and ``last`` rows as structs, ``row_count``, and the aggregated
    ``measures`` for each run of at least ``min_rows`` rows that satisfy ``wanted``. That predicate
    must hold for all rows of a run or for none. Rows that tie on the sort key are treated as
    duplicates and counted once.
    """
    measures = measures or {}
    first_agg, last_agg = (F.max, F.min) if ordering.descending else (F.min, F.max)

    def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        return partials.groupBy(*keys).agg(
            first_agg("first").alias("first"),
            last_agg("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.bool_or("_at_cut").alias("_at_cut"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )

    run_filter = wanted(F.col("first")) & (F.col("row_count") >= min_rows)
    rows = _assign_run_segments(
        df, ordering, is_same_run, wanted, min_rows, list(measures)
    )
    segments = merge_partials(rows, [*ordering.keys, "_slice", "_piece"]).filter(
        F.col("_at_cut") | run_filter
    )

    # Boundary segments share one partition per key. Complete segments stay partitioned by slice.
    merge_ordering = replace(ordering, keys=[*ordering.keys, "_lane"])
    merge_window = merge_ordering.across_slices("_piece")
    continues_run = (F.col("_piece") == 1) & is_same_run(
        F.col("_previous"), F.col("first")
    )
    run_segments = (
        segments.withColumn("_lane", F.when(~F.col("_at_cut"), F.col("_slice")))
        .withColumn("_previous", F.lag("last").over(merge_window))
        .withColumn("_run", _run_index(continues_run, merge_window))
    )
    return (
        merge_partials(run_segments, [*merge_ordering.keys, "_run"])
        .filter(run_filter)
        .drop("_lane", "_run", "_at_cut")
    )


def _assign_run_segments(
    df: DataFrame,
    ordering: Ordering,
    is_same_run: Callable[[Column, Column], Column],
    wanted: Callable[[Column], Column],
    min_rows: int,
    measures: Sequence[str],
) -> DataFrame:
    """Return the rows ``collapse_runs`` needs, with a per-slice run segment id in ``_piece``."""
    value_cols = [
        name for name in df.columns if name not in (*ordering.keys, *ordering.order)
    ]
    row = F.struct(*ordering.order, *value_cols)
    previous = F.col("_previous")
    following = F.col("_next")
    is_duplicate = ordering.ties_with(previous)
    continues_run = (is_duplicate | is_same_run(previous, row)).eqNullSafe(True)
    next_continues_run = (
        ordering.ties_with(following) | is_same_run(row, following)
    ).eqNullSafe(True)
    is_boundary = previous.isNull() | following.isNull()
    is_candidate = wanted(row) & (
        continues_run | next_continues_run | F.lit(min_rows <= 1)
    )
    slice_window = ordering.within_slice()
    return (
        ordering.sliced(df)
        .withColumns(
            {
                "_previous": F.lag(row).over(slice_window),
                "_next": F.lead(row).over(slice_window),
            }
        )
        .filter(is_boundary | is_candidate)
        .select(
            *ordering.keys,
            "_slice",
            # A row that fails ``wanted`` only marks a slice boundary; its run was filtered out.
            _run_index(continues_run & wanted(row), slice_window).alias("_piece"),
            row.alias("first"),
            row.alias("last"),
            (~is_duplicate).cast("int").alias("row_count"),
            is_boundary.alias("_at_cut"),
            *(F.when(~is_duplicate, F.col(name)).alias(name) for name in measures),
        )
    )


def _run_index(continues_run: Column, window: WindowSpec) -> Column:
    is_run_start = ~continues_run.eqNullSafe(True)
    return F.count_if(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
