"""Per-bus speed and incident counts in tumbling windows, for both batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import numeric
from fleetlake.functions.rules import INCIDENT_COUNTS, label_counts, summed_label_counts

WINDOW_SECONDS = 30
WINDOW_KEY = ("bus_id", "window_ts")
METRIC_COLUMNS = (*WINDOW_KEY, "avg_speed", *INCIDENT_COUNTS, "total_events")

_SPEED_SUM_COLUMNS = {part: f"speed_{part}" for part in numeric.SUM_PARTS}
SPEED_SUM_TYPES = {
    name: numeric.SUM_PARTS[part] for part, name in _SPEED_SUM_COLUMNS.items()
}


def compute_window_metrics(
    labelled_events: DataFrame, time_column: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` per bus and tumbling window of ``time_column``.

    ``window_ts`` is the window end. The output also includes the partial sums for ``avg_speed``, so
    that ``combine_windows`` can update a window incrementally, and ``emitted_at`` to show freshness.
    """
    speed_parts = numeric.split_sum_parts("speed_kmh")
    windows = labelled_events.groupBy(
        "bus_id", F.window(time_column, f"{window_seconds} seconds")
    ).agg(
        *(
            F.sum(speed_parts[part]).alias(name)
            for part, name in _SPEED_SUM_COLUMNS.items()
        ),
        *label_counts(),
    )
    return _finalize_metrics(
        windows.withColumn("window_ts", F.col("window.end")).drop("window")
    )


def combine_windows(parts: DataFrame) -> DataFrame:
    """Merge ``compute_window_metrics`` rows that aggregate disjoint records of the same window."""
    sums = [
        F.sum(name).cast(dtype).alias(name) for name, dtype in SPEED_SUM_TYPES.items()
    ]
    return _finalize_metrics(
        parts.groupBy(*WINDOW_KEY).agg(*sums, *summed_label_counts())
    )


def _finalize_metrics(windows: DataFrame) -> DataFrame:
    sums = {part: F.col(name) for part, name in _SPEED_SUM_COLUMNS.items()}
    avg_speed = numeric.rounded_mean(F.col("total_events"), **sums)
    return windows.withColumns(
        {"avg_speed": avg_speed, "emitted_at": F.current_timestamp()}
    )
