"""Apply vectorised NumPy functions to batches of short, ordered sequences."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS_PER_CALL = 50_000


def map_sequences(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete sequences, whose first rows have ``opens`` set.

    The caller must partition and sort ``df`` so that every sequence is contiguous, and bound the
    sequence length. Unlike ``applyInPandas``, one call covers thousands of sequences, so ``func``
    can be vectorised across them.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
            if buffered_rows >= ROWS_PER_CALL and starts.size:
                complete_sequences = pa.Table.from_batches(
                    [*buffer, batch.slice(0, starts[-1])]
                )
                yield from func(complete_sequences).to_batches()
                buffer = []
                buffered_rows = 0
                batch = batch.slice(starts[-1])
            buffer.append(batch)
            buffered_rows += batch.num_rows
        if buffered_rows:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(process_partition, schema)


def concat_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``[start, start + size)`` and the offset of each range."""
    offsets = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes), offsets


def first_true_indices(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first true value in each range starting at ``offsets``."""
    true_indices = np.flatnonzero(mask)
    return true_indices[np.searchsorted(true_indices, offsets)]
