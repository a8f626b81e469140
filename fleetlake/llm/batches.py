"""Helpers for running NumPy code over a text column in size-bounded slices of whole texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
_ROW_BYTES = 256


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield lists of UTF-8 texts totalling at most ``slice_bytes``.

    An oversized text gets its own slice. Nulls are treated as empty.
    """
    texts, size = [], 0
    for scalar in column.cast(pa.large_binary()):
        text = scalar.as_py() or b""
        if texts and size + len(text) > slice_bytes:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text) + _ROW_BYTES
    if texts:
        yield texts


def map_texts(
    text: Column,
    function: Callable[[list[bytes]], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to each slice in an Arrow UDF. It must return one value per text."""

    def map_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts) for texts in iter_text_slices(column, slice_bytes)]
        )

    return F.arrow_udf(map_slices, result_type)(text.cast("string"))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array in which list ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def per_task(build: Callable[[], object]) -> Callable[[], object]:
    """Return a getter that lazily calls ``build`` once per task and caches the result."""
    cache = []

    def get() -> object:
        if not cache:
            cache.append(build())
        return cache[0]

    return get
