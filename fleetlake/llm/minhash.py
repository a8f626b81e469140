"""Column expressions for shingling text and computing one-permutation MinHash LSH buckets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from fleetlake.llm.batches import (
    sizes_to_offsets,
    change_mask,
    to_list_array,
    map_texts,
    offsets_to_segment_ids,
    to_struct_array,
)
from fleetlake.llm.words import HASH_MULTIPLIER, WHITESPACE_TABLE, Words, mix64


@dataclass(frozen=True)
class MinHash:
    """Compute signatures of ``bands * band_rows`` bins over shingles of ``shingle_words`` words.

    Two sets with Jaccard similarity ``s`` collide in no band with probability
    ``(1 - s ** band_rows) ** bands``: by default 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def shingles(self, text: Column) -> Column:
        """Return the text's distinct shingles as 64-bit hashes."""

        def compute_shingles(texts: list[bytes]) -> pa.Array:
            shingles, offsets = self.shingle_sets(texts)
            return to_list_array(shingles.view(np.int64), offsets)

        return map_texts(text, compute_shingles, "array<bigint>")

    def sketch(self, text: Column) -> Column:
        """Return the shingle set's ``size``, 128-bit ``fingerprint`` and per-band ``buckets``."""

        def compute_sketches(texts: list[bytes]) -> pa.Array:
            shingles, offsets = self.shingle_sets(texts)
            digests = [
                xxhash.xxh3_128_digest(segment)
                for segment in np.split(shingles, offsets[1:-1])
            ]
            buckets = (
                self._buckets(self.signatures(shingles, offsets)).ravel().view(np.int64)
            )
            return to_struct_array(
                size=np.diff(offsets),
                fingerprint=pa.array(digests),
                buckets=to_list_array(buckets, np.arange(len(offsets)) * self.bands),
            )

        return map_texts(
            text,
            compute_sketches,
            "size bigint, fingerprint binary, buckets array<bigint>",
        )

    def shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Words.of(texts, WHITESPACE_TABLE)
        hashes = words.hashes()
        remaining = words.remaining()
        counts = words.counts()
        shingles = hashes.copy()
        for shift in range(1, self.shingle_words):
            shingles *= HASH_MULTIPLIER
            shingles[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
        is_shingle_start = remaining >= self.shingle_words
        is_shingle_start[words.bounds[:-1][counts > 0]] = True
        shingles = mix64(shingles[is_shingle_start])

        offsets = sizes_to_offsets(
            np.maximum(counts - self.shingle_words + 1, counts > 0)
        )
        for segment in np.split(shingles, offsets[1:-1]):
            segment.sort()
        distinct_mask = change_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin of the hash range, with one row per set.

        An empty bin copies the first non-empty bin in its own fixed random permutation of all
        bins, which is the optimal densification of Shrivastava (2017).
        """
        n_bins = self.bands * self.band_rows
        flat_bins = offsets_to_segment_ids(offsets) * n_bins + (
            (shingles >> 32) * n_bins >> 32
        ).view(np.int64)
        min_indices = np.flatnonzero(change_mask(flat_bins))
        signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        filled = np.zeros(signatures.shape, bool)
        signatures.put(flat_bins[min_indices], shingles[min_indices])
        filled.put(flat_bins[min_indices], True)

        probe_keys = mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ).reshape(n_bins, n_bins)
        rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in probe_keys.argsort(axis=1).T:
            if not len(rows):
                break
            source_bins = probe[empty_bins]
            found = filled[rows, source_bins]
            signatures[rows[found], empty_bins[found]] = signatures[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return signatures

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in np.split(signatures, self.band_rows, axis=1):
            buckets = mix64(buckets * HASH_MULTIPLIER + row)
        return buckets
