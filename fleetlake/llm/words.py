"""Split a batch of texts into words and hash them without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import xxhash

from fleetlake.llm.batches import sizes_to_offsets, offsets_to_segment_ids


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and maps separator bytes to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TABLE = _build_translation_table(rb"[\x09-\x0D]")
ALPHANUMERIC_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The constants of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts``, ``lengths`` and ``text_starts`` are in bytes of ``joined``, the translated texts.
    """

    joined: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> "Words":
        joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            joined, text_starts, starts, lengths, np.searchsorted(starts, text_starts)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def initials(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, np.minimum(self.lengths, 8))

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of the words longer than ``size`` bytes.

        ``size`` is the prefix length and must be at most 16.
        """
        indices = np.flatnonzero(self.lengths > size)
        starts = self.starts[indices]
        hashes = mix64(self._read(starts, min(size, 8)))
        return indices, (
            hashes if size <= 8 else mix64(hashes ^ self._read(starts + 8, size - 8))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.initials() + self.lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunks = self._read(
                self.starts[pending] + offset, np.minimum(remaining_bytes, 8)
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.joined[start : start + length]
            )
        return hashes

    def _read(self, starts: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.joined) - 7, "<u8", self.joined, strides=(1,)
        )
        return strided_view[starts] & _PREFIX_MASKS[num_bytes]
