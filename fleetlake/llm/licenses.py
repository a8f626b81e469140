"""Detect license statements by the Dice coefficient of their word bigrams against known templates.

A statement is usually a small part of its document, so templates are compared with passages. A
passage starts and ends at a line or sentence boundary, or at any bigram in the template. However,
it cannot end mid-sentence before the license name in a notice, or "licensed under the" would match
regardless of which license followed.

A passage can only reach a coefficient of ``t`` against a template of ``n`` bigrams if it has
between ``n * t / (2 - t)`` and ``n * (2 - t) / t`` bigrams. These bounds prune the search to a few
candidate start positions and templates. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    per_task,
    to_struct_array,
)
from fleetlake.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from fleetlake.llm.words import ALPHANUMERIC_TABLE, HASH_MULTIPLIER, Words

_MATCHES_SCHEMA = (
    "array<struct<license:string,terms:string,dice:double,start:bigint,end:bigint>>"
)

# Normalize spelling and typography. Replacements preserve byte length, so offsets stay valid.
_TEXT_REPLACEMENTS = {
    b"licence": b"license",
    **{
        char.encode(): b" " * len(char.encode()) for char in "“”‘’–—©\N{NO-BREAK SPACE}"
    },
}
_EPSILON = 1e-9
_START_BATCH_SIZE = 4096


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``matches`` and the strictest match's ``license``, ``terms`` and ``dice``.

    Each match has those three fields, plus ``start`` and exclusive ``end`` offsets in code points.
    Overlaps are resolved by the number of shared bigrams minus differing bigrams, with ties going
    to the stricter terms. Case and punctuation are ignored.

    Rows without a match, including null or empty texts, have a null license. Long texts are not
    truncated. Duplicate rows and rows with a null ID each produce an output row. Other columns are
    ignored, and empty input returns no rows.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "a scan needs templates, and a coefficient above 0 and at most 1"
        )
    get_scanner = per_task(lambda: LicenseScanner(templates, min_dice))
    matches = map_texts(
        F.col("text"), lambda texts: get_scanner().scan(texts), _MATCHES_SCHEMA
    )

    def with_sort_key(match: Column) -> Column:
        strictness = F.array_position(F.lit(list(TERMS)), match["terms"])
        return F.struct(strictness, match["dice"], match.alias("match"))

    strictest_match = F.array_max(F.transform("matches", with_sort_key))["match"]
    return documents.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        *(strictest_match[name].alias(name) for name in ("license", "terms", "dice")),
        "matches"
    )


class _Match(NamedTuple):
    """A candidate match. Better matches sort last; ``first`` and ``last`` are word indices."""

    evidence: int
    template: int
    first: int
    last: int
    dice: float


class LicenseScanner:
    """Matches passages in a batch of texts against a set of license templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        self._templates = sorted(
            templates, key=lambda template: TERMS.index(template.terms)
        )
        self._least_dice = min_dice
        words, bigrams = _hash_bigrams(
            [template.text.encode() for template in self._templates]
        )
        has_next_word = words.remaining() > 1
        bigram_ids, vocabulary = pd.factorize(bigrams[has_next_word])
        self._vocabulary = pd.Index(vocabulary)
        # Bigram-by-template membership matrix. The last row is for out-of-vocabulary bigrams.
        self._has = np.zeros((len(vocabulary) + 1, len(templates)), bool)
        self._has[bigram_ids, words.owners()[has_next_word]] = True
        self._sizes = self._has.sum(axis=0)
        # A passage may end mid-sentence once it contains one of these bigrams.
        self._completes = self._has.copy()
        is_last_bigram = words.remaining()[has_next_word] == 2
        self._completes[:, [template.ends_in_name for template in self._templates]] = (
            False
        )
        self._completes[
            bigram_ids[is_last_bigram], words.owners()[has_next_word][is_last_bigram]
        ] = True
        min_length_ratio = min_dice / (2 - min_dice)
        self._least_common = np.ceil(self._sizes * min_length_ratio - _EPSILON)
        self._longest = (
            ((words.counts() - 1) / min_length_ratio + _EPSILON)
            .astype(np.int64)
            .clip(0)
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return a list of non-overlapping matches for each text."""
        words, bigrams = _hash_bigrams(texts)
        bigram_ids = np.where(
            words.remaining() > 1, self._vocabulary.get_indexer(bigrams), -1
        )
        raw_bytes = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        is_boundary = _is_sentence_start(raw_bytes, words)
        candidates = [
            match
            for start, end, templates in self._starts(words, bigram_ids, is_boundary)
            for match in self._compare(
                start, end, templates, bigrams, bigram_ids, is_boundary
            )
        ]
        is_covered = np.zeros(len(bigram_ids), bool)
        selected = []
        for match in sorted(candidates, reverse=True):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        return self._listed(
            sorted(selected, key=lambda match: match.first), words, raw_bytes
        )

    def _starts(
        self, words: Words, bigram_ids: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the start, maximum end and template indices of each candidate passage."""
        known_positions = np.flatnonzero(bigram_ids >= 0)
        sentence_starts = np.flatnonzero(is_boundary)
        known_prefix_sums = sizes_to_offsets(bigram_ids >= 0)
        remaining = words.remaining()
        starts = np.union1d(
            known_positions,
            sentence_starts[
                np.searchsorted(sentence_starts, known_positions, "right") - 1
            ],
        )
        for offset in range(0, len(starts), _START_BATCH_SIZE):
            batch_starts = starts[offset : offset + _START_BATCH_SIZE, None]
            ends = batch_starts + np.minimum(self._longest, remaining[batch_starts] - 1)
            is_candidate = (
                self._has[bigram_ids[batch_starts[:, 0]]] | is_boundary[batch_starts]
            )
            is_candidate &= (
                known_prefix_sums[ends] - known_prefix_sums[batch_starts]
                >= self._least_common
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                yield batch_starts[row, 0], ends[
                    row, is_candidate[row]
                ].max(), np.flatnonzero(is_candidate[row])

    def _compare(
        self,
        start: int,
        end: int,
        templates: np.ndarray,
        bigrams: np.ndarray,
        bigram_ids: np.ndarray,
        is_boundary: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield matches at ``start``, computing Dice from cumulative counts of distinct bigrams."""
        is_first_occurrence = np.zeros(end - start, bool)
        is_first_occurrence[np.unique(bigrams[start:end], return_index=True)[1]] = True
        submatrix_idx = np.ix_(bigram_ids[start:end], templates)
        in_template = self._has[submatrix_idx]
        intersection_sizes = (in_template & is_first_occurrence[:, None]).cumsum(axis=0)
        total_sizes = is_first_occurrence.cumsum()[:, None] + self._sizes[templates]
        dice = 2 * intersection_sizes / total_sizes
        is_complete = np.logical_or.accumulate(self._completes[submatrix_idx])
        is_valid_end = is_boundary[start + 2 : end + 2, None] | (
            in_template & is_complete
        )
        is_valid_length = np.arange(end - start)[:, None] < self._longest[templates]
        for row, column in zip(
            *np.nonzero(
                is_valid_end & is_valid_length & (dice >= self._least_dice - _EPSILON)
            )
        ):
            score = 3 * intersection_sizes[row, column] - total_sizes[row, column]
            yield _Match(
                score, templates[column], start, start + row + 1, dice[row, column]
            )

    def _listed(
        self, matches: list[_Match], words: Words, raw_bytes: np.ndarray
    ) -> pa.Array:
        first_word_idx = np.array([match.first for match in matches], np.int64)
        last_word_idx = np.array([match.last for match in matches], np.int64)
        text_starts = words.text_starts[
            np.searchsorted(words.bounds, first_word_idx, "right") - 1
        ]
        continuation_offsets = np.flatnonzero(raw_bytes >> 6 == 2)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            n_continuation_bytes = continuation_offsets.searchsorted(
                byte_offsets
            ) - continuation_offsets.searchsorted(text_starts)
            return byte_offsets - text_starts - n_continuation_bytes

        templates = [self._templates[match.template] for match in matches]
        structs = to_struct_array(
            license=pa.array([template.license for template in templates], pa.string()),
            terms=pa.array([template.terms for template in templates], pa.string()),
            dice=np.array([match.dice for match in matches], float),
            start=to_code_point_offsets(words.starts[first_word_idx]),
            end=to_code_point_offsets(
                words.starts[last_word_idx] + words.lengths[last_word_idx]
            ),
        )
        return to_list_array(structs, np.searchsorted(first_word_idx, words.bounds))


def _hash_bigrams(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Return the normalized words and the hash of the bigram starting at each word."""
    normalized = [text.lower() for text in texts]
    for variant, replacement in _TEXT_REPLACEMENTS.items():
        normalized = [text.replace(variant, replacement) for text in normalized]
    words = Words.of(normalized, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    return words, hashes * HASH_MULTIPLIER + np.roll(hashes, -1)


def _is_sentence_start(raw_bytes: np.ndarray, words: Words) -> np.ndarray:
    """Return a mask of the words that start a text, line or sentence, plus a trailing sentinel."""
    current_bytes = raw_bytes[:-1]
    next_bytes = raw_bytes[1:]
    is_sentence_end = (
        (current_bytes == ord("."))
        | (current_bytes == ord("!"))
        | (current_bytes == ord("?"))
    ) & (next_bytes <= ord(" "))
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[
        np.searchsorted(
            words.starts, np.flatnonzero(is_sentence_end | (current_bytes == ord("\n")))
        )
    ] = True
    is_boundary[words.bounds] = True
    return is_boundary
