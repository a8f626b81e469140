"""Language identification with hyperdimensional profiles, after Joshi, Halseth and Kanerva (2016).

Each letter has a fixed random bipolar vector. An n-gram vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text's profile is the sum (bundle)
of its n-gram vectors, and a language's prototype is the sum of its texts' profiles. The predicted
language is the one whose prototype has the highest cosine similarity.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import (
    sizes_to_offsets,
    map_texts,
    offsets_to_segment_ids,
    to_struct_array,
    iter_text_slices,
)
from fleetlake.llm.columns import text_or_empty
from fleetlake.llm.words import HASH_MULTIPLIER, mix64
from fleetlake.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SLICE_BYTES = 2**18
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Profiler:
    """Builds profiles of size ``dimensions`` (a multiple of 64) from ``order``-letter n-grams."""

    dimensions: int = 2048
    order: int = 3

    def bundle(self, texts: list[bytes], group_ids: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``i`` is the sum of the profiles of the texts in group ``i``.

        Each n-gram is weighted by the bit length of its count, so repeated words do not dominate.
        All sums are integers and are independent of how the texts are batched.
        """
        letters, text_ids = self._letters(texts)
        starts = np.flatnonzero(
            text_ids[: len(text_ids) - self.order + 1] == text_ids[self.order - 1 :]
        )
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(self.order):
            hashes = hashes * HASH_MULTIPLIER + letters[starts + position]
        ngram_ids, unique_hashes = pd.factorize(hashes)
        representative_starts = np.empty(len(unique_hashes), np.int64)
        representative_starts[ngram_ids] = starts

        pair_keys, counts = np.unique(
            text_ids[starts] * len(unique_hashes) + ngram_ids, return_counts=True
        )
        text_idx, ngram_idx = np.divmod(pair_keys, max(1, len(unique_hashes)))
        weights = np.zeros((group_ids.max() + 1, len(unique_hashes)), np.float32)
        np.add.at(
            weights,
            (group_ids[text_idx], ngram_idx),
            np.frexp(counts)[1].astype(np.float32),
        )

        negative_sums = np.zeros((len(weights), self.dimensions))
        for offset in range(0, len(unique_hashes), _NGRAM_BATCH_SIZE):
            batch = slice(offset, offset + _NGRAM_BATCH_SIZE)
            negative_sums += weights[:, batch] @ self._bound(
                letters, representative_starts[batch]
            ).astype(np.float32)
        return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums

    def _bound(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bit vectors for the n-grams at ``starts``. A set bit is -1, so XOR multiplies."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        bits = np.zeros((len(starts), len(lanes)), np.uint64)
        for position in range(self.order):
            bits ^= mix64(
                (
                    letters[starts + position, None] * len(lanes)
                    + np.roll(lanes, position)
                )
                * HASH_MULTIPLIER
            )
        return np.unpackbits(bits.view(np.uint8), axis=1)

    def _letters(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercase code points, with one 0 at each word boundary, and their text IDs."""
        padded = [
            f" {text.decode(errors='replace').lower()}{' ' * self.order}"
            for text in texts
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets([len(text) for text in padded])
        categories = np.zeros(code_points.max() + 1, np.uint8)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            categories[code_point] = {"L": 2, "M": 1}.get(
                unicodedata.category(chr(code_point))[0], 0
            )
        categories = categories[code_points]
        keep_mask = categories > 0
        keep_mask[1:] |= categories[:-1] > 0
        keep_mask[offsets[:-1]] = True
        # Keep enough padding for a single letter to form a full n-gram.
        for pad_offset in range(1, self.order - 2):
            keep_mask[offsets[1:] - pad_offset] = True
        text_ids = offsets_to_segment_ids(offsets)
        keep_mask &= (np.maximum.reduceat(categories, offsets[:-1]) == 2)[text_ids]
        return (code_points * (categories > 0))[keep_mask].astype(np.uint64), text_ids[
            keep_mask
        ]


@dataclass(frozen=True)
class Prototypes:
    """A unit-length prototype vector for each of the ``languages``."""

    profiler: Profiler
    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(documents: DataFrame, profiler: Profiler = Profiler()) -> Prototypes:
    """Fit one prototype per language from rows with a non-null ``lang``, including duplicates."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_lang = {}
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                langs = batch["lang"].slice(offset, len(texts)).dictionary_encode()
                profiles = profiler.bundle(texts, langs.indices.to_numpy())
                for lang, profile in zip(langs.dictionary.to_pylist(), profiles):
                    sums_by_lang[lang] = sums_by_lang.get(lang, 0) + profile.astype(
                        np.int64
                    )
                offset += len(texts)
        for lang, vector in sums_by_lang.items():
            yield pa.record_batch({"lang": [lang], "sums": [vector]})

    totals_df = materialize(
        documents.where(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), text_or_empty().alias("text"))
        .mapInArrow(compute_partial_sums, "lang string, sums array<bigint>")
        .select("lang", F.posexplode("sums").alias("dimension", "sum"))
        .groupBy("lang", "dimension")
        .agg(F.sum("sum").alias("sum"))
    )
    if totals_df.count() > MAX_LANGUAGES * profiler.dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    table = totals_df.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    vectors = table["sum"].to_numpy().reshape(-1, profiler.dimensions)
    return Prototypes(
        profiler,
        table["lang"].unique().to_pylist(),
        _l2_normalize(vectors.astype(float)),
    )


def identify_languages(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, floored at 0) per row.

    Ties are broken alphabetically. Null texts and texts without letters are labelled ``und`` with a
    score of 0, as are all texts if there are no prototypes. Long texts are not truncated. Duplicate
    rows and rows with a null ID each produce an output row. Other columns are ignored, and empty
    input returns no rows.
    """
    profiler = prototypes.profiler
    labels = [*prototypes.languages, UNDETERMINED]
    vectors_broadcast = documents.sparkSession.sparkContext.broadcast(
        prototypes.vectors
    )

    def predict_languages(texts: list[bytes]) -> pa.Array:
        profiles = profiler.bundle(texts, np.arange(len(texts)))
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
        similarities = _l2_normalize(profiles) @ vectors_broadcast.value.T
        best_idx = np.column_stack([similarities, undetermined_scores]).argmax(axis=1)
        score = similarities.max(axis=1, initial=0).clip(max=1).round(12)
        return to_struct_array(lang_pred=pa.array(labels).take(best_idx), score=score)

    prediction = map_texts(
        F.col("text"), predict_languages, "lang_pred string, score double", _SLICE_BYTES
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
