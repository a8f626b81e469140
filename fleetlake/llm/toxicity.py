"""A toxicity classifier: logistic regression over hashed word features, fitted by FTRL-proximal.

The features are words, their stems, word bigrams, and skip-grams that skip one word. The optimiser
follows McMahan et al. (2013): each coordinate has its own learning rate, and its weight stays
exactly 0 until its accumulated gradient exceeds the L1 penalty. Only a few hundred of the four
million features end up with a non-zero weight, and only those are broadcast.

Each text is scored in full and in overlapping windows, and the maximum score is used. This prevents
surrounding clean text from diluting a toxic passage.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.batches import (
    sizes_to_offsets,
    change_mask,
    map_texts,
    per_task,
    concat_ranges,
    sum_segments,
    iter_text_slices,
)
from fleetlake.llm.columns import text_or_empty
from fleetlake.llm.words import ALPHANUMERIC_TABLE, HASH_MULTIPLIER, Words, mix64

THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6, 7, 8, 12)
# Words, stems, bigrams and skip-grams each have their own feature index range. Word pairs are
# down-weighted because most are rare and would cause overfitting at full scale.
_FAMILY_SCALES = np.array([1.0, 1.0, 0.3, 0.3])
_FAMILY_BITS = 20
_FEATURES = len(_FAMILY_SCALES) << _FAMILY_BITS
_BIAS_INDEX = -1
_RATIO_SMOOTHING = 10.0
# Sliding window stride. Windows are twice as long, so any passage of this length fits within one.
_PASSAGE_WORDS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and size limits for the training sample.

    Documents are sampled by a hash of their id. The sample has at most ``sample_rows`` labelled
    documents, none truncated, and at most ``sample_bytes`` of text. Each task trains on a partition
    of about ``task_bytes``, and the resulting weights are averaged.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 4
    sample_rows: int = 20_000
    sample_bytes: int = 2**25
    task_bytes: int = 2**23


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model. ``bias`` is the log odds of a text with none of the ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the maximum toxicity probability over the full text and its windows.

        Null and empty texts are scored from the bias alone.
        """
        broadcast_weights = spark.sparkContext.broadcast((self.features, self.weights))
        bias = self.bias

        @per_task
        def get_dense_weights() -> np.ndarray:
            weights = np.zeros(_FEATURES, np.float32)
            weights.put(*broadcast_weights.value)
            return weights

        def predict_proba(texts: list[bytes]) -> pa.Array:
            return pa.array(
                _sigmoid(_compute_max_margins(texts, get_dense_weights()) + bias)
            )

        return map_texts(text, predict_proba, "double")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and null ids are ignored. A duplicate id counts once, and is toxic if any of its
    labels is. With no training examples, every text scores 0.5.
    """
    sample, num_partitions = _sample_examples(documents, labels, config)
    mean_weights = (
        sample.groupBy("share")
        .applyInArrow(
            lambda partition: _fit_partition(partition, config),
            "feature bigint, weight double",
        )
        .groupBy("feature")
        .agg(F.round(F.sum("weight") / num_partitions, 9).alias("weight"))
        .toArrow()
    )
    features = mean_weights["feature"].to_numpy()
    weights = mean_weights["weight"].to_numpy()
    is_bias = features == _BIAS_INDEX
    return ToxicityModel(
        features[~is_bias], weights[~is_bias], float(weights[is_bias].sum())
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row.

    Null and empty texts are scored from the bias alone, and long texts are not truncated.
    Duplicate rows and rows with a null id are all scored, other columns are ignored, and empty
    input returns no rows.
    """
    score = model.score(documents.sparkSession, F.col("text"))
    scored = documents.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) < threshold
    )


def ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and an unregularised bias to (distinct feature indices, values) examples."""
    z = np.zeros(num_features)
    grad_norm = np.zeros(num_features)
    bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    bias_grad_norm = 0.0

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            weights = compute_weights(z[features], grad_norm[features])
            error = _sigmoid((weights * values).sum() + bias) - labels[i]
            gradient = error * values
            new_norm = np.sqrt(grad_norm[features] ** 2 + gradient**2)
            z[features] += (
                gradient - (new_norm - grad_norm[features]) / config.alpha * weights
            )
            grad_norm[features] = new_norm
            bias_grad_norm = math.hypot(bias_grad_norm, error)
            bias -= config.alpha * error / (config.beta + bias_grad_norm)
    return compute_weights(z, grad_norm), float(bias)


class _SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[tuple[np.ndarray, np.ndarray]]:
        split_points = self.bounds[1:-1]
        return list(
            zip(
                np.split(self.features, split_points),
                np.split(self.values, split_points),
            )
        )


def _compute_max_margins(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Return the maximum margin (weighted feature sum) over each full text and its windows."""

    def compute_margins(rows: _SparseRows) -> np.ndarray:
        return sum_segments(
            weights[rows.features].astype(float) * rows.values, rows.bounds
        )

    words, positions, features = _extract_feature_occurrences(texts, weights)
    lengths = words.counts()
    text_margins = compute_margins(
        _build_bm25_rows(words.owners()[positions], features, lengths)
    )

    # Align the last window with the end of its text so that it is as long as the others.
    counts = np.maximum(-(-lengths // _PASSAGE_WORDS) - 1, 1)
    sizes = np.repeat(np.minimum(lengths, 2 * _PASSAGE_WORDS), counts)
    starts = (
        np.repeat(words.bounds[:-1], counts)
        + concat_ranges(0 * counts, counts) * _PASSAGE_WORDS
    )
    starts = np.minimum(starts, np.repeat(words.bounds[1:], counts) - sizes)
    order = np.argsort(positions)
    first, end = np.searchsorted(positions[order], [starts, starts + sizes])
    window_ids = np.repeat(np.arange(len(starts)), end - first)
    window_margins = compute_margins(
        _build_bm25_rows(
            window_ids, features[order[concat_ranges(first, end - first)]], sizes
        )
    )
    return np.maximum(
        text_margins, np.maximum.reduceat(window_margins, sizes_to_offsets(counts)[:-1])
    )


def _vectorise(texts: list[bytes], wanted: np.ndarray | None = None) -> _SparseRows:
    """Build a sparse vector per text, keeping only features non-zero in ``wanted`` if given."""
    words, positions, features = _extract_feature_occurrences(texts, wanted)
    return _build_bm25_rows(words.owners()[positions], features, words.counts())


def _extract_feature_occurrences(
    texts: list[bytes], wanted: np.ndarray | None
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, plus the first word position and feature index of each occurrence.

    If ``wanted`` is given, only features with a non-zero entry in it are included.
    """
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = Words.of(lowercased, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    remaining = words.remaining()
    candidates = [
        (0, np.arange(len(hashes)), hashes),
        *((1, *words.stems(n)) for n in _STEM_BYTES),
    ]
    for family, distance in ((2, 1), (3, 2)):
        first = np.flatnonzero(remaining > distance)
        candidates.append(
            (
                family,
                first,
                mix64(hashes[first] * HASH_MULTIPLIER + hashes[first + distance]),
            )
        )

    occurrences = []
    for family, positions, keys in candidates:
        features = (keys >> (64 - _FAMILY_BITS)).view(np.int64) + (
            family << _FAMILY_BITS
        )
        if wanted is not None:
            selected = np.flatnonzero(wanted[features])
            positions = positions[selected]
            features = features[selected]
        occurrences.append((positions, features))
    return words, *map(np.concatenate, zip(*occurrences))


def _build_bm25_rows(
    row_ids: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> _SparseRows:
    """Build sparse rows from the feature occurrences in texts or windows of the given ``lengths``.

    As in BM25, a feature's value saturates with its count, and does so more slowly in longer texts.
    """
    flat_indices = np.sort(row_ids * _FEATURES + features)
    run_starts = np.flatnonzero(change_mask(flat_indices))
    counts = np.diff(run_starts, append=len(flat_indices))
    rows, features = np.divmod(flat_indices[run_starts], _FEATURES)
    values = 3 * counts / (counts + 2 + lengths[rows] / 150)
    offsets = np.searchsorted(rows, np.arange(len(lengths) + 1))
    return _SparseRows(features.astype(np.int32), values.astype(np.float32), offsets)


def _fit_partition(partition: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one partition's examples and return the non-zero weights, including the bias."""
    partition = partition.sort_by("doc_id")
    slices = list(iter_text_slices(partition["text"]))
    labels = partition["toxic"].to_numpy()
    # Most features occur only once. Vectorising twice avoids keeping those in memory.
    features, scales = _compute_feature_scales(
        (row for texts in slices for row in _vectorise(texts).each()), labels
    )
    index_map = np.zeros(_FEATURES, np.int32)
    index_map[features] = np.arange(len(features)) + 1
    examples = []
    for texts in slices:
        rows = _vectorise(texts, wanted=index_map)
        local_ids = index_map[rows.features] - 1
        examples += _SparseRows(
            local_ids, rows.values * scales[local_ids], rows.bounds
        ).each()
    weights, bias = ftrl_proximal(examples, labels, len(features), config)
    features = np.append(features, _BIAS_INDEX)
    weights = np.append(weights * scales, bias)
    return pa.table({"feature": features, "weight": weights}).filter(weights != 0)


def _compute_feature_scales(
    examples: Iterable[tuple], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in at least two examples, and a scale factor for each.

    The scale is based on the between-class log-count ratio of Wang and Manning (2012). It keeps
    common words, whose gradients are large but uninformative, below the L1 threshold.
    """
    totals = np.zeros((2, _FEATURES), np.float32)
    doc_freq = np.zeros(_FEATURES, np.int32)
    for (features, values), label in zip(examples, labels):
        totals[label, features] += values
        doc_freq[features] += 1
    features = np.flatnonzero(doc_freq > 1)
    totals = totals[:, features]
    normalised = (
        totals * totals.sum() / np.maximum(totals.sum(axis=1, keepdims=True), 1)
    )
    log_clean, log_toxic = np.log(normalised + _RATIO_SMOOTHING)
    scales = np.abs(log_toxic - log_clean) * _FAMILY_SCALES[features >> _FAMILY_BITS]
    return features, scales.astype(np.float32)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, int]:
    """Return the sample, with a round-robin partition id in ``share``, and the partition count."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    deduplicated_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = (
        texts.groupBy("doc_id")
        .agg(F.max(F.octet_length("text")).alias("size"))
        .filter(F.col("size") <= config.sample_bytes)
        .join(deduplicated_labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.sample_rows)
        .toArrow()
    )
    sizes = sample["size"].to_numpy()
    num_rows = np.searchsorted(np.cumsum(sizes), config.sample_bytes, "right")
    num_partitions = max(
        1, min(int(num_rows), math.ceil(sizes[:num_rows].sum() / config.task_bytes))
    )
    assignments = sample.slice(0, num_rows).append_column(
        "share", pa.array(np.arange(num_rows) % num_partitions)
    )
    assignments_df = F.broadcast(documents.sparkSession.createDataFrame(assignments))
    examples = texts.join(assignments_df, "doc_id").groupBy("share", "doc_id", "toxic")
    return examples.agg(F.max("text").alias("text")), num_partitions


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -margin))
