"""Sparse mini-batch operations for a hashed maximum-entropy model with a class-factored softmax.

Each outcome is one of ``width * width`` cells. The first softmax predicts one of ``width`` classes
and the second predicts the cell within that class, so a token costs ``2 * width`` exponentials
instead of ``width ** 2``. As in Mikolov et al. (2011), each context feature hashes to a weight row
for the first softmax, and the following rows hold the second softmax's weights for each class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetlake.llm.batches import sizes_to_offsets
from fleetlake.llm.words import HASH_MULTIPLIER, mix64

# Each feature is (word lags, cell lags): a word bigram, trigram and skip-gram, plus a cell bigram
# and skip-gram to handle rare words.
FEATURES = (((1,), ()), ((1, 2), ()), ((2,), ()), ((), (1,)), ((), (2,)))

_BATCH_TOKENS = 2048
_LOGIT_LIMIT = 30


@dataclass(frozen=True)
class TokenFeatures:
    """The target ``cells`` of a token sequence, and the weight ``rows`` per feature and token."""

    cells: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model that hashes each feature to ``2 ** table_bits`` weight rows.

    Each row holds ``width`` weights, and ``width`` must be even. A feature with no word lags
    depends on a single cell, so only the few rows it can hash to are stored.

    After ``n`` updates, a row's learning rate is ``rate / (n + damping)``. This approximates a
    running mean, with a prior that keeps the weights of rare contexts near 0.
    """

    width: int = 16
    table_bits: int = 16
    rate: float = 16.0
    damping: float = 200.0

    @classmethod
    def sized_for(cls, n_tokens: int) -> "MaxEnt":
        """Return a model whose tables, like a vocabulary, double when ``n_tokens`` quadruples."""
        return cls(table_bits=max(cls.table_bits, n_tokens.bit_length() // 2 + 6))

    @property
    def cells(self) -> int:
        return self.width**2

    @property
    def rows(self) -> int:
        return int(self._table_bounds[-1])

    @property
    def _table_bounds(self) -> np.ndarray:
        word_table_size = 2**self.table_bits
        cell_table_size = self._cell_rows.max() + 1
        return sizes_to_offsets(
            [
                (word_table_size if word_lags else cell_table_size) + self.width
                for word_lags, _ in FEATURES
            ]
        )

    @property
    def _cell_rows(self) -> np.ndarray:
        """The row index in the compacted table for each single-cell context."""
        hashed = self._hashed(np.arange(self.cells + 1, dtype=np.uint64))
        return np.searchsorted(
            np.unique(hashed[:, None] + np.arange(self.width + 1)), hashed
        )

    def priors(self, cell_counts: np.ndarray) -> np.ndarray:
        """Return each softmax's prior logits, so a zero-weight model follows ``cell_counts``."""
        counts_by_class = cell_counts.reshape(self.width, self.width)
        counts = np.vstack([counts_by_class.sum(axis=1), counts_by_class])
        return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def events(
        self, word_hashes: np.ndarray, cell_ids: np.ndarray, positions: np.ndarray
    ) -> TokenFeatures:
        """Build token features from word hashes, cell IDs and positions within each text."""
        rows = np.empty((len(FEATURES), len(word_hashes)), np.int64)
        for feature_idx, feature_lags in enumerate(FEATURES):
            contexts = np.zeros(len(word_hashes), np.uint64)
            for values, lags in zip(
                (word_hashes, cell_ids.astype(np.uint64) + 1), feature_lags
            ):
                for lag in lags:
                    contexts *= HASH_MULTIPLIER
                    contexts[lag:] += values[:-lag] * (positions[lag:] >= lag)
            rows[feature_idx] = (
                self._hashed(contexts) if feature_lags[0] else self._cell_rows[contexts]
            )
        rows += self._table_bounds[:-1, None]
        return TokenFeatures(cell_ids, rows)

    def log10_probabilities(
        self, features: TokenFeatures, weights: np.ndarray, priors: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's cell given its context."""
        log_probs = np.zeros(len(features.cells))
        for batch, rows, softmax_ids, targets in self._batches(features):
            probs = self._predict(weights, rows, priors.take(softmax_ids, axis=0))
            log_probs[batch] += np.log10(probs[np.arange(len(targets)), targets])
        return log_probs

    def descend(
        self,
        features: TokenFeatures,
        weights: np.ndarray,
        update_counts: np.ndarray,
        priors: np.ndarray,
    ) -> None:
        """Take a gradient step per batch, modifying ``weights`` and ``update_counts`` in place."""
        # Adding pairs of weights as complex numbers halves the scattered writes.
        weight_pairs = weights.view(np.complex64).ravel()
        # Unpickled arrays carry a copy of their dtype, which makes ``add.at`` many times slower.
        update_counts = update_counts.view(np.int64)
        for _, rows, softmax_ids, targets in self._batches(features):
            gradient = self._predict(weights, rows, priors.take(softmax_ids, axis=0))
            gradient[np.arange(len(targets)), targets] -= 1
            gradient_pairs = np.ascontiguousarray(gradient.view(np.complex64).T)
            for feature_rows in rows:
                np.add.at(update_counts, feature_rows, 1)
                step_sizes = (
                    -self.rate / (update_counts[feature_rows] + self.damping)
                ).astype(np.complex64)
                row_offsets = feature_rows * len(gradient_pairs)
                for pair_idx, deltas in enumerate(gradient_pairs * step_sizes):
                    np.add.at(weight_pairs[pair_idx:], row_offsets, deltas)

    def inertia(self, update_counts: np.ndarray) -> np.ndarray:
        """Estimate the updates left for a row to converge halfway if all features move with it."""
        return (update_counts + self.damping) / len(FEATURES)

    def _hashed(self, contexts: np.ndarray) -> np.ndarray:
        return (mix64(contexts) >> (64 - self.table_bits)).view(np.int64)

    def _batches(self, features: TokenFeatures) -> Iterator[tuple]:
        """Yield mini-batches for both softmaxes, strided so that no single text fills a batch."""
        n_batches = -(-len(features.cells) // _BATCH_TOKENS)
        for offset in range(n_batches):
            batch = slice(offset, None, n_batches)
            class_ids, within_class_ids = np.divmod(features.cells[batch], self.width)
            rows = np.ascontiguousarray(features.rows[:, batch])
            yield batch, rows, np.zeros_like(class_ids), class_ids
            yield batch, rows + class_ids + 1, class_ids + 1, within_class_ids

    def _predict(
        self, weights: np.ndarray, rows: np.ndarray, logits: np.ndarray
    ) -> np.ndarray:
        for feature_rows in rows:
            logits += weights.take(feature_rows, axis=0)
        probs = np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
        probs /= (probs @ np.ones(self.width, np.float32))[:, None]
        return probs
