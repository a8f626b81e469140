"""Score texts with a hashed maximum-entropy language model trained on the whole corpus.

The alphabetically sorted vocabulary is split into buckets (cells) of roughly equal frequency. A
frequent word gets its own cell, while rarer words share one with words of the same script and stem.
The model in ``maxent`` predicts a token's class and cell from the preceding words. Within a cell,
word probabilities use exact counts with add-one smoothing, with one count reserved for all unseen
words.

Training uses parameter mixing, as in McDonald et al. (2010): each task runs gradient descent on its
own partition, and Spark merges the deltas of the updated weight rows. If each task has enough data
for a row to converge, the merged delta is their mean. If each has little, it approaches their sum,
so a context spread over many tasks learns from all of them. Counts of common words are broadcast
and the rest are joined, so the vocabulary is never truncated.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
    sum_segments,
    to_struct_array,
    iter_text_slices,
)
from fleetlake.llm.columns import text_or_empty
from fleetlake.llm.maxent import TokenFeatures, MaxEnt
from fleetlake.llm.words import WHITESPACE_TABLE, Words
from fleetlake.scratch import materialize

# A word is common if its relative frequency exceeds 1 / N, so there are fewer than N common words.
MAX_COMMON_WORDS = 2**21

# This byte never occurs in valid UTF-8, so it can serve as the end-of-text token.
_END_TOKEN = b" \xff"
_COUNT_SLICE_BYTES = 2**22
# A row update takes 42 bytes, so this keeps the updates about the same size as the input text.
_TASK_TOKENS_PER_ROW = 5
_BLOCK_ROWS = 4096
_BLOCK_SCHEMA = "block bigint, rows binary, uses binary, change binary"
_SCORE_SUMS_SCHEMA = (
    "n_tokens bigint, log_counts double, log_cells double, rare array<bigint>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Exact ``counts`` by hashed ``word``, with the number of ``tokens`` and distinct ``words``.

    ``edges`` holds the sort key at which each cell after the first begins. ``shares`` holds each
    cell's smoothing denominator: its token count, plus its distinct word count, plus one.
    """

    counts: DataFrame
    tokens: int
    words: int
    least_common: int
    common: pd.Series
    edges: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    maxent: MaxEnt
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    maxent: MaxEnt | None = None,
    epochs: int = 1,
    common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train a language model on every token of every row, including duplicate rows.

    Word counts are exact, but the weights depend on the input partitioning. Unless ``maxent`` is
    given, its hash tables are sized from the token count. Partitions that are small relative to
    the tables are coalesced for training.
    """
    texts_df = documents.select(text_or_empty().alias("text"))
    vocabulary = _build_vocabulary(texts_df, (maxent or MaxEnt()).cells, common_words)
    maxent = maxent or MaxEnt.sized_for(vocabulary.tokens)
    weights = np.zeros((maxent.rows, maxent.width), np.float32)
    update_counts = np.zeros(maxent.rows, np.int64)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    texts_df = texts_df.coalesce(
        _choose_task_count(vocabulary.tokens, maxent, parallelism)
    )
    for _ in range(epochs):
        _train_epoch(texts_df, vocabulary, maxent, weights, update_counts)
    return LanguageModel(vocabulary, maxent, weights)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
    null or empty text has only that token. Both scores are log10 probabilities of the whole text:
    ``score`` comes from the model, and ``base_score`` from unigram counts with add-one smoothing.

    Long texts are not truncated. Duplicate rows and rows with a null ID each produce an output
    row. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    maxent = model.maxent
    edges = vocabulary.edges
    cell_totals = vocabulary.shares
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (vocabulary.common, model.weights)
    )

    def compute_score_sums(texts: list[bytes]) -> pa.Array:
        common_counts, weights = model_broadcast.value
        tokens, hashes, features = _events(texts, edges, maxent)
        cell_log_probs = maxent.log10_probabilities(
            features, weights, maxent.priors(cell_totals)
        )
        common_idx = common_counts.index.get_indexer(hashes)
        log_counts = np.zeros(len(common_idx))
        log_counts[common_idx >= 0] = np.log10(
            common_counts.to_numpy()[common_idx[common_idx >= 0]] + 1
        )
        return to_struct_array(
            n_tokens=tokens.counts(),
            log_counts=sum_segments(log_counts, tokens.bounds),
            log_cells=sum_segments(
                cell_log_probs - np.log10(cell_totals)[features.cells], tokens.bounds
            ),
            rare=to_list_array(
                hashes[common_idx < 0], sizes_to_offsets(common_idx < 0)[tokens.bounds]
            ),
        )

    sums_df = materialize(
        documents.select(
            "doc_id",
            map_texts(F.col("text"), compute_score_sums, _SCORE_SUMS_SCHEMA).alias(
                "sums"
            ),
        ).select("doc_id", "sums.*", F.monotonically_increasing_id().alias("serial"))
    )
    rare_sums_df = (
        sums_df.select("serial", F.explode("rare").alias("word"))
        .join(vocabulary.counts.where(F.col("count") < vocabulary.least_common), "word")
        .groupBy("serial")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    log_total = math.log10(vocabulary.tokens + vocabulary.words + 1)
    return (
        sums_df.withColumn("n_common", F.col("n_tokens") - F.size("rare"))
        .join(rare_sums_df, "serial", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_cells")).alias("score"),
        )
    )


def _tokenize(texts: list[bytes]) -> Words:
    return Words.of([text + _END_TOKEN for text in texts], WHITESPACE_TABLE)


def _prefix_sort_keys(tokens: Words) -> np.ndarray:
    """Return integer keys that sort tokens lexicographically by their leading bytes."""
    return (tokens.initials().byteswap() >> 1).view(np.int64)


def _events(
    texts: list[bytes], edges: np.ndarray, maxent: MaxEnt
) -> tuple[Words, np.ndarray, TokenFeatures]:
    tokens = _tokenize(texts)
    hashes, counts = tokens.hashes(), tokens.counts()
    cell_ids = np.searchsorted(edges, _prefix_sort_keys(tokens), "right")
    return (
        tokens,
        hashes.view(np.int64),
        maxent.events(hashes, cell_ids, concat_ranges(0 * counts, counts)),
    )


def _build_vocabulary(
    texts_df: DataFrame, n_cells: int, common_words: int
) -> Vocabulary:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _COUNT_SLICE_BYTES):
                tokens = _tokenize(texts)
                word_ids, word_hashes = pd.factorize(tokens.hashes().view(np.int64))
                sort_keys = np.empty_like(word_hashes)
                sort_keys[word_ids] = _prefix_sort_keys(tokens)
                columns = {
                    "word": word_hashes,
                    "spelling": sort_keys,
                    "count": np.bincount(word_ids),
                }
                yield pa.record_batch(columns)

    counts_df = materialize(
        texts_df.mapInArrow(
            compute_partial_counts, "word bigint, spelling bigint, count bigint"
        )
        .groupBy("word")
        .agg(F.min("spelling").alias("spelling"), F.sum("count").alias("count"))
    )
    n_tokens, n_words = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    min_common_count = n_tokens // common_words + 1
    common_pdf = (
        counts_df.where(F.col("count") >= min_common_count).toArrow().to_pandas()
    )
    edges = _compute_cell_edges(common_pdf.groupby("spelling")["count"].sum(), n_cells)

    def assign_cell_ids(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, sort_keys.to_numpy(), "right"))

    cell_totals = np.ones(n_cells)
    cell_counts_df = counts_df.select(
        F.arrow_udf(assign_cell_ids, "bigint")("spelling").alias("cell"), "count"
    )
    for cell_id, total in (
        cell_counts_df.groupBy("cell").agg(F.sum(F.col("count") + 1)).collect()
    ):
        cell_totals[cell_id] += total
    common_counts = common_pdf.set_index("word")["count"]
    return Vocabulary(
        counts_df,
        n_tokens,
        n_words,
        min_common_count,
        common_counts,
        edges,
        cell_totals,
    )


def _compute_cell_edges(counts: pd.Series, n_cells: int) -> np.ndarray:
    """Split sorted keys into equal-frequency ranges, capping each key's mass at about one range."""
    if counts.empty:
        return np.empty(0, np.int64)
    mass = counts.to_numpy(float)
    for _ in range(5):
        mass = np.minimum(mass, mass.sum() / n_cells)
    cell_ids = ((np.cumsum(mass) - mass / 2) / mass.sum() * n_cells).astype(np.int64)
    return counts.index.to_numpy()[1:][cell_ids[1:] != cell_ids[:-1]]


def _choose_task_count(n_tokens: int, maxent: MaxEnt, parallelism: int) -> int:
    """Return a multiple of ``parallelism`` that keeps shuffle size proportional to token count.

    Hashing spreads even a small input over most weight rows, so each task shuffles roughly a full
    copy of the model.
    """
    return parallelism * max(
        1, n_tokens // (_TASK_TOKENS_PER_ROW * maxent.rows * parallelism)
    )


def _train_epoch(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    maxent: MaxEnt,
    weights: np.ndarray,
    update_counts: np.ndarray,
) -> None:
    """Train for one epoch, modifying ``weights`` and ``update_counts`` in place."""
    trained_rows = np.flatnonzero(update_counts)
    sc = texts_df.sparkSession.sparkContext
    weights_broadcast = sc.broadcast(weights[trained_rows])
    counts_broadcast = sc.broadcast((trained_rows, update_counts[trained_rows]))
    edges = vocabulary.edges
    priors = maxent.priors(vocabulary.shares)

    def load_initial_counts() -> np.ndarray:
        initial_counts = np.zeros(maxent.rows, np.int64)
        initial_counts.put(*counts_broadcast.value)
        return initial_counts

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, initial_counts = counts_broadcast.value
        local_weights = np.zeros((maxent.rows, maxent.width), np.float32)
        local_counts = load_initial_counts()
        local_weights[rows] = weights_broadcast.value
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                maxent.descend(
                    _events(texts, edges, maxent)[2],
                    local_weights,
                    local_counts,
                    priors,
                )
        local_weights[rows] -= weights_broadcast.value
        local_counts[rows] -= initial_counts
        for block_start in range(0, maxent.rows, _BLOCK_ROWS):
            if len(
                updated_rows := block_start
                + np.flatnonzero(local_counts[block_start : block_start + _BLOCK_ROWS])
            ):
                yield _serialize_block(
                    block_start,
                    updated_rows,
                    local_counts[updated_rows],
                    local_weights[updated_rows],
                )

    def merge_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_counts = load_initial_counts()
        updates = (update for batch in batches for update in _deserialize_blocks(batch))
        for block_start, block_updates in itertools.groupby(
            updates, key=lambda update: update[0]
        ):
            counts = np.zeros(_BLOCK_ROWS, np.int64)
            weighted_sums = np.zeros((_BLOCK_ROWS, maxent.width))
            for _, rows, count_deltas, weight_deltas in block_updates:
                counts[rows - block_start] += count_deltas
                weighted_sums[rows - block_start] += (
                    weight_deltas
                    * (count_deltas + maxent.inertia(initial_counts[rows]))[:, None]
                )
            updated_idx = np.flatnonzero(counts)
            normalizer = counts[updated_idx] + maxent.inertia(
                initial_counts[block_start + updated_idx]
            )
            yield _serialize_block(
                block_start,
                block_start + updated_idx,
                counts[updated_idx],
                weighted_sums[updated_idx] / normalizer[:, None],
            )

    updates_df = (
        texts_df.mapInArrow(train_partition, _BLOCK_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(merge_updates, _BLOCK_SCHEMA)
    )
    for _, rows, count_deltas, weight_deltas in _deserialize_blocks(
        updates_df.toArrow()
    ):
        weights[rows] += weight_deltas
        update_counts[rows] += count_deltas
    weights_broadcast.destroy()
    counts_broadcast.destroy()


def _serialize_block(
    block_start: int,
    rows: np.ndarray,
    count_deltas: np.ndarray,
    weight_deltas: np.ndarray,
) -> pa.RecordBatch:
    """Serialize row updates for the block at ``block_start``, storing weight deltas as float16."""
    arrays = (
        (rows - block_start).astype(np.uint16),
        count_deltas,
        weight_deltas.astype(np.float16),
    )
    columns = [[block_start], *([array.tobytes()] for array in arrays)]
    return pa.record_batch(columns, ["block", "rows", "uses", "change"])


def _deserialize_blocks(blocks: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    for block_start, rows, count_deltas, weight_deltas in zip(*blocks.columns):
        rows = (
            np.frombuffer(rows.as_py(), np.uint16).astype(np.int64)
            + block_start.as_py()
        )
        count_deltas = np.frombuffer(count_deltas.as_py(), np.int64)
        weight_deltas = np.frombuffer(weight_deltas.as_py(), np.float16).astype(
            np.float32
        )
        yield block_start.as_py(), rows, count_deltas, weight_deltas.reshape(
            len(rows), -1
        )
