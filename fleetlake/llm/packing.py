"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of squared
lengths when attention is restricted to each document. Pieces are placed longest first, each into
the sequence that fits it in all three dimensions with the smallest weighted residual norm.

    sequences = assemble_sequences(pack_pieces(split_into_pieces(documents)))
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import change_mask, concat_ranges, iter_text_slices
from fleetlake.llm.columns import text_or_empty
from fleetlake.llm.tokenization import Encoder, read_tokenizer
from fleetlake.scratch import materialize

POOL_PIECES = 30_000

_ID_BYTES = 4
# Encoding a slice uses about ten times its size in memory, and reused workers retain their peak.
_ENCODE_BYTES = 2**20
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "serial bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and ``weights`` for the three residuals, each normalised by its limit.

    ``attention`` defaults to the cost of one full-length piece. A piece that exceeds this limit
    gets its own sequence. Unused tokens become padding, so they have the highest weight.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def split_into_pieces(
    documents: DataFrame,
    tokens: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``tokens`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).

    ``eos_id`` is appended to every document, so a null or empty text yields only that id. When a
    document is split, the first piece holds the remainder and the rest are full length. Duplicate
    rows and rows with a null id get their own pieces, other columns are ignored, and empty input
    returns no rows.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _ENCODE_BYTES):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _build_piece_batch(doc_ids, encoder.encode(texts), tokens, eos_id)
                row_offset += len(texts)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(encode_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack pieces by ``length``, adding each row's ``sequence_id`` and its start ``offset`` there.

    Full-length pieces need no packing and are not shuffled. The rest are hash-partitioned into
    pools of about ``pool_pieces``, which have the same length distribution and are packed
    independently. Ties on length follow input order. Existing ``sequence_id`` and ``offset``
    columns are overwritten.

    Pools hold only lengths, so their memory use does not depend on the other columns.
    """
    length = F.col("row.length")
    row_id = F.col("serial")
    rows = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    is_valid = F.coalesce(length.between(1, capacity.tokens), F.lit(False))
    n_partial, n_invalid = rows.agg(
        F.count_if(length < capacity.tokens), F.count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have from 1 to {capacity.tokens} tokens"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("serial", "ascending")])
        sequences, offsets = vector_best_fit(pool["length"].to_numpy(), capacity)
        # Sequences are opened in order, and each takes the row id of its first piece as its id.
        row_ids = pool["serial"].to_numpy()
        sequence_ids = row_ids[offsets == 0]
        return pa.table(
            {
                "serial": row_ids,
                "sequence_id": sequence_ids[sequences],
                "offset": offsets,
            }
        )

    full_pieces = rows.filter(length == capacity.tokens).select(
        "row", row_id.alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    pool_id = F.pmod(
        F.xxhash64(row_id), F.lit(max(1, math.ceil(n_partial / pool_pieces)))
    )
    partial_pieces = rows.filter(length < capacity.tokens)
    placements = (
        partial_pieces.select(
            row_id, length.cast("bigint").alias("length"), pool_id.alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )
    packed = partial_pieces.join(placements, "serial").drop("serial")
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    all_pieces = full_pieces.unionByName(packed).select(
        row.withField("offset", F.col("offset")).alias("row")
    )
    return all_pieces.select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths`` to mask attention."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def vector_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset, given ``lengths`` in descending order.

    Adding a piece only makes a sequence a better fit for the next piece of that length, as long as
    it still fits. Open sequences are therefore ranked once per distinct length, not once per piece.
    """
    limits = capacity.limits()[:, None]
    weights = np.array(capacity.weights)[:, None] / limits**2.0
    residuals = np.repeat(limits, len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    run_starts = np.flatnonzero(change_mask(lengths))
    n_open = 0
    for start, end in zip(run_starts, [*run_starts[1:], len(lengths)]):
        length, count = lengths[start], end - start
        demand = np.minimum(np.array([[length], [1], [length**2]]), limits)
        feasible = np.flatnonzero((residuals[:, :n_open] >= demand).all(axis=0))
        norms = (weights * (residuals[:, feasible] - demand) ** 2.0).sum(axis=0)
        ranking = np.append(
            feasible[np.argsort(norms, kind="stable")], n_open + np.arange(count)
        )
        ranking = ranking[:count]
        max_pieces = (residuals[:, ranking] // demand).min(axis=0)
        n_assigned = np.diff(np.minimum(np.cumsum(max_pieces), count), prepend=0)

        chosen = sequences[start:end] = np.repeat(ranking, n_assigned)
        offsets[start:end] = (
            capacity.tokens
            - residuals[0, chosen]
            + length * concat_ranges(0 * n_assigned, n_assigned)
        )
        residuals[:, ranking] -= demand * n_assigned
        n_open = max(n_open, chosen.max() + 1)
    return sequences, offsets


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, tokens: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id)
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // tokens)
    doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_index = concat_ranges(0 * n_pieces, n_pieces)
    ends = (doc_lengths - (n_pieces - 1) * tokens)[doc_index] + piece_index * tokens
    starts = np.maximum(ends - tokens, 0)
    byte_offsets = np.append(0, np.cumsum(ends - starts) * _ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_index), buffers),
        }
    )
