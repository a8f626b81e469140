import math
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    vector_best_fit,
)
from fleetlake.llm.queries import packed_pieces
from fleetlake.llm.tokenization import Encoder, read_tokenizer
from tests.llm import samples
from tests.llm.samples import collect_rows, sort_rows

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\r",
    "a",
    "The",
    "é",
    "中",
    "7",
    ".",
    "!",
    "'s",
    "'",
    "<",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "\x85",
    "\x1c",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
]
LENGTHS_STRATEGY = st.lists(st.integers(1, 16), min_size=1)
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_documents(rows):
    texts = [row["text"] or "" for row in rows]
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids + [2] for encoding in encodings]


def group_lengths_by_sequence(packed_rows):
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    return list(sequences.values())


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


@pytest.mark.parametrize("memo_bytes", [0, 4000, 2**20])
def test_token_ids_are_independent_of_cache_size(memo_bytes):
    encoder = Encoder(read_tokenizer(), memo_bytes)
    rows = samples.make_documents(
        ["", *(samples.generate_text(i % 7, 60) for i in range(20)), ""]
    )
    actual = [encoder.encode([row["text"].encode()])[0].as_py() + [2] for row in rows]
    assert actual == encode_documents(rows)


def test_split_peak_memory_is_below_batch_size(spark, monkeypatch):
    documents_df = samples.make_documents_df(spark, [])
    monkeypatch.setattr(type(documents_df), "mapInArrow", lambda df, func, schema: func)
    split_batches = split_into_pieces(documents_df)
    text = samples.generate_text(1, 500)
    batch = pa.record_batch({"doc_id": np.arange(8000), "text": [text] * 8000})
    tracemalloc.start()
    try:
        num_tokens = sum(
            pieces["length"].to_numpy().sum() for pieces in split_batches(iter([batch]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_tokens == 8000 * len(encode_documents([{"text": text}])[0])
    assert peak_bytes < batch.nbytes


def test_token_ids_are_not_sent_to_packing_udf(spark, monkeypatch):
    pieces_df = spark.range(2000).selectExpr(
        "id",
        "id % 1000 + 25 AS length",
        "CAST(repeat(string(id), 500) AS binary) AS ids",
    )
    grouped_data_cls = type(pieces_df.groupBy())
    input_bytes = spark.sparkContext.accumulator(0)
    apply_in_arrow = grouped_data_cls.applyInArrow

    def apply_with_byte_count(grouped_data, func, schema):
        def count_bytes_and_apply(pool):
            input_bytes.add(pool.nbytes)
            return func(pool)

        return apply_in_arrow(grouped_data, count_bytes_and_apply, schema)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", apply_with_byte_count)
    packed_rows = collect_rows(pack_pieces(pieces_df))
    columns = pieces_df.columns
    assert sort_rows(packed_rows, *columns) == sort_rows(
        collect_rows(pieces_df), *columns
    )
    assert max(map(sum, group_lengths_by_sequence(packed_rows))) <= 1024
    assert 0 < input_bytes.value < 32 * 2000


@settings(deadline=None)
@given(LENGTHS_STRATEGY, st.sampled_from([2, 8]), st.sampled_from([64, 256]))
def test_batching_equal_lengths_matches_sequential_best_fit(
    lengths, max_documents, max_attention
):
    capacity, residuals, expected = (
        SequenceCapacity(16, max_documents, max_attention, (1.0, 0.5, 0.25)),
        [],
        [],
    )
    lengths.sort(reverse=True)
    for length in lengths:
        demand = np.array([length, 1, length**2])
        norms = {
            index: capacity.weights @ ((residual - demand) / capacity.limits()) ** 2
            for index, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        best_index = min(norms, key=norms.get, default=len(residuals))
        residuals += [capacity.limits()] * (best_index == len(residuals))
        expected.append((best_index, 16 - residuals[best_index][0]))
        residuals[best_index] -= demand
    assert list(zip(*vector_best_fit(np.array(lengths), capacity))) == expected


def test_sample_and_edge_cases_are_split_correctly_and_packed_efficiently(
    spark, sample_dir, tmp_path
):
    boundary_rows = samples.make_documents(
        [" a" * count for count in (1022, 1023, 1024, 2047)]
    )
    rows = (
        samples.read_rows(sample_dir)
        + samples.build_edge_case_documents()
        + boundary_rows
    )
    expected = []
    for row, ids in zip(rows, encode_documents(rows)):
        ends = sorted(range(len(ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append((row["doc_id"], piece, start, end - start, checksum))
    actual = collect_rows(packed_pieces(spark, samples.write_corpus(tmp_path, rows)))
    assert sort_rows(
        actual, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    sizes = [sum(lengths) for lengths in group_lengths_by_sequence(actual)]
    assert max(sizes) <= 1024 and len(sizes) <= 1.01 * math.ceil(sum(sizes) / 1024)


def test_enforces_token_document_and_attention_limits_across_pools(spark):
    pieces_df = spark.range(3000).selectExpr("id % 40 + 1 AS length", "'x' AS offset")
    packed_df = pack_pieces(
        pieces_df, SequenceCapacity(100, documents=5, attention=2500), pool_pieces=500
    )
    sequences = group_lengths_by_sequence(collect_rows(packed_df))
    assert sum(map(len, sequences)) == 3000
    assert all(
        sum(s) <= 100 and len(s) <= 5 and sum(n * n for n in s) <= 2500
        for s in sequences
    )


def test_assembled_sequences_preserve_document_token_ids(spark):
    rows = samples.make_documents(
        [None, *(samples.generate_text(i, i) for i in range(20))]
    )
    pieces_df = split_into_pieces(samples.make_documents_df(spark, rows), tokens=128)
    actual = {}
    for sequence in collect_rows(
        assemble_sequences(pack_pieces(pieces_df, SequenceCapacity(128)))
    ):
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])[:-1]
        )
        actual |= {
            doc_id: ids.tolist() for doc_id, ids in zip(sequence["doc_ids"], pieces)
        }
    assert actual == dict(enumerate(encode_documents(rows)))


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError):
        pack_pieces(spark.range(1).select(F.lit(1025).alias("length")))
