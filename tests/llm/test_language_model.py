import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm.language_model import fit_language_model, score_documents
from fleetlake.llm.maxent import MaxEnt
from fleetlake.llm.queries import language_model_scores
from tests.llm import samples
from tests.llm.samples import (
    assign_fold,
    make_documents_df,
    make_documents,
    collect_rows,
    sort_rows,
)
from tests.work import measured


def tokenize_document(row):
    return [*samples.split_on_whitespace(samples.lower_ascii(row["text"])), None]


def assert_exact_counts(actual, rows, train_rows):
    counts = Counter(token for row in train_rows for token in tokenize_document(row))
    expected = []
    denominator = counts.total() + len(counts) + 1
    for row in rows:
        token_counts = [counts[token] for token in tokenize_document(row)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected.append(
            (row["doc_id"], len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    columns = "doc_id", "n_tokens", "n_known", "base_score"
    for actual_row, expected_row in zip(
        sort_rows(actual, *columns), sort_rows(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3] == pytest.approx(
            expected_row[3], rel=1e-9
        )
    assert all(-math.inf < row["score"] <= 0 for row in actual)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, tmp_path
):
    rows = samples.read_rows(sample_dir) + samples.build_edge_case_documents()
    train_rows = [row for row in rows if assign_fold(row["doc_id"], 7) != 2]
    actual = collect_rows(
        language_model_scores(spark, samples.write_corpus(tmp_path, rows))
    )
    assert_exact_counts(actual, rows, train_rows)
    assert {row["train_tokens"] for row in actual} == {
        sum(len(tokenize_document(row)) for row in train_rows)
    }
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 7) == 2) for row in actual
    )
    assert (
        np.mean([row["score"] > row["base_score"] for row in actual if row["held_out"]])
        > 0.9
    )


def test_words_outside_broadcast_vocabulary_are_joined(spark):
    rows = (
        make_documents([samples.generate_text(seed, 50) for seed in range(60)])
        + samples.build_edge_case_documents()
    )
    model = fit_language_model(make_documents_df(spark, rows[:40]), common_words=100)
    assert 0 < len(model.vocabulary.common) < 100 < model.vocabulary.words
    assert_exact_counts(
        collect_rows(score_documents(make_documents_df(spark, rows), model)),
        rows,
        rows[:40],
    )


def test_learns_word_order_and_skip_grams_across_partitions(spark):
    rng = random.Random(9)
    pairs = [("either", "or"), ("both", "and"), ("if", "then")]

    def generate_sentence(pairs):
        return " ".join(f"{a} {rng.random()} {b}" for a, b in rng.choices(pairs, k=20))

    train_df = make_documents_df(
        spark, make_documents([generate_sentence(pairs) for _ in range(600)])
    ).repartition(3)
    model = fit_language_model(train_df, epochs=2)
    texts = ["either 0.5 or both 0.5 and", "either 0.5 and both 0.5 or"]
    texts.append("0.5 0.5 or and both either")
    scores_df = score_documents(make_documents_df(spark, make_documents(texts)), model)
    correct, swapped, scrambled = scores_df.sort("doc_id").collect()
    assert correct.base_score == pytest.approx(scrambled.base_score)
    assert correct.score > swapped.score + 1 > scrambled.score + 2


def test_weight_tables_grow_with_training_token_count(spark):
    train_df = spark.range(2200).selectExpr(
        "id AS doc_id", "repeat('a b ', 500) AS text"
    )
    model = fit_language_model(train_df)
    assert MaxEnt().rows < len(model.weights) < MaxEnt.sized_for(10**8).rows


def test_learns_sparse_contexts_spread_across_partitions(spark):
    rng = random.Random(3)
    pairs = [f"a{n} b{n * 37 % 500}" for n in range(500)]
    rows = make_documents([" ".join(rng.sample(pairs, 500)) for _ in range(17)])

    def compute_gain(num_partitions):
        model = fit_language_model(
            make_documents_df(spark, rows[1:]).repartition(num_partitions)
        )
        row = score_documents(make_documents_df(spark, rows[:1]), model).first()
        return row.score - row.base_score

    assert compute_gain(8) > 0.7 * compute_gain(1) > 0


def test_more_partitions_produce_same_model_without_increasing_shuffle(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    text_expr = "array_join(transform(sequence(1, 200), n -> pmod(hash(id, n), 100)), ' ') AS text"

    def fit_and_measure(num_partitions):
        with measured(spark, tmp_path / str(num_partitions)) as metrics:
            model = fit_language_model(
                spark.range(0, 400 * cores, 1, num_partitions).selectExpr(text_expr)
            )
        return model.weights, metrics.shuffle_bytes

    (coarse_weights, coarse_bytes), (fine_weights, fine_bytes) = fit_and_measure(
        cores
    ), fit_and_measure(4 * cores)
    assert fine_bytes < 1.1 * coarse_bytes
    assert coarse_weights.any() and np.allclose(fine_weights, coarse_weights, atol=1e-3)


def test_single_cell_features_allocate_only_reachable_rows():
    maxent = MaxEnt(table_bits=19)
    cells = np.tile(np.arange(maxent.cells), 2)
    rows = maxent.events(cells.astype(np.uint64), cells, np.arange(len(cells))).rows
    reachable_rows = np.unique(rows[3:, :, None] + np.arange(maxent.width + 1))
    assert np.array_equal(
        reachable_rows, np.arange(3 * (2**19 + maxent.width), maxent.rows)
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    rows = samples.build_edge_case_documents()
    model = fit_language_model(make_documents_df(spark, []))
    assert_exact_counts(
        collect_rows(score_documents(make_documents_df(spark, rows), model)), rows, []
    )


def test_cell_probabilities_sum_to_one_and_gradient_descent_improves_likelihood():
    maxent = MaxEnt(width=4, table_bits=8, rate=4.0)
    rng = np.random.default_rng(0)
    cells = np.cumsum(rng.integers(1, 3, 20_000)) % maxent.cells
    priors = maxent.priors(np.bincount(cells) + 1.0)
    weights = np.zeros((maxent.rows, 4), np.float32)
    usage_counts = np.zeros(maxent.rows, np.int64)

    def build_events(cells):
        return maxent.events(cells.astype(np.uint64) + 1, cells, np.arange(len(cells)))

    def compute_log_probs(cells):
        return maxent.log10_probabilities(build_events(cells), weights, priors)

    assert compute_log_probs(cells).mean() == pytest.approx(
        math.log10(1 / 16), abs=0.01
    )
    maxent.descend(build_events(cells), weights, usage_counts, priors)
    assert compute_log_probs(cells).mean() == pytest.approx(math.log10(1 / 2), abs=0.05)
    next_cell_probs = [
        10 ** compute_log_probs(np.array([3, 5, cell]))[-1]
        for cell in range(maxent.cells)
    ]
    assert sum(next_cell_probs) == pytest.approx(1, abs=1e-5)
