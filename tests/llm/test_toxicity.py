import math

import numpy as np
import pytest

from fleetlake.llm import toxicity
from fleetlake.llm.corpus import Corpus
from fleetlake.llm.queries import train_toxicity_model, toxicity_scores
from fleetlake.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from tests.llm import samples
from tests.llm.samples import (
    make_document,
    assign_fold,
    append_insults,
    generate_text,
    collect_rows,
    sort_rows,
)


def labelled_rows():
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    texts = [
        append_insults(generate_text(n, 60), n) if toxic else generate_text(n, 60)
        for n, toxic in labels
    ]
    return samples.make_documents(texts), labels


def test_sparse_model_predicts_held_out_sample_labels(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in samples.read_rows(corpus_dir, "labels")
    }
    corpus = Corpus(spark, corpus_dir)
    model = train_toxicity_model(corpus)
    labels_and_predictions = [
        (labels[row["doc_id"]], row["predicted"])
        for row in collect_rows(score_toxicity(corpus.documents, model))
        if row["doc_id"] in labels and assign_fold(row["doc_id"], 3) == 1
    ]
    assert labels_and_predictions.count((1, 1)) >= 0.9 * sum(
        label for label, _ in labels_and_predictions
    )
    assert labels_and_predictions.count((0, 1)) <= 0.005 * len(labels_and_predictions)
    assert len(model.weights) < 2000


def test_scores_edge_cases_without_truncation_or_label_leakage(spark, tmp_path):
    rows, labels = labelled_rows()
    toxic_suffix_doc = make_document(
        8000, " ".join([generate_text("calm", 5000), *samples.INSULTS * 20])
    )
    rows += [toxic_suffix_doc, *samples.build_edge_case_documents()]
    labels += [(None, 1), (9000, 0), (9001, None), (9006, 0), (9006, 0), (7777, 1)]
    flipped_labels = [
        (n, 1 - (toxic or 0) if assign_fold(n, 3) == 1 else toxic)
        for n, toxic in labels
    ]
    actual, actual_flipped = (
        collect_rows(
            toxicity_scores(
                spark, samples.write_corpus(tmp_path / name, rows, label_rows)
            )
        )
        for name, label_rows in (("true", labels), ("flipped", flipped_labels))
    )
    assert sort_rows(actual) == sort_rows(actual_flipped)
    doc_ids = [row["doc_id"] for row in rows]
    toxic_ids = {8000, *range(0, 400, 4)}
    expected = [
        (doc_id, assign_fold(doc_id, 3) == 1, int(doc_id in toxic_ids))
        for doc_id in doc_ids
    ]
    assert sort_rows(actual, "doc_id", "held_out", "predicted") == sort_rows(expected)
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)


def test_detects_short_toxic_passage_anywhere_in_long_clean_text(spark, tmp_path):
    corpus = Corpus(spark, samples.write_corpus(tmp_path, *labelled_rows()))
    model = fit_toxicity(corpus.documents, corpus.labels)
    # The insults are synthetic test data.
    clean_words = samples.words("calm", 20_000)
    toxic_words = samples.INSULTS[:3]
    texts = [
        " ".join(clean_words[:offset] + toxic_words + clean_words[offset:])
        for offset in (0, 127, 10_000, 20_000)
    ]
    documents_df = samples.make_documents_df(
        spark, samples.make_documents([*texts, " ".join(clean_words)])
    )
    actual = collect_rows(score_toxicity(documents_df, model))
    assert sort_rows(actual, "doc_id", "predicted") == list(enumerate([1, 1, 1, 1, 0]))


def test_skip_grams_capture_word_order(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)]
    phrases = ["fool {} you", "you {} fool"]
    texts = [
        f"{generate_text(n, 9)} {phrases[toxic].format(n)} {generate_text(-n, 9)}"
        for n, toxic in labels
    ]
    documents_df = samples.make_documents_df(spark, samples.make_documents(texts))
    model = fit_toxicity(
        documents_df, spark.createDataFrame(labels[:300], "doc_id long, toxic int")
    )
    actual = collect_rows(score_toxicity(documents_df.filter("doc_id >= 300"), model))
    assert sort_rows(actual, "doc_id", "predicted") == labels[300:]


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(
    spark, tmp_path
):
    rows, labels = labelled_rows()
    corpus = Corpus(spark, samples.write_corpus(tmp_path, rows, labels))
    row_limited, byte_limited = (
        [
            row.text
            for row in toxicity._sample_examples(
                corpus.documents, corpus.labels, config
            )[0].collect()
        ]
        for config in (
            TrainingConfig(sample_rows=25),
            TrainingConfig(sample_bytes=3000),
        )
    )
    assert len(row_limited) == 25 and 2500 < sum(map(len, byte_limited)) <= 3000
    assert set(byte_limited) < set(row_limited) < {row["text"] for row in rows}


def test_weights_averaged_across_tasks_classify_unseen_texts(spark, tmp_path):
    rows, labels = labelled_rows()
    corpus = Corpus(spark, samples.write_corpus(tmp_path, rows, labels[:300]))
    model = fit_toxicity(
        corpus.documents, corpus.labels, TrainingConfig(task_bytes=25_000)
    )
    actual = collect_rows(
        score_toxicity(corpus.documents.filter("doc_id >= 300"), model)
    )
    assert sort_rows(actual, "doc_id", "predicted") == labels[300:]


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    corpus_dir = samples.write_corpus(tmp_path, samples.build_edge_case_documents())
    assert {
        row["score"] for row in collect_rows(toxicity_scores(spark, corpus_dir))
    } == {0.5}


def test_ftrl_step_matches_closed_form_and_zeroes_weights_with_small_gradients():
    config = TrainingConfig(alpha=0.5, beta=1.0, l1=1.0, l2=0.25, epochs=1)
    example = np.array([0, 1]), np.array([9.0, 2.0])
    weights, bias = ftrl_proximal([example], np.array([1]), 3, config)
    # A prior of 2/3 gives an error of -1/3, so the gradients are -3 and -2/3.
    assert list(weights) == pytest.approx([(3 - 1) / ((1 + 3) / 0.5 + 0.25), 0, 0])
    assert bias == pytest.approx(math.log(2) + 0.5 * (1 / 3) / (1 + 1 / 3))
