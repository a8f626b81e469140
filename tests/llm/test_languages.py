import re
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm.languages import Profiler
from fleetlake.llm.queries import document_languages
from fleetlake.llm.words import HASH_MULTIPLIER, mix64
from tests.llm import samples
from tests.llm.samples import (
    make_document,
    assign_fold,
    generate_text,
    collect_rows,
    sort_rows,
)


def compute_letter_vector(letter, dimensions):
    lanes = dimensions // 64
    seeds = (
        np.arange(lanes, dtype=np.uint64)
        + (0 if letter == " " else ord(letter)) * lanes
    )
    return 1 - 2 * np.unpackbits(mix64(seeds * HASH_MULTIPLIER).view(np.uint8)).astype(
        int
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    texts = ["Ab, AB ab-ab: é7 中", "", "x", "12 !", "the end"]
    expected = np.zeros((5, 256))
    for row, text in zip(expected, texts):
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        for trigram, count in Counter(
            padded[i : i + 3] for i in range(len(padded) - 2)
        ).items():
            rotated = [
                np.roll(compute_letter_vector(letter, 256), 64 * i)
                for i, letter in enumerate(trigram)
            ]
            row += count.bit_length() * np.prod(rotated, axis=0)
    encoded = [text.encode() for text in texts]
    profiler = Profiler(dimensions=256)
    assert (profiler.bundle(encoded, np.arange(5)) == expected).all()
    assert (profiler.bundle(encoded, np.zeros(5, int)) == expected.sum(axis=0)).all()


@pytest.mark.parametrize("order", [1, 2, 3, 4, 5])
def test_profile_is_nonzero_iff_text_contains_a_letter(order):
    for text, has_letter in (
        ("", False),
        ("1 \N{COMBINING ACUTE ACCENT}", False),
        ("a", True),
    ):
        assert (
            Profiler(order=order).bundle([text.encode()], np.arange(1)).any()
            == has_letter
        )


def test_detects_language_of_held_out_sample_documents(spark, sample_dir):
    lang_by_id = {row["doc_id"]: row["lang"] for row in samples.read_rows(sample_dir)}
    held_out = [
        row
        for row in collect_rows(document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert (
        np.mean([row["lang_pred"] == lang_by_id[row["doc_id"]] for row in held_out])
        >= 0.98
    )


def test_classifies_edge_cases_without_training_on_held_out_labels(spark, tmp_path):
    lang_by_id = {doc_id: list(samples.SYLLABLES)[doc_id % 3] for doc_id in range(90)}
    rows = [
        make_document(
            doc_id,
            generate_text(doc_id, 40, lang),
            "hidden" if assign_fold(doc_id, 4) == 2 else lang,
        )
        for doc_id, lang in lang_by_id.items()
    ]
    rows += samples.build_edge_case_documents()
    lang_by_id |= dict.fromkeys(range(9000, 9004), "und")
    actual = collect_rows(
        document_languages(spark, samples.write_corpus(tmp_path, rows))
    )
    doc_ids = [row["doc_id"] for row in rows]
    expected = [
        (doc_id, assign_fold(doc_id, 4) == 2, lang_by_id.get(doc_id, "en"))
        for doc_id in doc_ids
    ]
    assert sort_rows(actual, "doc_id", "held_out", "lang_pred") == sort_rows(expected)
    assert all((0 < row["score"] <= 1) != (row["lang_pred"] == "und") for row in actual)


@pytest.mark.parametrize(
    ("langs", "wanted"), [([None, None], "und"), (["zz", "aa"], "aa")]
)
def test_predicts_und_without_labels_and_breaks_ties_alphabetically(
    spark, tmp_path, langs, wanted
):
    corpus_dir = samples.write_corpus(
        tmp_path, [make_document(None, "same text", lang) for lang in langs]
    )
    assert [
        row["lang_pred"] for row in collect_rows(document_languages(spark, corpus_dir))
    ] == [wanted] * 2
