"""Tests for quality filtering. Each synthetic low-quality text violates exactly one rule."""

import random
import re
from collections import Counter

from fleetlake.llm import quality
from fleetlake.llm.queries import quality_verdicts
from fleetlake.scratch import materialize
from tests.compare import get_physical_plan
from tests.llm import samples
from tests.llm.samples import (
    make_documents_df,
    make_documents,
    generate_text,
    collect_rows,
    split_on_whitespace,
    sort_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 8)} {generate_text(3, 37)} {generate_text(2, 8)}",
    "repeated_lines": "\nsee above\n".join(generate_text(seed, 9) for seed in range(8)),
    "many_symbols": " | ".join(samples.words(4, 30)),
    "odd_word_length": " ".join(word * 7 for word in samples.words(5, 30)),
    "few_letters": " ".join(str(1000 + i) for i in range(30)),
    "shouting": generate_text(6, 30, "ru").upper(),
    "bullet_list": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(5)),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 9)}... " for seed in range(5)),
}


def compute_expected_metrics(row):
    words = split_on_whitespace(row["text"])
    lines = [
        line for line in (row["text"] or "").split("\n") if split_on_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", row["text"] or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_cases_and_random_rows_match_brute_force(spark, tmp_path):
    rng, fragments = random.Random(7), [
        "a ",
        "a ",
        "a ",
        "A\n",
        "#é\t",
        "\n",
        " \r\n",
        "😀<",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ]
    threshold_text = (
        f"{generate_text(2, 9)} {generate_text(3, 42)} {generate_text(2, 9)}"
    )
    texts = [
        threshold_text,
        generate_text(8, 20),
        "a " * 8,
        "a " * 9,
        "a " * 30_000,
        *LOW_QUALITY_TEXTS.values(),
        *random_texts,
    ]
    rows = make_documents(texts) + samples.build_edge_case_documents()
    actual = collect_rows(quality_verdicts(spark, samples.write_corpus(tmp_path, rows)))
    assert sort_rows(actual, *BASE_COLUMNS) == sort_rows(
        [compute_expected_metrics(row) for row in rows]
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    assert {0, 1} <= {row["doc_id"] for row in actual if row["kept"]}


def test_standard_policy_keeps_high_quality_sample_documents(spark, sample_dir):
    actual = collect_rows(quality_verdicts(spark, sample_dir))
    expected = [compute_expected_metrics(row) for row in samples.read_rows(sample_dir)]
    assert sort_rows(actual, *BASE_COLUMNS) == sort_rows(expected)
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in samples.read_rows(sample_dir, "labels")
    }
    labeled_rows = [
        row
        for row in actual
        if row["doc_id"] in quality_by_id and not row["base_failed"]
    ]
    assert sum(
        row["kept"] != quality_by_id[row["doc_id"]] for row in labeled_rows
    ) <= 0.02 * len(labeled_rows)


def test_policies_and_ablations_reuse_materialized_metrics(spark):
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(
            spark,
            make_documents([*LOW_QUALITY_TEXTS.values(), generate_text(9, 50), "STOP"]),
        )
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(metrics_df))
    metrics_df = materialize(metrics_df)
    rule_masks = [1 << list(quality.RULES).index(name) for name in LOW_QUALITY_TEXTS]
    assert [row.failed_rules for row in metrics_df.sort("doc_id").collect()] == [
        *rule_masks,
        0,
        0b1000001,
    ]

    policies = quality.MINIMAL, quality.STANDARD, quality.STRICT
    assert [
        metrics_df.filter(quality.passes_policy(policy)).count() for policy in policies
    ] == [8, 3, 1]
    expected = [
        (
            2,
            rule,
            1 + (rule in ("too_short", "shouting")),
            1,
            len(split_on_whitespace(LOW_QUALITY_TEXTS[rule])),
        )
        for rule in quality.STANDARD.rules
    ]
    assert sorted(
        quality.ablate_rules(metrics_df, quality.STANDARD).collect()
    ) == sorted(expected)
    assert quality.ablate_rules(metrics_df.limit(0), quality.STANDARD).isEmpty()
