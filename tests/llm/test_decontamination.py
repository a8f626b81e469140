import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.corpus import Corpus
from fleetlake.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from fleetlake.llm.queries import benchmark_leaks
from fleetlake.llm.suffix_array import build_suffix_array, find_matches
from tests.llm import samples
from tests.llm.samples import make_document, generate_text, collect_rows, sort_rows

COLUMNS = "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
TOKEN_ID_STRATEGY = st.sampled_from([0, 1, 1, 1, 1, 1, 2, 2**30])
TOKEN_SEQUENCE_STRATEGY = st.lists(TOKEN_ID_STRATEGY, max_size=70).map(
    lambda token_ids: [*token_ids, 0]
)

BENCHMARK_ITEM_WORDS = samples.words("item", 30)
BENCHMARK = [
    (9, " ".join(BENCHMARK_ITEM_WORDS)),
    (10, " ".join(BENCHMARK_ITEM_WORDS[5:20])),
    (10, " ".join(BENCHMARK_ITEM_WORDS[5:20])),
    (10, " ".join(BENCHMARK_ITEM_WORDS[5:20]).upper()),
    (11, "Quo vadis, Émile?"),
    (12, "x " * 12),
    (13, None),
    (14, "?!"),
    (None, "nameless item"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", samples.lower_ascii(text))


def compute_expected_contamination(rows, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    results = []
    ngram_sizes = set(map(len, items_by_ngram))
    for row in rows:
        words = tokenize(row["text"])
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_items := items_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= {
                        str(item) for item in matched_items if item is not None
                    }
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        results.append(
            (
                row["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    return sort_rows(results)


def build_contaminated_documents():
    rng = random.Random(8)
    fragments = [
        " ".join(BENCHMARK_ITEM_WORDS[a:b])
        for a, b in ((0, 9), (9, 15), (5, 20), (20, 30))
    ]
    fragments += ["x x x", "quo"]
    texts = [
        f"{generate_text(1, 3)} {'--'.join(BENCHMARK_ITEM_WORDS[2:25]).upper()}",
        " ".join(BENCHMARK_ITEM_WORDS[:9]),
        " ".join(BENCHMARK_ITEM_WORDS[9:18]),
        "QUO\nvadis Émile",
        "quo vadis émile",
        "a nameless item",
        f"{generate_text(2, 50_000)} {' '.join(BENCHMARK_ITEM_WORDS[20:])}",
        *(" ".join(rng.choices(fragments, k=6)) for _ in range(100)),
    ]
    return (
        samples.make_documents(texts)
        + samples.build_edge_case_documents()
        + [make_document(None, "x " * 20_000)]
    )


def slice_until_sentinel(token_ids, start):
    return token_ids[start : token_ids.index(0, start)]


@settings(deadline=None)
@given(TOKEN_SEQUENCE_STRATEGY)
def test_suffix_array_is_sorted_and_complete(token_ids):
    suffix_array = build_suffix_array(np.array(token_ids)).tolist()
    assert sorted(suffix_array) == [
        start for start, token_id in enumerate(token_ids) if token_id
    ]
    suffixes = [slice_until_sentinel(token_ids, start) for start in suffix_array]
    assert suffixes == sorted(suffixes)


@settings(deadline=None)
@given(TOKEN_SEQUENCE_STRATEGY, TOKEN_SEQUENCE_STRATEGY)
def test_find_matches_returns_all_maximal_matches(text, patterns):
    expected = []
    for text_start in range(len(text)):
        for pattern_start in range(len(patterns)):
            length = 0
            while text[text_start + length] == patterns[pattern_start + length] != 0:
                length += 1
            if (
                length >= 3
                and not text[text_start - 1] == patterns[pattern_start - 1] != 0
            ):
                expected.append([text_start, pattern_start, length])
    text = np.array(text)
    patterns = np.array(patterns)
    actual = find_matches(text, build_suffix_array(text), patterns, 3 * (patterns > 0))
    assert sorted(actual.tolist()) == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    benchmark = sort_rows(samples.read_rows(sample_dir, "benchmark"), "item_id", "text")
    actual = collect_rows(benchmark_leaks(spark, sample_dir))
    assert sort_rows(actual, *COLUMNS) == compute_expected_contamination(
        samples.read_rows(sample_dir), benchmark
    )
    assert any(row["contaminated"] for row in actual)


def test_edge_cases_match_brute_force_and_contaminated_rows_are_dropped(
    spark, tmp_path
):
    rows = build_contaminated_documents()
    corpus = Corpus(spark, samples.write_corpus(tmp_path, rows, benchmark=BENCHMARK))
    actual = collect_rows(benchmark_leaks(spark, corpus.folder))
    assert sort_rows(actual, *COLUMNS) == compute_expected_contamination(
        rows, BENCHMARK
    )
    clean_rows = [
        row
        for row in rows
        if not compute_expected_contamination([row], BENCHMARK)[0][-1]
    ]
    remaining_rows = collect_rows(drop_contaminated(corpus.documents, corpus.benchmark))
    assert sort_rows(remaining_rows) == sort_rows(clean_rows)


def test_match_positions_are_independent_of_shard_and_block_size(spark, tmp_path):
    corpus = Corpus(
        spark,
        samples.write_corpus(
            tmp_path, build_contaminated_documents(), benchmark=BENCHMARK
        ),
    )
    default_rows, small_shard_rows = (
        collect_rows(find_contamination(corpus.documents, corpus.benchmark, config))
        for config in (
            DecontaminationConfig(),
            DecontaminationConfig(shard_bytes=2000, block_bytes=150),
        )
    )
    assert sort_rows(default_rows) == sort_rows(small_shard_rows)
    assert next(row["matches"] for row in default_rows if row["doc_id"] == 0) == [
        {"start": 3, "length": 23, "item_id": "9", "item_start": 2},
        {"start": 6, "length": 15, "item_id": "10", "item_start": 0},
    ]


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    rows = samples.build_edge_case_documents()
    actual = collect_rows(benchmark_leaks(spark, samples.write_corpus(tmp_path, rows)))
    assert sort_rows(actual, *COLUMNS) == compute_expected_contamination(rows, [])
