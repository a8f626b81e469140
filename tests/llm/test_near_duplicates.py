import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import near_duplicates as operator
from fleetlake.llm.minhash import MinHash
from fleetlake.llm.queries import near_duplicates
from tests.llm import samples
from tests.llm.samples import (
    make_documents_df,
    make_documents,
    generate_text,
    collect_rows,
    sort_rows,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def compute_expected_components(rows, shingle_size):
    """Find similar pairs by brute force, then label each connected component with its minimum ID."""
    shingle_sets = []
    for row in rows:
        words = samples.split_on_whitespace(samples.lower_ascii(row["text"]))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in itertools.combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 9 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    labels = [row["doc_id"] for row in rows]
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sort_rows(
        [
            (row["doc_id"], len(s), c, row["doc_id"] == c)
            for row, s, c in zip(rows, shingle_sets, labels)
        ]
    )


def mutate_words(words, rng, num_edits, num_variants=10**9):
    mutated = list(words)
    for position in rng.sample(range(len(mutated)), num_edits):
        mutated[position] = f"edit{rng.randrange(num_variants)}"
    return mutated


def build_near_duplicate_texts():
    """Build variants of an omitted original, a chain of edits, and boilerplate-heavy texts."""
    rng = random.Random(1)
    original, current = samples.words("family", 120), samples.words(2, 90)
    variants = [mutate_words(original, rng, rng.randint(1, 4), 2) for _ in range(120)]
    chain = [current := mutate_words(current, rng, 2) for _ in range(40)]
    pages = [
        samples.words("footer", 60) + samples.words(n, 4 + n % 12) for n in range(60)
    ]
    texts = [" ".join(words) for words in variants + chain + pages]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    actual = collect_rows(near_duplicates(spark, sample_dir))
    assert sort_rows(actual, *COLUMNS) == compute_expected_components(
        samples.read_rows(sample_dir), 4
    )


def test_edge_cases_threshold_ties_and_transitive_clusters_match_brute_force(
    spark, tmp_path
):
    threshold_texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "j k l m n o",
        "j k l m n o p",
    ]
    short_texts = [
        "one",
        "ONE\n",
        "one two",
        "one two three",
        "one two three four",
        "Été",
        "été",
    ]
    rows = (
        make_documents(threshold_texts + short_texts + build_near_duplicate_texts())
        + samples.build_edge_case_documents()
    )
    actual = collect_rows(near_duplicates(spark, samples.write_corpus(tmp_path, rows)))
    assert sort_rows(actual, *COLUMNS) == compute_expected_components(rows, 4)
    assert {(1, 0), (3, 3), (5, 4), (10, 10)} <= set(
        sort_rows(actual, "doc_id", "component_id")
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    original_confirm = operator._confirm
    pair_counts = []

    def count_and_confirm(edges, *args):
        pair_counts.append(edges.distinct().count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(operator, "_confirm", count_and_confirm)
    return pair_counts


def test_candidate_pairs_scale_linearly_with_cluster_size(spark, compared):
    rng = random.Random(3)
    original = samples.words("popular", 150)
    variants = [" ".join(mutate_words(original, rng, 2)) for _ in range(500)] + [
        " ".join(original)
    ]
    pages = [
        f"{generate_text('footer', 70)} {generate_text(seed, 30)}"
        for seed in range(500)
    ]
    actual = collect_rows(
        operator.find_near_duplicates(
            make_documents_df(spark, make_documents(variants + pages))
        )
    )
    assert sorted(row["doc_id"] for row in actual if row["kept"]) == [
        0,
        *range(501, 1001),
    ]
    assert sum(compared) < 5 * len(actual)


def build_skewed_bucket(spark, shingle_sets):
    """Return the members, components and shingle sets of a bucket where no pair can be pruned."""
    shingle_sets = spark.createDataFrame(
        pa.table({"node": range(len(shingle_sets)), "shingles": shingle_sets})
    )
    size_cols = dict.fromkeys(["size", "shared"], F.size("shingles"))
    zero_cols = dict.fromkeys(["bucket", *operator._PARITY_COLUMNS], F.lit(0))
    members_df = shingle_sets.withColumns(
        {"component": F.col("node"), **size_cols, **zero_cols}
    ).drop("shingles")
    return members_df, members_df.select("node", "component"), shingle_sets


def test_members_merged_in_first_round_need_no_further_comparisons(spark, compared):
    bucket = build_skewed_bucket(
        spark, [[*range(20), 100 + node] for node in range(2000)]
    )
    actual = collect_rows(operator._merge_remaining_components(*bucket, Fraction(4, 5)))
    assert Counter(row["component"] for row in actual) == {0: 2000}
    assert len(compared) == 1 and compared[0] < 32 * len(actual)


def test_finds_sparse_edges_across_rounds_and_tiles(spark, compared):
    bucket = build_skewed_bucket(spark, [[node // 2] for node in range(400)])
    actual = collect_rows(operator._merge_remaining_components(*bucket, Fraction(4, 5)))
    assert {row["node"]: row["component"] for row in actual} == {
        n: n - n % 2 for n in range(400)
    }
    assert len(compared) == 3 and len(actual) > 3 * operator._MEMBERS_PER_TILE


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    minhash, estimates = MinHash(shingle_words=1), []
    for trial in range(60):
        words = [f"{trial}x{i}" for i in range(size)]
        pair = [
            " ".join(subset).encode()
            for subset in (words[: size * 9 // 10], words[size // 10 :])
        ]
        left, right = minhash.signatures(*minhash.shingle_sets(pair))
        assert left.all()
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)
