import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.llm.queries import shard_manifest
from fleetlake.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    rebalance_shards,
    write_shards,
)
from tests.llm import samples
from tests.llm.samples import make_document, collect_rows, sort_rows


def assign_shards_sequentially(sizes, capacity):
    shards = []
    for size in sorted(sizes, reverse=True):
        if candidates := [shard for shard in shards if sum(shard) + size <= capacity]:
            max(candidates, key=sum).append(size)
        else:
            shards.append([size])
    return shards


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80), st.integers(1, 60))
def test_histogram_bin_packing_matches_sequential_reference(sizes, capacity):
    shards = defaultdict(list)
    for size, start, end, shard_id in best_fit_decreasing(Counter(sizes), capacity):
        shards[shard_id] += [size] * (end - start)
    assert [
        shards[shard_id] for shard_id in sorted(shards)
    ] == assign_shards_sequentially(sizes, capacity)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), max_size=60), st.integers(1, 9))
def test_min_capacity_fits_within_shard_count(sizes, num_shards):
    assert (
        len(
            assign_shards_sequentially(
                sizes, find_min_capacity(Counter(sizes), num_shards)
            )
        )
        <= num_shards
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 1000), st.integers(1, 10**9), max_size=9),
    st.integers(1, 40),
)
def test_rebalancing_assigns_each_group_once_and_is_locally_optimal(
    histogram, num_shards
):
    placements = rebalance_shards(
        best_fit_decreasing(histogram, find_min_capacity(histogram, num_shards)),
        num_shards,
    )
    loads = [0] * num_shards
    assigned_counts = Counter()
    for size, start, end, shard_id in sorted(placements):
        assert assigned_counts[size] == start < end
        assigned_counts[size] = end
        loads[shard_id] += size * (end - start)
    assert assigned_counts == histogram
    assert all(
        loads[placement.shard] - min(loads) <= placement.size
        for placement in placements
    )


def test_equal_sized_documents_leave_no_shard_empty(spark, tmp_path):
    rows = samples.make_documents([f"{number:03}" for number in range(41)])
    manifest = collect_rows(shard_manifest(spark, samples.write_corpus(tmp_path, rows)))
    assert sorted(row["shard"] for row in manifest if row["slot"] == 0) == list(
        range(40)
    )
    assert sorted(row["doc_id"] for row in manifest) == list(range(41))


def test_shards_are_balanced_with_contiguous_slots_despite_hot_key(
    spark, sample_dir, tmp_path
):
    hot_key_rows = [
        make_document(10_000 + number, samples.generate_text("hot", 200))
        for number in range(500)
    ]
    rows = (
        samples.read_rows(sample_dir)
        + hot_key_rows
        + samples.build_edge_case_documents()
    )
    manifest = collect_rows(shard_manifest(spark, samples.write_corpus(tmp_path, rows)))
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    columns = "doc_id", "size", "text_crc32", "law", "grown_shard"
    assert sort_rows(manifest, *columns) == sort_rows(expected)

    shards = [
        [row for row in manifest if row["shard"] == shard_id] for shard_id in range(40)
    ]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards
    )
    shard_checksums = [{row["text_crc32"] for row in shard} for shard in shards]
    assert sum(map(len, shard_checksums)) == len(set().union(*shard_checksums))
    # The duplicate group and the very long text each exceed the mean shard size and get their own shard.
    sizes = [
        sum(row["size"] for row in shard)
        for shard, checksums in zip(shards, shard_checksums)
        if len(checksums) > 1
    ]
    assert len(sizes) == 38 and max(sizes) < 1.03 * min(sizes)


def test_written_shards_are_tightly_packed_within_capacity_and_preserve_rows(
    spark, tmp_path
):
    rng = random.Random(6)
    rows = samples.make_documents(
        [None] + [f"{n:03}" * rng.randint(1, 900) for n in range(200)]
    )
    size_col = F.length("text")
    group_key = F.col("text")
    assigned_df = assign_shards(
        samples.make_documents_df(spark, rows), size_col, group_key, capacity=10_000
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir).to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    sizes = [sum(len(row["text"] or "") for row in shard) for shard in shards]
    assert max(sizes) <= 10_000 and len(shards) <= sum(sizes) // 10_000 + 2
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    data_columns = [name for name in rows[0] if name not in ("shard", "slot")]
    assert sort_rows(sum(shards, []), *data_columns) == sort_rows(rows, *data_columns)


@pytest.mark.parametrize("bounds", [{}, {"capacity": 5, "shards": 5}, {"shards": 0}])
def test_assign_shards_requires_exactly_one_positive_bound(spark, bounds):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), F.col("id"), F.col("id"), **bounds)
