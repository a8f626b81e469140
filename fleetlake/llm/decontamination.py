"""Detect benchmark contamination in training text using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
searches it for every suffix of the benchmark. The benchmark is broadcast in blocks of bounded
size, so the search does not shuffle the corpus.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import to_list_array, map_texts, to_struct_array
from fleetlake.llm.columns import bind, text_or_empty
from fleetlake.llm.suffix_array import build_suffix_array, find_matches
from fleetlake.llm.words import ALPHANUMERIC_TABLE, Words
from fleetlake.scratch import materialize

_MATCH_RESULT_SCHEMA = (
    "n_words bigint, "
    "matches array<struct<start:bigint,length:bigint,item_id:string,item_start:bigint>>"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for the contamination search.

    A match must span at least ``window`` words, or an entire benchmark item if that is shorter.
    Each suffix array covers about ``shard_bytes`` of whole documents, and about ``block_bytes`` of
    the benchmark are broadcast at a time. Neither size affects the result.
    """

    window: int = 10
    shard_bytes: int = 2**22
    block_bytes: int = 2**23


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``n_hit`` (matched word count) for each row.

    A match is a maximal run of words shared by the document and a benchmark item. It holds
    ``start`` and ``length`` in words, ``item_id`` as a string, and ``item_start``. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null texts and texts without words never match, on either side. Long texts are not truncated.
    Benchmark items are deduplicated, and items with a null ID still match. Duplicate documents and
    those with a null ID each produce an output row. Other columns are ignored, and empty input
    returns no rows.
    """

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        covered_words = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(covered_words.alias("words"), end.alias("end"))

    initial_coverage = F.expr("named_struct('words', 0L, 'end', 0L)")
    return _with_matches(documents, benchmark, config).select(
        "row.doc_id",
        "n_words",
        "matches",
        F.aggregate("matches", initial_coverage, accumulate_coverage)["words"].alias(
            "n_hit"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns."""
    return (
        _with_matches(documents, benchmark, config)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Match the first benchmark block inline and join the other blocks' matches on text digest."""
    first_result, *other_results = (
        _match_block(block, config)
        for block in _split_benchmark(benchmark, config.block_bytes)
    )
    digest = F.sha2(text_or_empty(), 256).alias("digest")
    result_df = documents.select(
        F.struct("*").alias("row"), digest, first_result.alias("found")
    )
    matches = F.col("found.matches")
    if other_results:
        block_match_dfs = [
            materialize(documents.select(digest, result["matches"].alias("more")))
            for result in other_results
        ]
        extra_matches_df = materialize(
            reduce(DataFrame.unionByName, block_match_dfs)
            .select("digest", F.explode("more").alias("match"))
            .groupBy("digest")
            .agg(F.collect_set("match").alias("more"))
        )
        result_df = result_df.join(extra_matches_df, "digest", "left")
        matches = F.coalesce(F.concat(matches, F.col("more")), matches)
    sorted_matches = bind(F.sort_array(matches), _deduplicate_sorted)
    return result_df.select("row", "found.n_words", sorted_matches.alias("matches"))


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array without ``array_distinct``, which compares all struct pairs."""
    return F.filter(ordered, lambda match, i: ~match.eqNullSafe(F.get(ordered, i - 1)))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items_df.where(block_id == i) for i in range(n_blocks)]


def _match_block(block: DataFrame, config: DecontaminationConfig) -> Column:
    """Return a struct of ``n_words`` and ``matches`` for ``text`` against one benchmark block."""
    items = block.toArrow()
    words = Words.of(items["text"].to_pylist(), ALPHANUMERIC_TABLE)
    word_ids, vocabulary = pd.factorize(words.hashes())
    patterns, item_starts = _add_separators(word_ids + 1, words)
    required_lengths = np.minimum(words.counts(), config.window)[words.owners()]
    min_lengths, _ = _add_separators(
        required_lengths * (words.remaining() >= required_lengths), words
    )
    item_ids = items["item_id"].combine_chunks()
    block_broadcast = block.sparkSession.sparkContext.broadcast(
        (pd.Index(vocabulary), patterns, min_lengths, item_starts, item_ids)
    )

    def search_shard(texts: list[bytes]) -> pa.Array:
        vocabulary, patterns, min_lengths, item_starts, item_ids = block_broadcast.value
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        # Words outside the benchmark vocabulary cannot match, so they map to the separator.
        shard, text_starts = _add_separators(
            vocabulary.get_indexer(words.hashes()) + 1, words
        )
        raw_matches = find_matches(
            shard, build_suffix_array(shard), patterns, min_lengths
        )
        shard_offsets, pattern_offsets, lengths = raw_matches[
            np.argsort(raw_matches[:, 0])
        ].T
        text_idx = np.searchsorted(text_starts, shard_offsets, "right") - 1
        item_idx = np.searchsorted(item_starts, pattern_offsets, "right") - 1
        matches = to_struct_array(
            start=shard_offsets - text_starts[text_idx],
            length=lengths,
            item_id=item_ids.take(item_idx),
            item_start=pattern_offsets - item_starts[item_idx],
        )
        matches_by_text = to_list_array(
            matches, np.searchsorted(shard_offsets, text_starts)
        )
        return to_struct_array(n_words=words.counts(), matches=matches_by_text)

    return map_texts(
        F.col("text"), search_shard, _MATCH_RESULT_SCHEMA, config.shard_bytes
    )


def _add_separators(values: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-word values with a 0 separator after each text, and the new text offsets."""
    separated = np.insert(values.astype(np.int32), words.bounds[1:], 0)
    return separated, words.bounds + np.arange(len(words.bounds))
