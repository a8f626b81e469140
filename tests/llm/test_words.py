import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.llm.batches import iter_text_slices
from fleetlake.llm.columns import prefix_scan
from fleetlake.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, Words
from tests.llm.samples import lower_ascii

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "A", "é", "É", " ", "\n", "-", "\x00", "7", "abcdefg", "x" * 33]
)
PATTERNS = {
    WHITESPACE_TABLE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(
    st.lists(st.lists(FRAGMENT_STRATEGY).map("".join)), st.sampled_from(list(PATTERNS))
)
def test_hashes_match_if_and_only_if_words_match(texts, alphabet):
    expected = [re.findall(PATTERNS[alphabet], lower_ascii(text)) for text in texts]
    actual = Words.of([text.encode() for text in texts], alphabet)
    assert list(actual.counts()) == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_slices_preserve_whole_texts_in_order_and_isolate_oversized_text():
    slices = list(iter_text_slices(pa.array(["a", None, "b" * 5000, "é"]), 1000))
    assert slices == [[b"a", b""], [b"b" * 5000], ["é".encode()]]


def test_prefix_scan_carries_running_totals_across_blocks(spark):
    arrays = [[], [5], [1] * 256, list(range(700))]
    df = spark.createDataFrame(
        pa.table({"numbers": pa.array(arrays, pa.list_(pa.int32()))})
    )
    totals = df.select(
        prefix_scan(F.col("numbers"), lambda left, right: left + right)
    ).collect()
    assert [row[0] for row in totals] == [
        [sum(a[:n]) for n in range(len(a) + 1)] for a in arrays
    ]
