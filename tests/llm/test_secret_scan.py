"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import trigrams
from fleetlake.llm.queries import secret_scan
from fleetlake.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets
from fleetlake.scratch import materialize
from tests.compare import get_physical_plan
from tests.llm import samples
from tests.llm.samples import (
    make_document,
    make_documents_df,
    make_documents,
    collect_rows,
    sort_rows,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
BASE_RULE_SPECS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
EXTRA_RULE_SPECS = [
    (rule.kind, f"(?a){rule.pattern}", 0, 1) for rule in RULES[len(BASE_RULE_SPECS) :]
]

TEXTS = [
    '😀é PassWord\' : "abcdefgh" and apikey=1234567, API_KEY =12345678',
    "token: secret: abcdefghij",
    "to\N{KELVIN SIGN}en=abcdefghij",
    f"AKIA{'A' * 11} AKIA{'B' * 12}AKIA {'f' * 31} {'0' * 32}",
    f'token = "{"ab" * 20}" ends\npasswd=AKIA{"7" * 16}!',
    f"ghp_{'a' * 36} xoxb-{'1' * 12} sk_live_{'z' * 24} AIza{'q' * 35} Bearer {'Q' * 30}",
    f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} ftp://nobody:nothing@example.invalid",
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
    " é ".join(f"secret={number:08}" for number in range(1500)),
]


def find_secret_spans(text, rules):
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def compute_expected_findings(row):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    base_spans = find_secret_spans(row["text"], BASE_RULE_SPECS)
    counts = [
        sum(span[1] == rule_index for span in base_spans)
        for rule_index in range(len(BASE_RULE_SPECS))
    ]
    digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
    return (
        row["doc_id"],
        *counts,
        digest,
        format_spans(
            find_secret_spans(row["text"], BASE_RULE_SPECS + EXTRA_RULE_SPECS)
        ),
    )


def matches_query(query, text):
    results = (
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(results) if query.needs_all else any(results)


def test_matches_full_scan_on_sample_edge_case_and_random_rows(
    spark, sample_dir, tmp_path
):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_key",
        "=",
        ": ",
        "'",
        " ",
        "é",
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
    ]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    rows = (
        make_documents(TEXTS + random_texts)
        + samples.build_edge_case_documents()
        + [make_document(None, TEXTS[0])]
    )
    rows += samples.read_rows(sample_dir)
    result_df = secret_scan(spark, samples.write_corpus(tmp_path, rows))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    actual = collect_rows(result_df)
    assert sort_rows(actual, *result_df.columns) == sort_rows(
        [compute_expected_findings(row) for row in rows]
    )
    assert all(any(f"{rule.kind}:" in row["spans"] for row in actual) for rule in RULES)


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    rows = make_documents(
        [TEXTS[4], "😀" * 1020 + " token=abcdefgh " + "\n" * 1012, TEXTS[-1]]
    )
    rows += samples.build_edge_case_documents()
    expected = [dict(row) for row in rows]
    masked_texts = (
        '#" ends\n#!',
        "😀" * 1020 + " # " + "\n" * 1012,
        " é ".join("#" * 1500),
    )
    for row, text in zip(expected, masked_texts):
        row["text"] = text
    redacted_df = redact_secrets(make_documents_df(spark, rows), BASE_RULES, mask="#")
    assert sort_rows(collect_rows(redacted_df)) == sort_rows(expected)


def test_indexed_rules_scan_only_candidates_and_unindexed_rules_scan_all_rows(spark):
    documents_df = make_documents_df(
        spark, make_documents([TEXTS[3], "a kia is no key", TEXTS[3]])
    )
    index_df = materialize(trigrams.build_index(documents_df.where("doc_id < 2")))
    query = trigrams.build_trigram_query("AKIA[A-Z]+")
    assert collect_rows(trigrams.search_index(index_df, [query])) == [
        {"block": 0, "candidates": [0b1]}
    ]
    findings_df = find_secrets(documents_df, BASE_RULES, index_df).select(
        "doc_id", "spans.kind"
    )
    assert dict(findings_df.collect()) == {0: ["access", "hex"], 1: [], 2: ["hex"]}


@pytest.mark.parametrize(
    ("pattern", "wanted"),
    [
        ("AKIA[A-Z]+", {"aki", "kia"}),
        ("ab(c|d)e", {"abc", "bce", "abd", "bde"}),
        ("abc.*(def)+(ghi)*", {"abc", "def"}),
        ("[0-9a-f]{32}", None),
        ("abc|d", None),
        ("(abc)?", None),
        ("a[^b]c", None),
        (r"abc\p{L}", None),
    ],
)
def test_query_contains_only_required_trigrams(pattern, wanted):
    query = trigrams.build_trigram_query(pattern)
    assert (query and query.trigrams()) == wanted


@settings(deadline=None, max_examples=300)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    atoms = [
        "ab",
        "C",
        "[de]",
        "[^f]",
        "g?",
        "(hi|jkl)",
        "(mno)+",
        "p{2,3}",
        ".",
        "(qrs|)",
        "é",
    ]
    pattern = "".join(
        data.draw(st.lists(st.sampled_from(atoms), min_size=1, max_size=6))
    )
    query = trigrams.build_trigram_query(pattern)
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet="abCdefghijklmnopqrsé")
    )
    assert query is None or matches_query(query, text.lower())
