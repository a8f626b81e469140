import itertools
import random
import re

import pytest

from fleetlake.llm.license_templates import TEMPLATES, LicenseTemplate
from fleetlake.llm.licenses import LicenseScanner, scan_licenses
from fleetlake.llm.queries import license_scan
from tests.llm import samples
from tests.llm.samples import make_documents, generate_text, collect_rows, sort_rows

LICENSE_BY_STATEMENT = {
    "All rights reserved.": "LicenseRef-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan(*texts, templates=TEMPLATES):
    return (
        LicenseScanner(templates, 0.8)
        .scan([text.encode() for text in texts])
        .to_pylist()
    )


def bigrams(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:]))


def dice(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def has_matching_passage(text):
    """Return whether any passage with valid boundaries has a Dice score >= 0.8 with a template."""
    lines = [re.findall("[a-z0-9]+", line.lower()) for line in text.split("\n")]
    line_boundaries = {0, *itertools.accumulate(map(len, lines))}
    text_bigrams = list(itertools.pairwise(itertools.chain(*lines)))
    for template in TEMPLATES:
        template_bigrams = bigrams(template.text)
        final_bigram = tuple(re.findall("[a-z0-9]+", template.text.lower())[-2:])
        if dice(template_bigrams & set(text_bigrams), template_bigrams) < 0.8:
            continue
        for first, last in itertools.combinations_with_replacement(
            range(len(text_bigrams)), 2
        ):
            passage_bigrams = set(text_bigrams[first : last + 1])
            is_complete = final_bigram in passage_bigrams or not template.ends_in_name
            is_valid_start = (
                first in line_boundaries or text_bigrams[first] in template_bigrams
            )
            is_valid_end = last + 2 in line_boundaries or (
                text_bigrams[last] in template_bigrams and is_complete
            )
            if (
                is_valid_start
                and is_valid_end
                and dice(passage_bigrams, template_bigrams) >= 0.8
            ):
                return True
    return False


def test_detects_all_sample_statements_and_ignores_unrelated_text(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row for row in collect_rows(license_scan(spark, sample_dir))
    }
    for row in samples.read_rows(sample_dir):
        declared_licenses = [
            name
            for line, name in LICENSE_BY_STATEMENT.items()
            if line in row["text"].split("\n")
        ]
        if declared_licenses or not re.search(
            "(?i)licens|released|rights", row["text"]
        ):
            assert results_by_id[row["doc_id"]]["license"] == next(
                iter(declared_licenses), None
            )


def test_strictest_license_takes_precedence_and_edge_cases_have_no_license(
    spark, tmp_path
):
    multi_license_text = "é😀\nRELEASED under the “MIT” Licence! All rights reserved"
    rows = make_documents([multi_license_text]) + samples.build_edge_case_documents()
    actual = collect_rows(license_scan(spark, samples.write_corpus(tmp_path, rows)))
    expected = [
        (
            0,
            "LicenseRef-Reserved",
            "reserved",
            1.0,
            2,
            "MIT:3:35,LicenseRef-Reserved:37:56",
        )
    ]
    expected += [(row["doc_id"], None, None, None, 0, "") for row in rows[1:]]
    assert sort_rows(actual, *actual[0]) == sort_rows(expected)


def test_distinguishes_similar_templates_embedded_in_text():
    texts = [
        f"{generate_text(1, 50)}\n{template.text}\n{generate_text(2, 50)}"
        for template in TEMPLATES
    ]
    actual = [
        [(match["license"], match["dice"]) for match in matches]
        for matches in scan(*texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_ignores_unknown_license_and_statement_split_across_documents():
    texts = "This work is licensed under the Foo License.", "All rights", "reserved"
    assert scan(*texts) == [[]] * 3


def test_detects_statements_inside_longer_sentences():
    texts = [
        "This software is released under the MIT License.",
        "Copyright 2020 Acme, all rights reserved.",
    ]
    actual = [
        text[match["start"] : match["end"]]
        for text, (match,) in zip(texts, scan(*texts))
    ]
    assert actual == ["released under the MIT License", "all rights reserved"]
    statements = [" ".join(re.findall(r"\w+", template.text)) for template in TEMPLATES]
    texts = [
        f"{generate_text(1, 50)} {statement} {generate_text(2, 50)}"
        for statement in statements
    ]
    actual = [
        [(match["license"], match["dice"]) for match in matches]
        for matches in scan(*texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_ignores_template_prefix_followed_by_unknown_name_or_version():
    texts = [
        "Note that this work is licensed under the Foo License and no other.",
        "It was licensed under the Apache License, Version 1.1 at that time.",
        "SPDX-License-Identifier: Zlib",
    ]
    assert scan(*texts) == [[]] * 3


def test_pruned_search_matches_brute_force():
    rng = random.Random(4)
    template_bigram_sets = [bigrams(template.text) for template in TEMPLATES]
    outcomes = set()
    for trial in range(300):
        words = re.findall(r"\w+", rng.choice(TEMPLATES).text)
        for noise in samples.words(trial, rng.randint(0, 1 + len(words) // 8)):
            words.insert(rng.randint(0, len(words)), noise)
        text = "".join(word + rng.choice("     \n") for word in words)
        lines = text.split("\n")
        passages = [
            " ".join(lines[a:b]) for b in range(len(lines) + 1) for a in range(b)
        ]
        best_score = max(
            dice(left, right)
            for left in map(bigrams, passages)
            for right in template_bigram_sets
        )
        (matches,) = scan(text)
        outcomes.add(bool(matches))
        assert bool(matches) == (best_score >= 0.8 or has_matching_passage(text))
        for match in matches:
            passage_bigrams = bigrams(text[match["start"] : match["end"]])
            assert match["dice"] in [
                dice(passage_bigrams, bigram_set) for bigram_set in template_bigram_sets
            ]
    assert outcomes == {False, True}


def test_accepts_custom_templates_and_rejects_empty_template_list(spark):
    custom_templates = [
        LicenseTemplate("House", "reserved", "For use within the company only")
    ]
    assert (
        scan("for use within the company only", templates=custom_templates)[0][0][
            "license"
        ]
        == "House"
    )
    with pytest.raises(ValueError):
        scan_licenses(samples.make_documents_df(spark, []), [])
