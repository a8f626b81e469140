"""Test each pipeline stage on a synthetic corpus, and the pipeline and all queries on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fleetlake.llm import __main__ as command_line
from fleetlake.llm.corpus import Corpus
from fleetlake.scratch import materialize
from tests.llm import samples
from tests.llm.samples import (
    make_document,
    append_insults,
    generate_text,
    collect_rows,
    sort_rows,
)

TOXIC_DOCS = [
    make_document(doc_id, append_insults(generate_text(doc_id, 60), doc_id))
    for doc_id in range(0, 300, 4)
]
CLEAN_DOCS = [
    make_document(doc_id, generate_text(doc_id, 60))
    for doc_id in range(300)
    if doc_id % 4
]
DUPLICATE_DOCS = [
    make_document(500, generate_text(1, 60)),
    make_document(501, generate_text(1, 60).upper() + " again"),
]
CONTAMINATED_DOCS = [
    make_document(502, f"{generate_text(502, 50)} {generate_text('item', 12)}"),
    make_document(None, generate_text("item", 10)),
]
# Fake credential for testing.
DOC_WITH_SECRET = make_document(503, f"{generate_text(503, 50)} password=notarealone.")
ALL_DOCS = [
    *TOXIC_DOCS,
    *CLEAN_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    DOC_WITH_SECRET,
    *samples.build_edge_case_documents(),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline stages in order and map each stage name to its input and output rows."""
    labels = [
        (row["doc_id"], int(row in TOXIC_DOCS)) for row in TOXIC_DOCS + CLEAN_DOCS
    ]
    benchmark = [(1, generate_text("item", 30))]
    corpus_dir = samples.write_corpus(
        tmp_path_factory.mktemp("corpus"), ALL_DOCS, labels, benchmark
    )
    documents_df = Corpus(spark, corpus_dir).documents
    before = ALL_DOCS
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        results[name] = before, (before := collect_rows(documents_df))
    return results


def exclude_rows(rows, rows_to_remove):
    rows = list(rows)
    for row in rows_to_remove:
        rows.remove(row)
    return rows


@pytest.mark.parametrize(
    ("stage", "planted"),
    [("toxicity", TOXIC_DOCS), ("decontamination", CONTAMINATED_DOCS)],
)
def test_filter_stage_drops_expected_rows_and_leaves_others_unchanged(
    stages, stage, planted
):
    before, after = stages[stage]
    assert sort_rows(after) == sort_rows(exclude_rows(before, planted))


def test_deduplication_keeps_one_row_per_cluster(stages):
    before, after = stages["near_duplicates"]
    edge_case_duplicates = {
        row["doc_id"]: row for row in before if row["doc_id"] in (9006, 2**63 - 1)
    }
    assert sort_rows(after) == sort_rows(
        exclude_rows(before, [*DUPLICATE_DOCS, *edge_case_duplicates.values()])
    )


def test_redacts_secret_and_recomputes_n_chars(stages):
    before, after = stages["secrets"]
    redacted = make_document(503, f"{generate_text(503, 50)} [REDACTED]")
    assert sort_rows(after) == sort_rows(
        [*exclude_rows(before, [DOC_WITH_SECRET]), redacted]
    )


def test_every_remaining_document_is_packed(stages):
    before, after = stages["packing"]
    first_pieces = [row for row in after if row["piece"] == 0]
    assert sort_rows(first_pieces, "doc_id") == sort_rows(before, "doc_id")


def test_pipeline_and_all_queries_return_no_rows_for_empty_corpus(spark, tmp_path):
    corpus_dir = samples.write_corpus(tmp_path, [])
    jobs = [corpus_pipeline.run, *command_line.QUERIES.values()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert (
            list(pool.map(lambda job: collect_rows(job(spark, corpus_dir)), jobs))
            == [[]] * 11
        )


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    corpus_dir = samples.write_corpus(
        tmp_path, [make_document(7, "All rights reserved.")]
    )
    command_line.main(
        [
            "license_scan",
            "--corpus",
            corpus_dir,
            "--output",
            f"{corpus_dir}/found.parquet",
        ]
    )
    assert sort_rows(samples.read_rows(corpus_dir, "found"), "doc_id", "terms") == [
        (7, "reserved")
    ]
