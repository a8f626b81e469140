"""Small test corpora and helpers. All texts, insults and credentials are synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "de": "sch ein ung ich ver ge keit ach ü ö ä ß tz pf zu ber lich au".split(),
    "ru": "ст но то на ен ов ни ра во ко ро ер по ре ос ал ли пр".split(),
}
INSULTS = ["blockhead", "nincompoop", "dunderpate", "lummox", "dunce"]

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """row rows size node bucket kept component sketch fingerprint score predicted matches
found spans block bit candidates words lines digest serial rank part shard slot group length offset
pool sums held_out toxic count position folded""".split()

_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def words(seed: object, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: object, count: int, lang: str = "en") -> str:
    return " ".join(words(seed, count, lang))


def append_insults(text: str, seed: object) -> str:
    return " ".join([text, *random.Random(str(seed)).sample(INSULTS, 3)])


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en"
) -> dict:
    """Build a ``documents`` row that also includes every column in ``CONFLICTING_COLUMNS``."""
    source, n_chars = (None, None) if text is None else ("web", len(text))
    base_row = dict(zip(_DOCUMENT_FIELDS, (doc_id, text, lang, source, n_chars)))
    return base_row | dict.fromkeys(CONFLICTING_COLUMNS, "x")


def make_documents(texts: list[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def build_edge_case_documents() -> list[dict]:
    """Build rows covering nulls, texts without words, a very long text and word, and duplicates."""
    duplicate_row = make_document(9006, generate_text("repeated", 40))
    return [
        make_document(9000, None, None),
        make_document(9001, ""),
        make_document(9002, " \t\r\n\x0b\x0c "),
        make_document(9003, "12 + 34 = 46 …"),
        make_document(9004, generate_text("long", 60_000).replace(" ed ", "\n")),
        make_document(
            9005,
            f"{'w' * 5000} É\N{NO-BREAK SPACE}é 𝒳😀\x00 {generate_text('wide', 25)}",
            None,
        ),
        duplicate_row,
        duplicate_row,
        make_document(-(2**63), generate_text("copy", 30)),
        make_document(2**63 - 1, generate_text("copy", 30)),
        make_document(None, generate_text("nameless", 30)),
    ]


def make_documents_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(_DOCUMENT_FIELDS | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())),
    )


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def write_corpus(
    corpus_dir: Path,
    documents: list[dict],
    labels: list[tuple] = (),
    benchmark: list[tuple] = (),
) -> str:
    """Write a Parquet corpus with its documents split across three files and return its path."""
    (corpus_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        path = corpus_dir / "documents.parquet" / f"{part}.parquet"
        pq.write_table(make_documents_table(documents[part::3]), path)
    for name, rows, fields in (
        ("labels", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        ("benchmark", benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sort_rows(rows: list[dict] | list[tuple], *columns: str) -> list:
    """Sort rows deterministically, projecting them to ``columns`` first if any are given."""
    projected = (
        [tuple(row[name] for name in columns) for row in rows] if columns else rows
    )
    return sorted(projected, key=repr)
