"""Queries that run each operator with its production settings over a whole corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import quality
from fleetlake.llm.columns import text_or_empty
from fleetlake.llm.corpus import Corpus, in_fold
from fleetlake.llm.decontamination import find_contamination
from fleetlake.llm.language_model import fit_language_model, score_documents
from fleetlake.llm.languages import fit_prototypes, identify_languages
from fleetlake.llm.licenses import scan_licenses
from fleetlake.llm.minhash import MinHash
from fleetlake.llm.near_duplicates import find_near_duplicates
from fleetlake.llm.packing import split_into_pieces, pack_pieces
from fleetlake.llm.secret_scan import BASE_RULES, find_secrets
from fleetlake.llm.sharding import assign_shards
from fleetlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetlake.scratch import materialize

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    return find_near_duplicates(
        Corpus(spark, folder).documents, MinHash(shingle_words=4)
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strictest licence and all its matches as ``license:start:end``."""
    statements = F.transform(
        "matches", lambda match: F.concat_ws(":", match.license, match.start, match.end)
    )
    return scan_licenses(Corpus(spark, folder).documents).select(
        "doc_id",
        "license",
        "terms",
        "dice",
        F.size("matches").cast("bigint").alias("n_statements"),
        F.array_join(statements, ",").alias("statements"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-rule counts and digest."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(Corpus(spark, folder).documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    records = Corpus(spark, folder).documents.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )
    return assign_shards(records, F.col("size"), F.col("digest"), shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    corpus = Corpus(spark, folder)
    scores = score_toxicity(corpus.documents, train_toxicity_model(corpus))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(corpus: Corpus) -> ToxicityModel:
    """Train a toxicity classifier on the corpus, holding out a third of the labels for evaluation."""
    return fit_toxicity(corpus.documents, corpus.labels.filter(~_is_held_out()))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its minimal and standard policy results."""
    metrics = materialize(
        quality.compute_quality_metrics(Corpus(spark, folder).documents)
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        *leading_columns,
        (~quality.passes_policy(quality.MINIMAL)).alias("base_failed"),
        quality.passes_policy(quality.STANDARD).alias("kept"),
        F.lit(quality.STANDARD.version).alias("policy_version"),
        *(name for name in metrics.columns if name not in leading_columns),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's benchmark overlaps of ten or more words and the items matched."""
    corpus = Corpus(spark, folder)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of every document piece in 1,024-token training sequences."""
    pieces = split_into_pieces(Corpus(spark, folder).documents)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes fitted without the held-out quarter."""
    documents = Corpus(spark, folder).documents
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_prototypes(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models fitted without the held-out seventh."""
    documents = Corpus(spark, folder).documents
    held_out = in_fold(2, 7)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_held_out() -> Column:
    return in_fold(1, 3)
