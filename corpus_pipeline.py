"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory that holds
the labels and the benchmark. All stages except the last preserve their input columns. Null and
empty texts pass every filter unless the classifier rejects text with no words, and empty input
produces empty output. Rows with a null id are filtered on their text like any other row, but are
never treated as near-duplicates. Duplicate rows are reduced to one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.corpus import Corpus
from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.near_duplicates import drop_near_duplicates
from fleetlake.llm.packing import split_into_pieces, pack_pieces
from fleetlake.llm.queries import train_toxicity_model
from fleetlake.llm.secret_scan import MASK, redact_secrets
from fleetlake.llm.toxicity import drop_toxic
from fleetlake.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus and drop documents that score 0.7 or higher."""
    return drop_toxic(docs, train_toxicity_model(Corpus(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity over 5-word shingles, keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the redacted texts."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a 1,024-token sequence."""
    packed_pieces = pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )
    return packed_pieces.select(*packed_pieces.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet on shared storage."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
