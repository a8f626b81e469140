"""Corpus table readers and hash-based assignment of documents to folds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.parquet import repartition_small_file


@dataclass(frozen=True)
class Corpus:
    """A corpus directory with one ``<name>.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return repartition_small_file(
            self._table("documents"), self._path("documents"), "doc_id"
        )

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of the documents: ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._table("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must not leak into the training data."""
        return self._table("benchmark")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds == fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
