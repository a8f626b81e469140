"""Intermediate results written to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class StoragePath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here = False

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_size(self) -> int:
        """Return the size in bytes, or 0 if the path is not a file."""
        is_file = self._files.isFile(self._path)
        return self._files.getFileStatus(self._path).getLen() if is_file else 0

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def create_file(self) -> "StoragePath":
        self._made_here = self._files.createNewFile(self._path)
        return self

    def create_folder(self) -> "StoragePath":
        self._made_here = not self.exists() and self._files.mkdirs(self._path)
        return self

    def move_contents_to(self, target_dir: "StoragePath") -> None:
        """Move this directory's contents to ``target_dir``, skipping Spark's hidden markers."""
        for status in self._files.listStatus(self._path):
            name = status.getPath().getName()
            target = target_dir._path.suffix(f"/{name}")
            if not name.startswith(("_", ".")) and not self._files.rename(
                status.getPath(), target
            ):
                raise OSError(f"could not move {name} from {self} to {target_dir}")

    def discard(self) -> None:
        """Delete the path only if this instance created it."""
        if self._made_here:
            self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete the path on application exit, only if this instance created it."""
        if self._made_here:
            self._files.deleteOnExit(self._path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique directory under the checkpoint root that is deleted on application exit."""
    scratch_dir = StoragePath(
        spark, f"{get_checkpoint_root(spark)}/fleetlake-{uuid.uuid4().hex}"
    )
    scratch_dir.create_folder().discard_on_exit()
    return str(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage of a result reused by several branches or passes. Unlike an RDD
    checkpoint, a Parquet table supports column pruning and gives the planner accurate size
    statistics for broadcast decisions.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
