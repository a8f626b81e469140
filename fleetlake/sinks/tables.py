"""Catalog tables with a common write API for file-based and lakehouse formats."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.errors import SetupError
from fleetlake.scratch import StoragePath, create_scratch_dir

FILE_FORMATS = ("parquet", "orc")
DEFAULT_PROPERTIES = {"write.format.default": "parquet"}


@dataclass(frozen=True)
class Table:
    """A catalog table named ``[catalog.]namespace.table``.

    A file-based table is external: its data is stored at ``location`` and persists independently
    of the catalog. Any other ``format``, such as ``iceberg`` or ``delta``, is treated as
    transactional and may use a catalog-managed location. ``properties`` are merged over the
    defaults and applied whenever the table is created or replaced.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    format: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if "." not in self.name:
            raise SetupError(f"table name {self.name!r} needs a namespace")
        if not self.transactional and not self.location:
            raise SetupError(f"the {self.format} table {self.name} needs a location")

    @property
    def transactional(self) -> bool:
        return self.format not in FILE_FORMATS

    def read(self) -> DataFrame:
        """Read the table's current contents, including writes from other sessions."""
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name)
        if not self._was_written():
            raise SetupError(
                f"there is no table {self.name} yet; run the job that keeps it first"
            )
        return self.spark.read.load(self.location, self.format)

    def has_rows(self) -> bool:
        """Return whether the table exists and is not empty."""
        return self._was_written() and not self.read().isEmpty()

    def stream(self) -> DataFrame:
        """Stream an append-only table, starting with its existing rows."""
        if self.transactional:
            return self.spark.readStream.table(self.name)
        return self.spark.readStream.load(
            self.location, self.format, self.read().schema
        )

    def create_namespace(self) -> None:
        namespace = self.name.rpartition(".")[0]
        parent = self.location and self._qualified_location().rpartition("/")[0]
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} {_location_clause(parent)}"
        )

    def create(self, schema: str, partition: str | None = None) -> None:
        """Create the namespace and table if they do not exist, preserving any existing data."""
        self.create_namespace()
        partition_clause = f"PARTITIONED BY ({partition})" if partition else ""
        location_clause = _location_clause(self.location and self._qualified_location())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING {self.format} "
            f"{partition_clause} {location_clause} {self._properties_clause()}"
        )
        if self.transactional:
            return
        if StoragePath(self.spark, f"{self.location}/_temporary").exists():
            # A killed append leaves completed task output that the next job commit also publishes.
            # Trigger that commit with an empty append before anything checks for missing rows.
            self.append(self.spark.table(self.name).limit(0))
        if partition:
            self.spark.catalog.recoverPartitions(self.name)

    def replace(self, df: DataFrame, partition: str | None = None) -> None:
        """Create or replace the table and its schema, keeping old data until ``df`` is written."""
        self.create_namespace()
        if self.transactional:
            writer = df.writeTo(self.name).using(self.format)
            location_props = (
                {"location": self._qualified_location()} if self.location else {}
            )
            for key, value in {
                **DEFAULT_PROPERTIES,
                **self.properties,
                **location_props,
            }.items():
                writer = writer.tableProperty(key, value)
            (
                writer.partitionedBy(F.col(partition)) if partition else writer
            ).createOrReplace()
            return
        self._check_not_read_by(df)
        with self._written_aside(df, partition):
            options = {
                "path": self._qualified_location(),
                "partitionOverwriteMode": "static",
            }
            empty_writer = self._no_rows(df.schema).write
            empty_writer.saveAsTable(
                self.name, self.format, "overwrite", partition, **options
            )
        self.spark.sql(f"ALTER TABLE {self.name} SET {self._properties_clause()}")

    def append(self, df: DataFrame) -> None:
        self._aligned(df).write.insertInto(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the contents of an unpartitioned table, keeping its declared schema."""
        df = self._aligned(df)
        if self.transactional:
            df.write.insertInto(self.name, overwrite=True)
            return
        with self._written_aside(df):
            self._no_rows(df.schema).write.insertInto(self.name, overwrite=True)

    def overwrite_partitions(
        self, df: DataFrame, partition: str, values: Sequence[str] | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df``.

        Pass the partition values as ``values`` to avoid partition discovery over the whole table.
        """
        if values is not None and not values:
            return
        if self.transactional:
            self._aligned(df).writeTo(self.name).overwritePartitions()
            return
        # insertInto uses the session's overwrite mode, where "static" would truncate the table.
        writer = self._aligned(df).write.option("partitionOverwriteMode", "dynamic")
        writer.save(self.location, self.format, "overwrite", partition)
        if values is None:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            specs = " ".join(
                f"PARTITION ({partition} = {_quote_sql_string(value)})"
                for value in values
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def empty_partition(self, partition: str, value: str) -> None:
        """Truncate one partition, which ``overwrite_partitions`` cannot do."""
        schema = self.spark.table(self.name).drop(partition).schema
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition} = {_quote_sql_string(value)}) "
            "SELECT * FROM {nothing}",
            nothing=self._no_rows(schema),
        )

    @contextmanager
    def _written_aside(
        self, df: DataFrame, partition: str | None = None
    ) -> Iterator[None]:
        """Stage ``df``, yield for the caller to truncate the table, then move the staged files in.

        Spark's native file overwrite clears the directory before computing any rows. Once
        truncation starts, the staged files may be the only copy of the data, so they are kept on
        failure and their path is added to the exception.
        """
        parent, _, name = self._qualified_location().rpartition("/")
        staging = StoragePath(
            self.spark, f"{parent}/{name}-new-{uuid.uuid4().hex}"
        ).create_folder()
        try:
            df.write.save(str(staging), self.format, "append", partition)
        except BaseException:
            staging.discard()
            raise
        try:
            yield
            staging.move_contents_to(
                StoragePath(self.spark, self._qualified_location())
            )
        except Exception as error:
            error.add_note(
                f"the new rows that {self.name} still lacks are in {staging}"
            )
            raise
        staging.discard()
        if partition:
            self.spark.catalog.recoverPartitions(self.name)

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)

    def _properties_clause(self) -> str:
        properties = {**DEFAULT_PROPERTIES, **self.properties}
        pairs = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in properties.items()
        )
        return f"TBLPROPERTIES ({pairs})"

    def _was_written(self) -> bool:
        if self.transactional:
            return self.spark.catalog.tableExists(self.name)
        return bool(StoragePath(self.spark, f"{self.location}/[!_.]*").matches())

    def _check_not_read_by(self, df: DataFrame) -> None:
        """Raise if ``df`` reads this table: retrying an interrupted swap needs an intact source."""
        if not self._was_written():
            return
        table_dir = _strip_scheme(self._qualified_location()) + "/"
        if any(
            _strip_scheme(unquote(file)).startswith(table_dir)
            for file in df.inputFiles()
        ):
            raise SetupError(
                f"{self.name} cannot be replaced by rows that are read from it"
            )

    def _aligned(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.spark.table(self.name).schema)

    def _qualified_location(self) -> str:
        return str(StoragePath(self.spark, self.location).create_folder())


@dataclass(frozen=True)
class Warehouse:
    """Tables and streaming checkpoints under one root directory.

    ``prefix`` is prepended to every table name: ``"lake."`` puts the tables in catalog ``lake``.
    ``properties`` apply to every table.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    prefix: str = ""
    properties: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared scratch storage for a run's temporary tables."""
        return cls(
            spark, create_scratch_dir(spark), prefix=f"tmp_{uuid.uuid4().hex[:12]}_"
        )

    def table(self, name: str) -> Table:
        """Return the table ``namespace.table``, stored at ``root/namespace/table`` if file-based."""
        location = (
            f"{self.root}/{name.replace('.', '/')}"
            if self.format in FILE_FORMATS
            else None
        )
        return Table(
            self.spark, self.prefix + name, location, self.format, self.properties
        )

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root}/_checkpoints/{job_name}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in schema
        )
    )


def cluster_for_write(
    df: DataFrame, partition: str, *sort_columns: Column | str
) -> DataFrame:
    """Rebalance and sort ``df`` to write few, sorted files. Large partitions are still split."""
    return df.hint("rebalance", partition).sortWithinPartitions(
        partition, *sort_columns
    )


def collect_partition_values(df: DataFrame, partition: str) -> list[str]:
    """Collect the sorted, distinct partition values: one short string per day or hour."""
    return df.agg(F.sort_array(F.collect_set(partition)).cast("array<string>")).first()[
        0
    ]


def partition_filter(df: DataFrame, partition: str, values: Sequence[str]) -> Column:
    """Build a partition-pruning predicate on ``df`` from ``collect_partition_values`` output."""
    dtype = df.schema[partition].dataType.simpleString()
    literals = ", ".join(
        f"CAST({_quote_sql_string(value)} AS {dtype})" for value in values
    )
    return F.expr(f"{partition} IN ({literals})") if values else F.lit(False)


def _strip_scheme(uri: str) -> str:
    return uri.partition(":")[2].lstrip("/")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(path: str | None) -> str:
    return f"LOCATION {_quote_sql_string(path)}" if path else ""
