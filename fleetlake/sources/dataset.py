"""The five input tables for reports, read from a Parquet directory or a warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlake import names, schemas
from fleetlake.operators.live import last_written
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source
from fleetlake.sources.parquet import ParquetSource, TopicArchive

Location = str | Warehouse


@dataclass(frozen=True)
class Dataset:
    """A fleet's data: the warehouse tables maintained by the jobs, or an export of them.

    An export is a directory with a ``<name>.parquet`` file or subdirectory for each table below.
    """

    spark: SparkSession
    location: Location

    @property
    def topic(self) -> TopicArchive | Table:
        """``bus_raw_events``: raw topic records. In a warehouse, this is the bronze table."""
        if isinstance(self.location, Warehouse):
            return self.location.table(names.BRONZE)
        return TopicArchive(self.spark, self._path(names.BRONZE))

    @property
    def silver(self) -> Source:
        """``bus_events``: the typed event history, where retries appear as exact duplicates."""
        return self._source(names.SILVER, schemas.SILVER_EVENT_SCHEMA)

    @property
    def status_snapshot(self) -> Source:
        """``bus_realtime_status``: the serving table as written by previous runs."""
        source = self._source(names.STATUS, schemas.STATUS_SCHEMA)
        return _CurrentStatus(source) if isinstance(source, Table) else source

    @property
    def records(self) -> DataFrame:
        return self.topic.read()

    @property
    def events(self) -> DataFrame:
        return self.silver.read()

    @property
    def status(self) -> DataFrame:
        return self.status_snapshot.read()

    @property
    def stations(self) -> DataFrame:
        """``stations``: the active station list."""
        return self._source(names.STATIONS, schemas.STATION_SCHEMA).read()

    @property
    def drafts(self) -> Source:
        """``route_documents``: saved drafts of the station list."""
        return self._source(names.ROUTE_DOCUMENTS, schemas.ROUTE_DOCUMENT_SCHEMA)

    @property
    def route_documents(self) -> DataFrame:
        return self.drafts.read()

    def _source(self, table_name: str, schema: str) -> Source:
        if isinstance(self.location, Warehouse):
            return self.location.table(table_name)
        return ParquetSource(self.spark, self._path(table_name), schema)

    def _path(self, table_name: str) -> str:
        return f"{self.location}/{table_name.rpartition('.')[2]}.parquet"


@dataclass(frozen=True)
class _CurrentStatus:
    """A view of the live status table, deduplicated to the latest version of each row."""

    table: Table

    def read(self) -> DataFrame:
        df = self.table.read()
        latest = last_written(df) if "msg_offset" in df.columns else df
        return latest.select(*schemas.STATUS_COLUMNS)
