"""Access to the tables in a data folder."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from nightaudit import schemas
from nightaudit.schemas import TableSchema
from nightaudit.settings import SettingsError
from nightaudit.sources.folders import Folder, create_scratch_folder
from nightaudit.sources.tables import (
    BaseSnapshot,
    KeyedTable,
    ExternalParquet,
    SnapshotTable,
    Table,
)

_METADATA_FILE = "_store.json"
_CORE_SCHEMAS = (schemas.INVENTORY, schemas.HEADERS, schemas.SEGMENTS, schemas.REJECTS)
_CORE_FILES = [f"{schema.name}.parquet" for schema in _CORE_SCHEMAS]


@dataclass(frozen=True)
class Deliveries:
    """Raw input files as DataFrames. A field is None if there are no files of that kind."""

    inventory_files: DataFrame | None = None
    inventory_lines: DataFrame | None = None
    reservation_files: DataFrame | None = None

    def spread(self) -> Deliveries:
        """Repartition the reservation files if there are too few partitions to use all cores."""
        files_df = self.reservation_files
        if files_df is None:
            return self
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        if files_df.rdd.getNumPartitions() >= parallelism:
            return self
        return replace(
            self, reservation_files=files_df.repartition(parallelism, "file_id")
        )


class Store:
    """A data folder in one of two layouts.

    * A store initialized by :meth:`create`. Jobs write to it; unwritten tables read as empty.
    * An extract: one plain ``<table>.parquet`` per table, for example from a legacy system.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._is_extract = not self.folder.exists(_METADATA_FILE)
        metadata = (
            {}
            if self._is_extract
            else json.loads(self.folder.read_note(_METADATA_FILE))
        )
        self._history = (
            Store(spark, metadata["history"]) if "history" in metadata else None
        )
        self._history_through = metadata.get("history_through")

        self.ledger = self.table(schemas.FILE_LEDGER)
        self.repeats = self.table(schemas.FILE_REPEATS)
        self.inventory = self._core_table(schemas.INVENTORY, SnapshotTable)
        self.headers = self._core_table(schemas.HEADERS)
        self.segments = self._core_table(schemas.SEGMENTS)
        self.rejects = self._core_table(schemas.REJECTS)
        self.archived_headers, self.archived_segments = (
            Table(spark, self.folder, schema, ledger=self.ledger)
            for schema in (schemas.ARCHIVED_HEADERS, schemas.ARCHIVED_SEGMENTS)
        )
        self.inventory_files = self._input(schemas.INVENTORY_FILES)
        self.inventory_lines = self._input(schemas.INVENTORY_LINES)
        self.reservation_files = self._input(schemas.RESERVATION_FILES)
        self.report_requests = self._input(schemas.REPORT_REQUESTS)

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, history: str | None = None
    ) -> Store:
        """Initialize a store and its four core tables, preserving any existing data.

        ``history`` is a data folder whose core tables become the new store's base snapshots. They
        are referenced rather than copied, so that folder must remain available.
        """
        folder = Folder(spark, path)
        base_store = cls(spark, history) if history else None
        if not folder.exists(_METADATA_FILE):
            if any(map(folder.exists, _CORE_FILES)):
                raise SettingsError(
                    f"{path} holds an extract; name it as the history instead"
                )
            metadata = base_store._describe_as_history() if base_store else {}
            folder.write_note(_METADATA_FILE, json.dumps(metadata))
        store = cls(spark, path)
        if base_store and not (
            store._history and store._history.folder.path == base_store.folder.uri()
        ):
            raise SettingsError(
                f"the store in {path} was not set up to continue {history}"
            )
        for table in (*store.core_tables(), store.ledger):
            table.create()
        return store

    @classmethod
    def in_scratch(cls, spark: SparkSession, history: str | None = None) -> Store:
        """Create a temporary store for trial loads that leave ``history`` unchanged."""
        return cls.create(spark, create_scratch_folder(spark, "store"), history)

    def exists(self) -> bool:
        """Return whether the folder contains either a store or an extract."""
        return not self._is_extract or bool(self.folder.glob("*.parquet"))

    def table(self, schema: TableSchema) -> Table:
        """Return an append-only table in this store with the given schema."""
        return Table(self.spark, self.folder, schema)

    def keyed_table(self, schema: TableSchema) -> KeyedTable:
        """Return a table in this store that supports upserts."""
        return KeyedTable(self.spark, self.folder, schema)

    def core_tables(self) -> list[Table]:
        return [self.inventory, self.headers, self.segments, self.rejects]

    def reservation_tables(self) -> dict[str, Table]:
        return {
            "headers": self.headers,
            "segments": self.segments,
            "rejects": self.rejects,
        }

    def last_load(self) -> int:
        """Return the batch number of the last completed load, or 0 if there is none."""
        return self.ledger.last_batch() or 0

    def begin_batch(self) -> int:
        """Return the next batch number, rolling back any writes to it from an interrupted load."""
        batch_id = self.last_load() + 1
        for table in (
            *self.core_tables(),
            self.archived_headers,
            self.archived_segments,
        ):
            if table.has_batch(batch_id):
                table.append(table.schema.empty(self.spark), batch_id)
        return batch_id

    def bookings(
        self, through: int | None = None
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return headers, segments and inventory, the inputs to occupancy and revenue metrics."""
        through = self.last_load() if through is None else through
        return (
            self.headers.read(through),
            self.segments.read(through),
            self.inventory.read(through),
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this store."""
        return f"{self.folder.path}/checkpoints/{stream_name}"

    def _core_table(self, schema: TableSchema, table_cls: type[Table] = Table) -> Table:
        return table_cls(
            self.spark, self.folder, schema, self._base(schema), self.ledger
        )

    def _input(self, schema: TableSchema) -> Table:
        return Table(self.spark, self.folder, schema, self._base(schema))

    def _base(self, schema: TableSchema) -> BaseSnapshot | None:
        if self._is_extract:
            path = f"{self.folder.path}/{schema.name}.parquet"
            return BaseSnapshot(ExternalParquet(self.spark, path, schema))
        if self._history and schema in _CORE_SCHEMAS:
            return BaseSnapshot(
                self._history.core_tables()[_CORE_SCHEMAS.index(schema)],
                self._history_through,
            )
        return None

    def _describe_as_history(self) -> dict:
        if self._is_extract and not all(map(self.folder.exists, _CORE_FILES)):
            raise SettingsError(
                f"{self.folder.path} is neither a store nor a complete extract"
            )
        return {"history": self.folder.uri(), "history_through": self.last_load()}
