"""Parquet tables written atomically in numbered batches.

Each write goes to its own folder, ``<batch>-<kind>-<attempt>``, and is committed by a marker of the
same name in the table's ``commits`` folder. Failed writes are therefore never visible, a retried
batch supersedes its previous attempt, and running queries never lose files. Data is never moved or
deleted, which also suits object stores. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.operators.groups import top_n_per_key
from nightaudit.schemas import TableSchema
from nightaudit.session import PYTHON_BATCH_BYTES, register_pickle_by_value
from nightaudit.sources.documents import open_folder
from nightaudit.sources.folders import Folder

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
Months = list[date] | None

# This library's hashes include the update time, so duplicates fall in the same month. Legacy hashes
# have no such guarantee. The month is stored as a date to enable Parquet data skipping.
UPDATE_MONTH_EXPR = "if(file_id is null, null, trunc(date(updated_at), 'month'))"
_PARTITION_COLUMN = "update_month"

_COMMITS_FOLDER = "commits"
_EMPTY_MARKER = "_EMPTY"
# A batch is an append or a full overwrite. A snapshot as of that batch may be written later.
_KIND_APPEND = "added"
_KIND_SNAPSHOT = "whole"
_KIND_OVERWRITE = "overwritten"


class _WriteAttempt(NamedTuple):
    batch: int
    kind: str
    attempt: int

    @classmethod
    def from_marker(cls, path: str) -> _WriteAttempt:
        batch_id, kind, attempt = path.rpartition("/")[2].split("-")
        return cls(int(batch_id), kind, int(attempt))

    def __str__(self) -> str:
        return f"{self.batch:08d}-{self.kind}-{self.attempt}"


def _latest_committed_attempts(
    markers: Iterable[str], through: int | None
) -> list[_WriteAttempt]:
    """Return the latest committed attempt for each batch and each snapshot, in batch order."""
    writes = map(_WriteAttempt.from_marker, markers)
    sorted_writes = sorted(
        writes,
        key=lambda write: (write.batch, write.kind == _KIND_SNAPSHOT, write.attempt),
    )
    latest_writes = {
        (write.batch, write.kind == _KIND_SNAPSHOT): write for write in sorted_writes
    }
    return [
        write
        for write in latest_writes.values()
        if through is None or write.batch <= through
    ]


def _list_visible_names(folder: str) -> list[str]:
    filesystem, path = open_folder(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=path.endswith(_COMMITS_FOLDER))
    )
    return [
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith((".", "_"))
    ]


def _list_batch_files(
    table_uri: str, ledger_uri: str, through: int | None, marker_batches: Batches
) -> Batches:
    """Resolve commit markers to data files. Snapshots and overwrites supersede earlier batches."""
    markers = (
        _WriteAttempt.from_marker(name)
        for batch in marker_batches
        for name in batch[0].to_pylist()
    )
    batch_ids = {
        marker.batch
        for marker in markers
        if marker.kind != _KIND_SNAPSHOT or marker.batch == 0
    }
    if not batch_ids:
        return
    if through is None:
        through = max(
            map(
                _WriteAttempt.from_marker,
                _list_visible_names(f"{ledger_uri}/{_COMMITS_FOLDER}"),
            )
        ).batch
    selected_writes = []
    for write in _latest_committed_attempts(
        _list_visible_names(f"{table_uri}/{_COMMITS_FOLDER}"), through
    ):
        if write.kind != _KIND_APPEND and write.batch >= min(batch_ids):
            selected_writes = [write]
        elif write.batch in batch_ids:
            selected_writes.append(write)
    folders = (f"{table_uri}/{write}" for write in selected_writes)
    file_uris = [
        f"{folder}/{name}" for folder in folders for name in _list_visible_names(folder)
    ]
    yield pa.record_batch({"file": pa.array(file_uris, pa.string())})


def _read_record_batches(
    file_batches: Batches, columns: Sequence[str] | None = None
) -> Batches:
    """Read Parquet files in batches sized by average row size, as a row can be a whole document."""
    for uri in (uri for batch in file_batches for uri in batch["file"].to_pylist()):
        filesystem, path = open_folder(uri)
        with pq.ParquetFile(
            path,
            filesystem=filesystem,
            buffer_size=PYTHON_BATCH_BYTES,
            pre_buffer=False,
        ) as file:
            for row_group in range(file.num_row_groups):
                metadata = file.metadata.row_group(row_group)
                rows_per_batch = (
                    PYTHON_BATCH_BYTES
                    * metadata.num_rows
                    // max(metadata.total_byte_size, 1)
                )
                yield from file.iter_batches(
                    min(max(rows_per_batch, 1), 8192), [row_group], columns
                )


def _scan(
    spark: SparkSession, schema: TableSchema, paths: list[str], months: Months = None
) -> DataFrame:
    if not paths:
        return schema.empty(spark)
    if months is None:
        return spark.read.schema(schema.ddl).parquet(*paths)
    df = spark.read.schema(f"{schema.ddl}, {_PARTITION_COLUMN} date").parquet(*paths)
    return df.filter(
        F.isnull(_PARTITION_COLUMN) | F.col(_PARTITION_COLUMN).isin(months)
    ).drop(_PARTITION_COLUMN)


class ExternalParquet:
    """A Parquet file or folder written by an external system."""

    def __init__(self, spark: SparkSession, path: str, schema: TableSchema) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self, through: int | None = None, months: Months = None) -> DataFrame:
        return _scan(self._spark, self._schema, [self._path])

    def read_stream(
        self,
        through: int | None = None,
        *,
        columns: Sequence[str] | None = None,
        **options: str,
    ) -> DataFrame:
        # The streaming file source only accepts a single file as a glob pattern.
        pattern = f"{self._path[:-1]}[{self._path[-1]}]"
        df = (
            self._spark.readStream.schema(self._schema.ddl)
            .options(**options)
            .parquet(pattern)
        )
        return df.select(*columns) if columns else df


class BaseSnapshot(NamedTuple):
    """Existing data used as a table's initial contents. It is read in place and never modified."""

    rows: ExternalParquet | Table
    through: int | None = None


class Table:
    """An append-only table stored at ``<parent>/<name>``.

    If a ``ledger`` is given, a batch is only visible to :meth:`read` once the ledger has reached
    that batch too. Tables that share a ledger are therefore updated atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: Folder,
        schema: TableSchema,
        base: BaseSnapshot | None = None,
        ledger: Table | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.path = f"{parent.path}/{schema.name}"
        self._parent = parent
        self._base = base
        self._ledger = ledger

    def create(self, df: DataFrame | None = None, batch_id: int = 0) -> None:
        """Create the table if it does not exist, optionally with initial rows."""
        if self._base or self.last_batch() is not None:
            return
        if df is None:
            write = self._next_attempt(batch_id, _KIND_SNAPSHOT)
            Folder(self.spark, self._folder(write)).create()
        else:
            write = self._write(self.schema.conform(df), batch_id, _KIND_SNAPSHOT)
        self._commit(write)

    def last_batch(self) -> int | None:
        """Return the highest committed batch number, or None if there are no commits."""
        return max((write.batch for write in self._committed()), default=None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether an append or overwrite was committed for this batch."""
        return any(
            write.batch == batch_id and write.kind != _KIND_SNAPSHOT
            for write in self._committed()
        )

    def replaced_after(self, batch_id: int) -> bool:
        """Return whether a later write superseded this batch, so its files may no longer exist."""
        return any(
            write.kind != _KIND_APPEND and write.batch > batch_id
            for write in self._committed()
        )

    def read(self, through: int | None = None, months: Months = None) -> DataFrame:
        """Read the current table, or its state as of batch ``through``.

        If ``months`` is given, skip rows whose :data:`UPDATE_MONTH_EXPR` is any other month.
        """
        return self._contents(*self._parts(through), months)

    def read_batches(self, start_batch: int, end_batch: int | None = None) -> DataFrame:
        """Read the rows appended in ``start_batch``, optionally through ``end_batch`` inclusive."""
        writes = self._committed(start_batch if end_batch is None else end_batch)
        return self._rows_of(
            [w for w in writes if w.kind == _KIND_APPEND and w.batch >= start_batch]
        )

    def read_stream(
        self,
        through: int | None = None,
        batches_per_trigger: int = 64,
        *,
        columns: Sequence[str] | None = None,
        **options: str,
    ) -> DataFrame:
        """Stream the existing rows, then each new batch as it becomes visible to :meth:`read`.

        Spark's file source tracks the ledger's commit markers, and tasks read the corresponding
        data files. A stream that lags behind a compaction reads the compacted snapshot, so rows may
        be redelivered. Options such as ``maxBytesPerTrigger`` apply to an external Parquet base.
        Pass ``columns`` for column pruning; a downstream ``select`` is not pushed down.
        """
        output_schema = self.schema.empty(self.spark).select(*(columns or ["*"])).schema
        table_uri, ledger_uri = (
            Folder(self.spark, table.path).uri()
            for table in (self, self._ledger or self)
        )
        # Use a glob pattern so the folder does not have to exist yet.
        markers_df = self.spark.readStream.option(
            "maxFilesPerTrigger", batches_per_trigger
        ).text(f"{ledger_uri}/{_COMMITS_FOLDER}*")
        stream_df = (
            markers_df.select("_metadata.file_name")
            .coalesce(1)
            .mapInArrow(
                lambda batches: _list_batch_files(
                    table_uri, ledger_uri, through, batches
                ),
                "file string",
            )
            .repartition("file")
            .mapInArrow(
                lambda batches: _read_record_batches(batches, columns), output_schema
            )
        )
        if not self._base:
            return stream_df
        base_df = self._base.rows.read_stream(
            self._base.through, columns=columns, **options
        )
        return base_df.union(stream_df)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows as the given batch, superseding any previous attempt at that batch."""
        self._commit(self._write(self.schema.conform(df), batch_id, _KIND_APPEND))

    def overwrite(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table as of a batch, even with no rows, superseding previous attempts."""
        self._commit(self._write(self.schema.conform(df), batch_id, _KIND_OVERWRITE))

    def replace(self, df: DataFrame, through: int | None = None) -> None:
        """Write a snapshot that replaces all batches up to ``through`` (default: the latest).

        ``df`` may be derived from this table. If it is empty, the table is left unchanged.
        """
        batch_id = (
            ((self._ledger or self).last_batch() or 0) if through is None else through
        )
        write = self._write(self.schema.conform(df), batch_id, _KIND_SNAPSHOT)
        if not self._rows_of([write]).isEmpty():
            self._commit(write)

    def unused_folders(self) -> list[str]:
        """List folders of failed or superseded writes. Only delete them while no job is running."""
        visible_parts = self._parts(None)
        committed_parts = self._parts(self.last_batch())
        used_folders = {
            self._folder(write)
            for writes in (*visible_parts, *committed_parts)
            for write in writes
        }
        names = self._parent.glob(f"{self.schema.name}/*-*-*")
        return sorted({f"{self._parent.path}/{name}" for name in names} - used_folders)

    def _folder(self, write: _WriteAttempt) -> str:
        return f"{self.path}/{write}"

    def _committed(self, through: int | None = None) -> list[_WriteAttempt]:
        return _latest_committed_attempts(
            self._parent.glob(f"{self.schema.name}/{_COMMITS_FOLDER}/[0-9]*"), through
        )

    def _parts(
        self, through: int | None
    ) -> tuple[list[_WriteAttempt], list[_WriteAttempt]]:
        """Return the latest snapshot or overwrite, if any, and the subsequent appends."""
        if through is None and self._ledger:
            through = self._ledger.last_batch() or 0
        snapshot, appends = [], []
        for write in self._committed(through):
            if write.kind != _KIND_APPEND:
                snapshot, appends = [write], []
            else:
                appends.append(write)
        return snapshot, appends

    def _rows_of(
        self, writes: list[_WriteAttempt], schema: TableSchema | None = None
    ) -> DataFrame:
        return _scan(
            self.spark, schema or self.schema, [self._folder(write) for write in writes]
        )

    def _contents(
        self,
        snapshot: list[_WriteAttempt],
        appends: list[_WriteAttempt],
        months: Months = None,
    ) -> DataFrame:
        table_df = _scan(
            self.spark, self.schema, list(map(self._folder, snapshot + appends)), months
        )
        if snapshot or not self._base:
            return table_df
        base_df = self._base.rows.read(self._base.through, months)
        return base_df.union(table_df) if appends else base_df

    def _next_attempt(self, batch_id: int, kind: str) -> _WriteAttempt:
        attempt_paths = self._parent.glob(
            f"{self.schema.name}/{{,{_COMMITS_FOLDER}/}}{batch_id:08d}-*"
        )
        attempt = (
            max(
                (_WriteAttempt.from_marker(path).attempt for path in attempt_paths),
                default=0,
            )
            + 1
        )
        return _WriteAttempt(batch_id, kind, attempt)

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> _WriteAttempt:
        write = self._next_attempt(batch_id, kind)
        if {"file_id", "updated_at"} <= self.schema.columns.keys():
            df = df.withColumn(_PARTITION_COLUMN, F.expr(UPDATE_MONTH_EXPR))
        if "hotel_id" in self.schema.columns:
            # Sort so single-hotel reports can skip most of each file using Parquet page statistics.
            df = df.sortWithinPartitions("hotel_id")
        writer = df.write.option("parquet.block.size", self.schema.row_group_bytes)
        writer.parquet(self._folder(write))
        return write

    def _note(self, write: _WriteAttempt, name: str) -> str:
        return f"{self.schema.name}/{write}/{name}"

    def _commit(self, write: _WriteAttempt) -> None:
        self._parent.write_note(
            f"{self.schema.name}/{_COMMITS_FOLDER}/{write}", "committed"
        )


class SnapshotTable(Table):
    """A table in which each non-empty append deactivates all previous rows.

    ``is_active`` is set to false at read time, so deactivating and appending take a single write,
    and queries for active rows never scan historical batches.
    """

    def read(self, through: int | None = None, months: Months = None) -> DataFrame:
        snapshot, appends = self._parts(through)
        while appends and self._parent.exists(self._note(appends[-1], _EMPTY_MARKER)):
            appends.pop()
        history_df = self._contents(snapshot, appends[:-1])
        if not appends:
            return history_df
        return history_df.withColumn("is_active", F.lit(False)).union(
            self._rows_of(appends[-1:])
        )

    def _commit(self, write: _WriteAttempt) -> None:
        if write.kind == _KIND_APPEND and self._rows_of([write]).isEmpty():
            self._parent.write_note(self._note(write, _EMPTY_MARKER))
        super()._commit(write)


class KeyedTable(Table):
    """A merge-on-read table with one row per ``schema.key``, supporting upserts and deletes.

    A merge writes only the changed rows. Reads apply these changes to the latest snapshot, and the
    table is compacted after every ``merges_per_rewrite`` merges.
    """

    merges_per_rewrite = 16

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must have unique keys. Rows with ``is_deleted`` set delete their key."""
        if "is_deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("is_deleted", F.lit(False))
        changelog_df = self._change_schema().conform(
            changes_df.withColumn("merged_in", F.lit(batch_id))
        )
        self._commit(self._write(changelog_df, batch_id, _KIND_APPEND))
        if len(self._parts(batch_id - 1)[1]) >= self.merges_per_rewrite:
            self.replace(self.read(batch_id - 1), batch_id - 1)

    def read(self, through: int | None = None, months: Months = None) -> DataFrame:
        snapshot, merges = self._parts(through)
        if not merges:
            return self._rows_of(snapshot)
        key_columns = list(self.schema.key)
        changelog_df = self._rows_of(merges, self._change_schema())
        upserts_df = top_n_per_key(
            changelog_df, key_columns, [F.desc("merged_in")]
        ).filter("not is_deleted")
        unchanged_df = self._rows_of(snapshot).join(
            changelog_df, key_columns, "left_anti"
        )
        columns = self.schema.names()
        return unchanged_df.select(*columns).unionByName(upserts_df.select(*columns))

    def _change_schema(self) -> TableSchema:
        columns = {
            **self.schema.columns,
            "is_deleted": "boolean",
            "merged_in": "bigint",
        }
        return TableSchema(self.schema.name, columns)
