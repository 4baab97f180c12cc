"""Incremental file discovery and ingestion from drop folders.

Delivered files are never moved or modified. A poll ingests a file if its name is new or its content
differs from the last version ingested under that name. Senders can therefore reuse names, and
touching an old file does not reprocess it. Content is only read if the size or mtime has changed.

Files may be placed in dated sub-folders, such as ``2026-05-01``. These are listed in parallel and
skipped once their ``_SUCCESS`` file is in the ledger, so polling cost scales with open folders only.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit import schemas
from nightaudit.functions.temporal import timestamp_ntz_lit
from nightaudit.operators.groups import build_key_filter, build_lookup_table
from nightaudit.operators.inventory_files import is_csv
from nightaudit.operators.records import is_json
from nightaudit.settings import IngestSettings, SettingsError
from nightaudit.sources import documents
from nightaudit.sources.folders import Folder, materialize
from nightaudit.sources.store import Deliveries, Store

INVENTORY = "inventory"
RESERVATIONS = "reservations"

_SUB_FOLDER_KEY = ["file_kind", "sub_folder"]
_ENTRY_KEY = ["file_kind", "entry_name"]
_FILE_LISTING_KEY = schemas.FILE_REPEATS.names()
_IS_SUCCESS_MARKER = f"file_name = '{documents.SUCCESS_MARKER}' and sub_folder != ''"
_BYTES_PER_TASK = 64 << 20


class DropFolders:
    """One drop folder per file kind, each of which must exist. Options match the ingest settings."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        row_separator: str = "\n",
        manifest: str | None = None,
    ) -> None:
        self._spark = spark
        self._row_separator = row_separator
        self._manifest = manifest
        folders = {kind: Folder(spark, path) for kind, path in paths.items()}
        for kind, folder in folders.items():
            if not folder.exists():
                raise SettingsError(f"the {kind} folder {folder.path} does not exist")
        self.uris = {kind: folder.uri() for kind, folder in folders.items()}

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: IngestSettings
    ) -> DropFolders:
        paths = {
            INVENTORY: settings.inventory_folder,
            RESERVATIONS: settings.reservations_folder,
        }
        return cls(spark, paths, settings.row_separator, settings.manifest)

    def receipts(
        self, ledger_df: DataFrame, repeats_df: DataFrame, poll_no: int
    ) -> DataFrame:
        """List new or modified files absent from both tables, flagging duplicates as ``is_repeat``.

        Files in the manifest take its ``file_id``, ``file_name`` and ``polled_at`` on first
        ingestion only. Other files get the current time and IDs in name order, above all existing
        IDs. IDs are only stable once the result is written. Files that cannot be opened are flagged
        as ``must_wait``.
        """
        sub_folders_df = self._open_sub_folders(ledger_df)
        filter_to_open_folders = build_key_filter(sub_folders_df, _SUB_FOLDER_KEY)
        ingested_df = filter_to_open_folders(ledger_df)
        seen_df = ingested_df.select(_FILE_LISTING_KEY).union(
            filter_to_open_folders(repeats_df)
        )
        last_ingested = F.max_by(
            F.struct("size_bytes", "content_hash"), "poll_no"
        ).alias("last_taken")

        manifest_df = schemas.DELIVERY_MANIFEST.empty(self._spark)
        if self._manifest:
            manifest_df = self._spark.read.schema(manifest_df.schema).parquet(
                self._manifest
            )
        used_ids_df = manifest_df.select("file_id").union(ledger_df.select("file_id"))
        next_id = used_ids_df.agg(F.expr("coalesce(max(file_id), 0) + 1")).scalar()

        is_inventory = F.col("file_kind") == INVENTORY
        entry_name = F.col("entry_name")
        folder = self._uri_by_kind()[F.col("file_kind")]
        is_supported = (
            F.when(is_inventory, is_csv()).otherwise(is_json()) & ~_has_non_utf8_name()
        )
        # The remaining documents are hashed during archiving to avoid reading them twice.
        needs_hash = is_supported & (is_inventory | F.isnotnull("last_taken"))
        is_duplicate = F.expr(
            "file_id is null and last_taken <=> (size_bytes, content_hash)"
        )
        num_partitions = self._spark.sparkContext.defaultParallelism
        return (
            documents.list_files(
                sub_folders_df.repartition(num_partitions, *_SUB_FOLDER_KEY)
            )
            .join(seen_df, _FILE_LISTING_KEY, "left_anti")
            .join(
                build_lookup_table(ingested_df, _ENTRY_KEY, last_ingested),
                _ENTRY_KEY,
                "left",
            )
            .join(
                manifest_df.join(ingested_df, [*_ENTRY_KEY, "file_id"], "left_anti"),
                _ENTRY_KEY,
                "left",
            )
            # The sort samples its input, so shuffle first to avoid listing each folder twice.
            .hint("rebalance")
            .orderBy(*_ENTRY_KEY)
            .withColumn("place", F.monotonically_increasing_id())
            .repartition(num_partitions, *_ENTRY_KEY)
            .withColumn(
                "file_name",
                F.expr("coalesce(file_name, split_part(entry_name, '/', -1))"),
            )
            .withColumns(
                {
                    "content_hash": documents.content_hash(
                        folder, F.when(needs_hash, entry_name)
                    ),
                    "can_open": documents.can_open(
                        folder, F.when(is_supported, entry_name)
                    ),
                }
            )
            .select(
                *_FILE_LISTING_KEY,
                F.coalesce("file_id", next_id + F.col("place")).alias("file_id"),
                "file_name",
                F.coalesce("polled_at", timestamp_ntz_lit(datetime.now(UTC))).alias(
                    "polled_at"
                ),
                F.lit(poll_no).alias("poll_no"),
                "content_hash",
                is_duplicate.alias("is_repeat"),
                (is_supported & F.isnull("can_open")).alias("must_wait"),
            )
        )

    def _uri_by_kind(self) -> Column:
        return F.create_map(
            *(F.lit(item) for pair in self.uris.items() for item in pair)
        )

    def _open_sub_folders(self, ledger_df: DataFrame) -> DataFrame:
        folders_df = self._spark.range(1, numPartitions=1).select(
            F.explode(self._uri_by_kind()).alias("file_kind", "folder")
        )
        completed_df = ledger_df.filter(_IS_SUCCESS_MARKER)
        return documents.list_sub_folders(folders_df).join(
            completed_df, _SUB_FOLDER_KEY, "left_anti"
        )

    def read(self, receipts_df: DataFrame) -> Deliveries:
        """Read the new files in materialized :meth:`receipts`. Unsupported types are not read."""
        # Defer a folder's success marker while any of its files is waiting to be retried.
        pending_folders_df = receipts_df.filter("must_wait").select(
            *_SUB_FOLDER_KEY, F.lit(True).alias("closes")
        )
        new_files_df = receipts_df.filter("not (is_repeat or must_wait)")
        bytes_by_kind = dict(
            new_files_df.groupBy("file_kind").sum("size_bytes").take(len(self.uris))
        )
        new_files_df = new_files_df.withColumn(
            "closes", F.expr(_IS_SUCCESS_MARKER)
        ).join(pending_folders_df, [*_SUB_FOLDER_KEY, "closes"], "left_anti")
        delivery_dfs = {}
        if INVENTORY in bytes_by_kind:
            files_df = new_files_df.filter(F.col("file_kind") == INVENTORY).drop(
                "file_kind"
            )
            delivery_dfs["inventory_files"] = files_df
            delivery_dfs["inventory_lines"] = documents.read_lines(
                files_df.filter("content_hash is not null"),
                self.uris[INVENTORY],
                self._row_separator,
            )
        if RESERVATIONS in bytes_by_kind:
            files_df = new_files_df.filter(F.col("file_kind") == RESERVATIONS).drop(
                "file_kind"
            )
            delivery_dfs["reservation_files"] = self._read_whole(
                files_df, bytes_by_kind[RESERVATIONS]
            )
        return Deliveries(**delivery_dfs)

    def _read_whole(self, files_df: DataFrame, size_bytes: int) -> DataFrame:
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
        )
        entry_name = F.when(is_json() & ~_has_non_utf8_name(), F.col("entry_name"))
        document = documents.read_document(F.lit(self.uris[RESERVATIONS]), entry_name)
        return (
            files_df.drop("content_hash")
            .repartition(num_partitions, "file_id")
            .withColumn("document", document)
            .filter(F.isnull(entry_name) | F.isnotnull("document"))
            .select("*", "document.*")
            .drop("document")
        )


def _has_non_utf8_name() -> Column:
    """Match names with escaped non-UTF-8 bytes. These files are unreadable even on retry."""
    return F.col("entry_name").rlike(r"\\x[89a-f]")


def open_deliveries(
    spark: SparkSession, path: str, *kinds: str, row_separator: str = "\n"
) -> Deliveries:
    """Load deliveries of the given kinds from a data folder's archive or a folder of raw files."""
    store, delivery_dfs = Store(spark, path), {}
    tables_by_kind = {
        INVENTORY: [store.inventory_files, store.inventory_lines],
        RESERVATIONS: [store.reservation_files],
    }
    tables = [table for kind in kinds for table in tables_by_kind[kind]]
    if store.exists():
        return Deliveries(
            **{table.schema.name: table.read() for table in tables}
        ).spread()
    folders = DropFolders(spark, dict.fromkeys(kinds, path), row_separator)
    empty_state = schemas.FILE_LEDGER.empty(spark), schemas.FILE_REPEATS.empty(spark)
    deliveries = folders.read(materialize(folders.receipts(*empty_state, poll_no=1)))
    for table in tables:
        df = getattr(deliveries, table.schema.name)
        delivery_dfs[table.schema.name] = (
            table.schema.empty(spark) if df is None else df
        )
    return Deliveries(**delivery_dfs)
