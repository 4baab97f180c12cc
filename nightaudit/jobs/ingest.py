"""Ingest data into a store from drop folders, tables of raw files or preprocessed rows.

A poll first copies new files into the store's archive tables and then loads from there, so an
interrupted load can resume even if the source files have since been replaced or deleted.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.jobs.load import load_batch
from nightaudit.operators.groups import exclude_existing_keys
from nightaudit.operators.inventory_files import is_csv
from nightaudit.operators.records import is_json
from nightaudit.operators.rejects import build_redelivery_files
from nightaudit.schemas import RAW_RECORD_KEY
from nightaudit.session import run_concurrently
from nightaudit.settings import IngestSettings
from nightaudit.sources.drop_folders import INVENTORY, RESERVATIONS, DropFolders
from nightaudit.sources.folders import staging
from nightaudit.sources.store import Deliveries, Store


def run_once(spark: SparkSession, settings: IngestSettings) -> DataFrame:
    """Load all pending files and return this run's ledger rows, one per file.

    No file is ingested twice, and an invalid file does not block the others.
    """
    folders = DropFolders.from_settings(spark, settings)
    store = Store.create(spark, settings.store_folder, settings.history_folder)
    first_batch = store.last_load() + 1
    poll(store, folders, settings.column_separator)
    return store.ledger.read_batches(first_batch, store.last_load())


def poll(store: Store, folders: DropFolders, column_separator: str = ",") -> None:
    """Resume any interrupted load, then archive and load new files."""
    _load_pending_batch(store, column_separator)
    _archive_new_files(store, folders)
    _load_pending_batch(store, column_separator)


def collect_files(store: Store, folders: DropFolders) -> None:
    """Poll without loading, for a store that only collects files for :func:`load_deliveries`.

    New files are archived and recorded in the ledger as 'taken' or 'ignored', by file extension.
    """
    _record_archived(store)
    _archive_new_files(store, folders)
    _record_archived(store)


def load_deliveries(
    store: Store, deliveries: Deliveries, column_separator: str = ","
) -> int:
    """Load files that another system collected into tables, and return the batch number.

    Files already in the ledger are skipped, so the same tables can be loaded incrementally.
    """
    require_no_pending_batch(store)
    inventory = deliveries.inventory_files
    reservations = deliveries.reservation_files
    pending = Deliveries(
        None if inventory is None else filter_new_files(store, inventory, INVENTORY),
        deliveries.inventory_lines,
        (
            None
            if reservations is None
            else filter_new_files(store, reservations, RESERVATIONS)
        ),
    )
    return load_batch(store, pending, column_separator)


def filter_new_files(store: Store, files: DataFrame, file_kind: str) -> DataFrame:
    """Return the files not yet in the ledger. File IDs are not unique across collectors."""
    loaded = store.ledger.read().filter(F.col("file_kind") == file_kind)
    return exclude_existing_keys(files, loaded, ["file_id", "file_name", "polled_at"])


def recover_rejects(store: Store) -> int:
    """Reprocess quarantined records whose headers were rejected only for their ISO timestamps.

    Returns the batch number. The records are not removed from the quarantine table.
    """
    with staging(store.spark) as stage:
        files = stage(build_redelivery_files(store.rejects.read(), datetime.now(UTC)))
        return load_deliveries(store, Deliveries(reservation_files=files))


def import_rows(store: Store, **rows_by_table: DataFrame) -> int:
    """Append preprocessed rows to core tables as one unvalidated batch, and return its number.

    Each keyword is a table name. ``file_id`` and ``record_pos`` are set to null.
    """
    require_no_pending_batch(store)
    tables = {table.schema.name: table for table in store.core_tables()}
    if unknown_tables := rows_by_table.keys() - tables.keys():
        raise ValueError(f"not core tables: {', '.join(sorted(unknown_tables))}")
    batch = store.begin_batch()
    for name, df in rows_by_table.items():
        tables[name].append(
            df.withColumns(dict.fromkeys(RAW_RECORD_KEY, F.lit(None))), batch
        )
    store.ledger.append(store.ledger.schema.empty(store.spark), batch)
    return batch


def _archive_new_files(store: Store, folders: DropFolders) -> None:
    def archive_inventory() -> None:
        if deliveries.inventory_files is not None:
            # Write the lines first: a file counts as archived only once they are persisted.
            store.inventory_lines.append(deliveries.inventory_lines, batch)
            store.inventory_files.append(deliveries.inventory_files, batch)

    def archive_reservations() -> None:
        if deliveries.reservation_files is not None:
            store.reservation_files.append(deliveries.reservation_files, batch)

    def record_duplicates() -> None:
        duplicates = receipts.filter("is_repeat")
        if not duplicates.isEmpty():
            store.repeats.append(duplicates, (store.repeats.last_batch() or 0) + 1)

    batch = store.last_load() + 1
    with staging(store.spark) as stage:
        receipts = stage(
            folders.receipts(store.ledger.read(), store.repeats.read(), batch)
        )
        deliveries = folders.read(receipts)
        run_concurrently(
            store.spark, archive_inventory, archive_reservations, record_duplicates
        )


def _get_pending_batch(store: Store) -> Deliveries | None:
    """Return the files that are archived but not yet loaded, or None if there are none."""
    batch = store.last_load() + 1
    inventory_files, inventory_lines, reservation_files = (
        table.read_batches(batch) if table.has_batch(batch) else None
        for table in (
            store.inventory_files,
            store.inventory_lines,
            store.reservation_files,
        )
    )
    if inventory_files is None and reservation_files is None:
        return None
    return Deliveries(inventory_files, inventory_lines, reservation_files)


def _load_pending_batch(store: Store, column_separator: str) -> None:
    if pending := _get_pending_batch(store):
        load_batch(store, pending, column_separator)


def _record_archived(store: Store) -> None:
    if not (pending := _get_pending_batch(store)):
        return
    ledger_rows = store.ledger.schema.empty(store.spark)
    undecodable = F.when(is_json() & F.isnull("file_text"), "undecodable")
    for file_kind, files, is_accepted, reason in (
        (INVENTORY, pending.inventory_files, is_csv(), F.lit(None)),
        (RESERVATIONS, pending.reservation_files, is_json(), undecodable),
    ):
        if files is not None:
            outcome = F.when(is_accepted, "taken").otherwise("ignored")
            status_columns = {
                "file_kind": F.lit(file_kind),
                "outcome": outcome,
                "reason": reason,
            }
            ledger_rows = ledger_rows.unionByName(
                files.withColumns(status_columns), allowMissingColumns=True
            )
    store.ledger.append(ledger_rows.fillna(0), store.begin_batch())


def require_no_pending_batch(store: Store) -> None:
    """Raise RuntimeError if the next batch number is reserved for files that are not yet loaded."""
    if _get_pending_batch(store):
        raise RuntimeError(
            f"a load into {store.folder.path} broke off; run the ingestion first"
        )
