"""Dry runs that load input files into a scratch store and return the results.

Files are read from ``files_dir`` if given, otherwise from the archive in the data directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs import (
    archival,
    current_table,
    kpi_table,
    load,
    maintenance,
    tallies,
    views,
)
from nightaudit.jobs.ingest import load_deliveries, recover_rejects
from nightaudit.operators import kpi, rejects, validation
from nightaudit.schemas import HEADERS, RAW_RECORD_KEY, REJECTS
from nightaudit.sources.drop_folders import INVENTORY, RESERVATIONS, open_deliveries
from nightaudit.sources.folders import materialize
from nightaudit.sources.store import Store

_FIRST_BATCH = 1


def _prepare_reservations(spark: SparkSession, path: str) -> DataFrame:
    return validation.prepare_records(
        open_deliveries(spark, path, RESERVATIONS).reservation_files
    )


def inventory_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    column_separator: str = ",",
    row_separator: str = "\n",
) -> DataFrame:
    """Load and return the inventory table. Each valid CSV snapshot deactivates all earlier rows."""
    store = Store.in_scratch(spark, history=data_dir)
    files = open_deliveries(
        spark, files_dir or data_dir, INVENTORY, row_separator=row_separator
    )
    load_deliveries(store, files, column_separator)
    return store.inventory.read().drop("file_id")


def reservation_header_load(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Append reservation versions not yet in the header table and return the inserted rows."""
    store = Store.in_scratch(spark, history=data_dir)
    load.append_headers(
        store,
        materialize(_prepare_reservations(spark, files_dir or data_dir)),
        _FIRST_BATCH,
    )
    return store.headers.read_batches(_FIRST_BATCH)


def stay_segment_load(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Load segments from the reservation files and return the inserted rows."""
    store = Store.in_scratch(spark, history=data_dir)
    load.append_segments(
        store,
        materialize(_prepare_reservations(spark, files_dir or data_dir)),
        _FIRST_BATCH,
    )
    return store.segments.read_batches(_FIRST_BATCH)


def reject_quarantine(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid reservation records and return the new rejects with payload and errors."""
    store = Store.in_scratch(spark, history=data_dir)
    load.append_rejects(
        store, _prepare_reservations(spark, files_dir or data_dir), _FIRST_BATCH
    )
    return rejects.describe_rejects(store.rejects.read_batches(_FIRST_BATCH)).select(
        *RAW_RECORD_KEY,
        "outcome",
        *REJECTS.names(without=RAW_RECORD_KEY),
        "header_errors",
        "bad_entries",
        "good_entries",
    )


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reprocess rejects that have ISO timestamps, and return the inserted headers."""
    store = Store.in_scratch(spark, history=data_dir)
    recovered = store.headers.read_batches(recover_rejects(store))
    return recovered.drop(*RAW_RECORD_KEY, "source_filename", "ingested_at")


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store from all files and return row counts per hotel."""
    store = Store.in_scratch(spark)
    load_deliveries(store, open_deliveries(spark, data_dir, INVENTORY, RESERVATIONS))
    views.publish_views(store)
    return tallies.rows_per_hotel(store)


def files_to_kpi(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Load all CSV and JSON files, then compute daily KPIs from the resulting tables."""
    store = Store.in_scratch(spark, history=data_dir)
    load_deliveries(
        store, open_deliveries(spark, files_dir or data_dir, INVENTORY, RESERVATIONS)
    )
    return kpi.daily_kpi(*store.bookings())


def current_reservations_upsert(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Upsert the files into the current reservations table and return it with merge actions."""
    store = Store.in_scratch(spark, history=data_dir)
    current_table.refresh(store)
    load_deliveries(store, open_deliveries(spark, files_dir or data_dir, RESERVATIONS))
    value_columns = HEADERS.names(
        without=[*RAW_RECORD_KEY, "source_filename", "reservation_hash"]
    )
    return current_table.refresh(store).select(*value_columns, "merge_action")


def kpi_incremental_refresh(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Load the reservation files and return old and new KPIs for the nights that changed."""
    store = Store.in_scratch(spark, history=data_dir)
    kpi_table.refresh(store)
    load_deliveries(store, open_deliveries(spark, files_dir or data_dir, RESERVATIONS))
    return kpi_table.refresh(store)


def segment_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the segment table with its deduplicated rows and return the result."""
    store = Store.in_scratch(spark, history=data_dir)
    maintenance.remove_segment_copies(store)
    return store.segments.read().drop("file_id")


def store_archival(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Archive stays that ended before ``cutoff`` and count live and archived rows per hotel."""
    store = Store.in_scratch(spark, history=data_dir)
    archival.archive_closed(store, cutoff)
    return tallies.rows_per_tier(store)
