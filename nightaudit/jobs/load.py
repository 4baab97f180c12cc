"""Load a batch of delivered files into a store.

A load writes inventory, then headers, segments and rejects, all under one batch number. The file
ledger is written last and acts as the commit: it makes the batch visible in all four tables and
marks its files as processed. Each step compares only against earlier batches and overwrites its
own previous attempt, so an interrupted load can simply be retried.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators import inventory_files, validation
from nightaudit.operators.versions import filter_new_rows
from nightaudit.session import run_concurrently
from nightaudit.sources.drop_folders import INVENTORY, RESERVATIONS
from nightaudit.sources.folders import Stage, staging
from nightaudit.sources.store import Deliveries, Store
from nightaudit.sources.tables import UPDATE_MONTH_EXPR

_log = logging.getLogger(__name__)


def load_batch(
    store: Store, deliveries: Deliveries, column_separator: str = ","
) -> int:
    """Load files as the store's next batch, and return the batch number.

    Equivalent to loading the files sequentially, ordered by ``polled_at`` and then ``file_id``.
    """
    spark = store.spark
    batch = store.begin_batch()
    files = deliveries.reservation_files
    with staging(spark) as stage:
        prepared, ledger_rows = run_concurrently(
            spark,
            lambda: None if files is None else stage(validation.prepare_records(files)),
            lambda: _load_inventory(store, deliveries, column_separator, stage, batch),
        )
        if prepared is not None:
            steps = (append_segments, append_headers, append_rejects)
            run_concurrently(
                spark, *(partial(step, store, prepared, batch) for step in steps)
            )
            ledger_rows = _union_by_name(
                [
                    ledger_rows,
                    _build_reservation_ledger_rows(store, files, prepared, batch),
                ]
            )
        store.ledger.append(ledger_rows.fillna(0), batch)
    _log.info("loaded batch %d into %s", batch, store.folder.path)
    return batch


def append_segments(store: Store, prepared: DataFrame, batch: int) -> None:
    """Append segments that are new for their version, whether or not its header is stored."""
    existing = store.segments.read(batch - 1, _get_update_months(prepared))
    hash_columns = ["reservation_hash", "stay_date_hash"]
    store.segments.append(
        filter_new_rows(validation.segment_rows(prepared), existing, hash_columns),
        batch,
    )


def append_headers(store: Store, prepared: DataFrame, batch: int) -> None:
    """Append versions whose content hash is not yet stored, even if a newer version exists."""
    existing = store.headers.read(batch - 1, _get_update_months(prepared))
    hash_columns = ["reservation_hash"]
    store.headers.append(
        filter_new_rows(validation.header_rows(prepared), existing, hash_columns), batch
    )


def append_rejects(store: Store, prepared: DataFrame, batch: int) -> None:
    """Quarantine every rejected or partial record, including duplicates."""
    store.rejects.append(validation.build_reject_rows(prepared), batch)


def _get_update_months(prepared: DataFrame) -> list[date]:
    """Return the update months to check for duplicates. Months are few enough to collect."""
    months = validation.header_rows(prepared).selectExpr(UPDATE_MONTH_EXPR).distinct()
    return [month for (month,) in months.collect()]


def _load_inventory(
    store: Store, deliveries: Deliveries, separator: str, stage: Stage, batch: int
) -> DataFrame:
    """Append snapshots from valid inventory files and return ledger rows for all the files."""
    files = deliveries.inventory_files
    empty_ledger = store.ledger.schema.empty(store.spark)
    if files is None:
        return empty_ledger
    lines = stage(
        inventory_files.scan_lines(files, deliveries.inventory_lines, separator)
    )
    validated_files = stage(inventory_files.validate_files(files, lines))
    store.inventory.append(
        inventory_files.build_snapshot_rows(validated_files, lines), batch
    )
    file_results = validated_files.withColumn(
        "inventory_added", F.expr("if(verdict = 'valid', data_lines, 0)")
    )
    return _union_by_name(
        [
            empty_ledger,
            _build_ledger_rows(file_results, INVENTORY, "verdict", passed="valid"),
        ]
    )


def _build_reservation_ledger_rows(
    store: Store, files: DataFrame, prepared: DataFrame, batch: int
) -> DataFrame:
    """Build one ledger row per reservation file, with the row count it added to each table."""
    tables = store.reservation_tables()
    statuses = prepared.filter("coalesce(record_pos, 0) = 0").select(
        "file_id", "file_status"
    )
    appended_rows = (
        table.read_batches(batch).selectExpr("file_id", f"1 as {name}")
        for name, table in tables.items()
    )
    count_exprs = (F.count(name).alias(f"{name}_added") for name in tables)
    added_counts = _union_by_name(appended_rows).groupBy("file_id").agg(*count_exprs)
    file_results = files.join(statuses, "file_id").join(added_counts, "file_id", "left")
    return _build_ledger_rows(
        file_results, RESERVATIONS, "file_status", passed="readable"
    )


def _build_ledger_rows(
    files: DataFrame, file_kind: str, status_col: str, passed: str
) -> DataFrame:
    """Build ledger rows from ``status_col``, which is ``passed``, 'ignored' or an error reason."""
    outcome = (
        f"decode({status_col}, '{passed}', 'success', 'ignored', 'ignored', 'error')"
    )
    return files.selectExpr(
        "*",
        f"'{file_kind}' as file_kind",
        f"{outcome} as outcome",
        f"if({outcome} = 'error', {status_col}, null) as reason",
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
