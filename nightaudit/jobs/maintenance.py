"""Deduplicate and compact stored tables, and fully rebuild the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators import activity, nights, versions
from nightaudit.schemas import TIMESTAMP_TYPE, TableSchema
from nightaudit.sources.store import Store
from nightaudit.sources.tables import UPDATE_MONTH_EXPR

VERSION_HISTORY = TableSchema(
    "version_history",
    {
        "hotel_id": "bigint",
        "reservation_id": "string",
        "version_no": "int",
        "reservation_hash": "string",
        "status": "string",
        "arrival_date": "date",
        "departure_date": "date",
        "valid_from": TIMESTAMP_TYPE,
        "valid_to": TIMESTAMP_TYPE,
        "is_current": "boolean",
    },
)

DAILY_ACTIVITY = TableSchema(
    "daily_activity",
    {"load_day": "date", "header_rows": "bigint", "reservation_sketch": "binary"},
)


def remove_segment_copies(store: Store) -> None:
    """Atomically deduplicate the segment table. Daily KPIs are unaffected."""
    last_batch = store.last_load()
    store.segments.replace(
        nights.deduplicate_segments(store.segments.read(last_batch)), last_batch
    )


def compact(store: Store) -> None:
    """Compact the tables read during loads from many small batches into a few large files.

    Headers and segments are clustered by update month, so a load can prune irrelevant months, and
    then by hotel, so a single-hotel report can skip most files in each month.
    """
    last_batch = store.last_load()
    cluster_columns = F.expr(UPDATE_MONTH_EXPR), "hotel_id", "reservation_hash"
    for table, tiebreaker in (
        (store.headers, "ingested_at"),
        (store.segments, "stay_date_hash"),
    ):
        table.replace(
            table.read(last_batch).repartitionByRange(*cluster_columns, tiebreaker),
            last_batch,
        )
    for table in (store.rejects, store.ledger):
        table.replace(table.read(last_batch).hint("rebalance"), last_batch)
    if store.repeats.last_batch():
        store.repeats.replace(store.repeats.read().hint("rebalance"))


def write_version_history(store: Store) -> DataFrame:
    """Write and return the SCD Type 2 table with the validity interval of each version."""
    return _overwrite_table(
        store, VERSION_HISTORY, versions.version_history(store.headers.read())
    )


def write_daily_activity(store: Store) -> DataFrame:
    """Write and return the daily sketches used to estimate activity over any period."""
    return _overwrite_table(
        store, DAILY_ACTIVITY, activity.daily_sketches(store.headers.read())
    )


def _overwrite_table(store: Store, schema: TableSchema, df: DataFrame) -> DataFrame:
    table = store.table(schema)
    table.replace(df)
    return table.read()
