"""Materialized table of daily KPIs, refreshed incrementally as batches are loaded.

A new reservation version can retract any night of the previous version, however old. A refresh
therefore computes the old and new contributions of the changed reservations and applies the delta.
Few other rows are evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators import kpi, nights
from nightaudit.operators.groups import Filter, build_key_filter, rough_key_filter
from nightaudit.schemas import HOTEL_NIGHT_KEY, RESERVATION_KEY, TOTAL_TYPE, TableSchema
from nightaudit.sources.folders import staging
from nightaudit.sources.store import Store

DAILY_KPI = TableSchema(
    "daily_kpi",
    {
        "hotel_id": "bigint",
        "night_of_stay": "date",
        "occupied_rooms": "bigint",
        "occupancy_percentage": "double",
        "total_net_revenue": TOTAL_TYPE,
        "adr": "double",
    },
    key=tuple(HOTEL_NIGHT_KEY),
)

RESTATEMENTS = TableSchema(
    "kpi_restatements",
    {
        "hotel_id": "bigint",
        "night_of_stay": "date",
        "change_kind": "string",
        "old_rooms": "bigint",
        "old_revenue": TOTAL_TYPE,
        "new_rooms": "bigint",
        "new_revenue": TOTAL_TYPE,
    },
)


def refresh(store: Store) -> DataFrame:
    """Refresh the table up to the last committed load and return the restated nights.

    The first call builds the table and restates nothing. Restatements are also logged to a table.
    """
    kpi_table = store.keyed_table(DAILY_KPI)
    restatement_log = store.table(RESTATEMENTS)
    previous_batch = kpi_table.last_batch()
    current_batch = store.last_load()
    active_inventory = store.inventory.read(current_batch).filter("is_active")
    if previous_batch is None:
        kpi_table.create(
            kpi.with_kpis(_totals_as_of_batch(store, current_batch), active_inventory),
            current_batch,
        )
    if previous_batch in (None, current_batch):
        return RESTATEMENTS.empty(store.spark)

    # A new inventory snapshot can include or exclude any night, and changes every occupancy value.
    has_new_inventory = not store.inventory.read_batches(
        previous_batch + 1, current_batch
    ).isEmpty()
    old = kpi_table.read(previous_batch)
    tables = (store.headers, store.segments, store.inventory)
    if has_new_inventory or any(
        table.replaced_after(previous_batch) for table in tables
    ):
        deltas = kpi.nightly_deltas(old, _totals_as_of_batch(store, current_batch))
    else:
        changed_filter = _changed_reservations_filter(
            store, previous_batch + 1, current_batch
        )
        deltas = kpi.nightly_deltas(
            _totals_as_of_batch(store, previous_batch, changed_filter),
            _totals_as_of_batch(store, current_batch, changed_filter),
        )
    with staging(store.spark) as stage:
        restatement_log.append(_compute_restatements(old, stage(deltas)), current_batch)
    restatements = restatement_log.read_batches(current_batch)

    changes = restatements.selectExpr(
        *HOTEL_NIGHT_KEY,
        "new_rooms as occupied_rooms",
        "new_revenue as total_net_revenue",
    )
    if has_new_inventory:
        changes = changes.union(
            old.join(changes, HOTEL_NIGHT_KEY, "left_anti").select(changes.columns)
        )
    changes = changes.withColumn("is_deleted", F.isnull("occupied_rooms"))
    kpi_table.merge(kpi.with_kpis(changes, active_inventory), current_batch)
    return restatements


def _changed_reservations_filter(store: Store, first: int, last: int) -> Filter:
    """Build a filter for reservations with new headers or segments in the given batch range.

    False positives are harmless: they contribute equally to the old and new totals.
    """
    headers, segments = (
        table.read_batches(first, last).select(*RESERVATION_KEY)
        for table in (store.headers, store.segments)
    )
    return rough_key_filter(headers.union(segments), RESERVATION_KEY)


def _totals_as_of_batch(
    store: Store, batch: int, key_filter: Filter = lambda df: df
) -> DataFrame:
    headers, segments, inventory = store.bookings(batch)
    return kpi.nightly_totals(
        nights.occupied_stays(key_filter(headers), key_filter(segments), inventory)
    )


def _compute_restatements(old: DataFrame, deltas: DataFrame) -> DataFrame:
    affected = old.transform(build_key_filter(deltas, HOTEL_NIGHT_KEY)).selectExpr(
        *HOTEL_NIGHT_KEY,
        "occupied_rooms as old_rooms",
        "total_net_revenue as old_revenue",
    )
    change_kind = (
        F.when(F.isnull("old_rooms"), "added")
        .when(F.isnull("new_rooms"), "removed")
        .otherwise("changed")
    )
    new_revenue = F.expr(
        "if(new_rooms is null, null, coalesce(old_revenue, 0) + revenue_gained)"
    )
    return (
        deltas.join(affected, HOTEL_NIGHT_KEY, "left")
        .withColumn(
            "new_rooms", F.expr("nullif(coalesce(old_rooms, 0) + rooms_gained, 0)")
        )
        .withColumns({"new_revenue": new_revenue, "change_kind": change_kind})
    )
