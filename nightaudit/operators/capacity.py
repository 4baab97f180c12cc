"""Current capacity, point-in-time lookups and change detection over inventory snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.temporal import explode_date_range, timestamp_ntz_lit
from nightaudit.operators.groups import ChunkedWindow, next_row, position
from nightaudit.schemas import ROOM_TYPE_KEY


def row_count(inventory: DataFrame) -> Column:
    """Return the inventory row count as a scalar subquery."""
    return inventory.agg(F.count("*")).scalar()


def active_rooms(inventory: DataFrame, *keys: str) -> DataFrame:
    """Sum the rooms in active inventory rows into a ``capacity`` per group."""
    return (
        inventory.filter("is_active")
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("capacity"))
    )


def room_capacity(inventory: DataFrame) -> DataFrame:
    """Count active rows, rooms and room types per hotel, plus active rows across all hotels."""
    return (
        inventory.groupBy("hotel_id")
        .agg(
            F.count_if("is_active").alias("active_rows"),
            F.expr("sum(if(is_active, quantity, 0)) as rooms"),
            F.expr("count(distinct if(is_active, room_type_id, null)) as room_types"),
        )
        .withColumn("all_active_rows", row_count(inventory.filter("is_active")))
    )


def inventory_as_of(inventory: DataFrame, cutoff: datetime) -> DataFrame:
    """Reconstruct the inventory table as of ``cutoff`` (exclusive)."""
    ingested_at = F.col("ingested_at")
    history = inventory.filter(ingested_at < timestamp_ntz_lit(cutoff))
    return history.withColumn(
        "is_active", ingested_at == history.agg(F.max(ingested_at)).scalar()
    )


def with_snapshot_of_night(nights: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``snapshot_at``: the last snapshot loaded on or before each ``night_of_stay``.

    Nights before the first snapshot are dropped. The as-of lookup is an equi-join with a date
    spine running from the first snapshot to the last.
    """
    daily_snapshots = inventory.groupBy(
        F.to_date("ingested_at").alias("first_day")
    ).agg(F.max("ingested_at").alias("snapshot_at"))
    # At most one row per day, so an unpartitioned window is safe.
    day_before_next = F.date_sub(
        F.lead("first_day").over(Window.orderBy("first_day")), 1
    )
    date_spine = daily_snapshots.withColumn(
        "last_day", F.coalesce(day_before_next, "first_day")
    ).select(explode_date_range("first_day", "last_day").alias("_day"), "snapshot_at")
    last_snapshot_date = inventory.agg(F.to_date(F.max("ingested_at"))).scalar()
    return (
        nights.withColumn("_day", F.least("night_of_stay", last_snapshot_date))
        .join(date_spine, "_day")
        .drop("_day")
    )


def inventory_changes(inventory: DataFrame) -> DataFrame:
    """Find room types added, removed or resized between consecutive snapshots."""
    snapshot_times = inventory.select(
        F.lit(0).alias("timeline"), "ingested_at"
    ).distinct()
    snapshots = ChunkedWindow(["timeline"], sized_by=snapshot_times).annotate(
        snapshot_times,
        ["ingested_at"],
        snapshot_no=position(),
        successor=next_row("ingested_at"),
    )
    # A row is the new state of its own snapshot and the old state of the next one.
    stacked_states = F.expr(
        """stack(2, if(snapshot_no > 1, ingested_at, null), null, quantity,
                    successor.ingested_at, quantity, null)"""
    ).alias("snapshot_at", "old_quantity", "new_quantity")
    change_kind = (
        F.when(F.isnull("old_quantity"), "added")
        .when(F.isnull("new_quantity"), "removed")
        .otherwise("resized")
    )
    quantity_columns = ["old_quantity", "new_quantity"]
    return (
        inventory.filter("room_type_id is not null")
        .join(snapshots, "ingested_at")
        .select(*ROOM_TYPE_KEY, stacked_states)
        .filter("snapshot_at is not null")
        .groupBy("snapshot_at", *ROOM_TYPE_KEY)
        .agg(*(F.sum(name).alias(name) for name in quantity_columns))
        .filter("old_quantity is distinct from new_quantity")
        .select(
            "snapshot_at",
            *ROOM_TYPE_KEY,
            change_kind.alias("change_kind"),
            *quantity_columns,
        )
    )
