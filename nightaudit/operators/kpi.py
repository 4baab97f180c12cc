"""Compute occupancy, net revenue and average daily rate (ADR) per hotel and night.

Revenue is net room revenue and excludes food and beverage. Nights with no occupied rooms produce
no row. Occupancy is never capped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import ratio, rounded_ratio, total
from nightaudit.functions.temporal import timestamp_ntz_lit
from nightaudit.operators import capacity, nights
from nightaudit.operators.groups import build_lookup_table
from nightaudit.schemas import HOTEL_NIGHT_KEY, ROOM_TYPE_KEY, VERSION_KEY

KPI_COLUMNS = ["occupancy_percentage", "total_net_revenue", "adr"]


def nightly_totals(stays: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``occupied_rooms`` and ``total_net_revenue`` per hotel and night.

    Non-overlapping stays yield one row per reservation and night, so no distinct count is needed.
    """
    return (
        nights.explode_by_night(stays)
        .groupBy(*HOTEL_NIGHT_KEY, *extra_keys)
        .agg(
            F.count("*").alias("occupied_rooms"),
            total("revenue_net_amount").alias("total_net_revenue"),
        )
    )


def nightly_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``rooms_gained`` and ``revenue_gained`` where two :func:`nightly_totals` differ."""
    negated_old, signed_new = (
        totals.selectExpr(
            *HOTEL_NIGHT_KEY,
            f"{sign}occupied_rooms as rooms",
            f"{sign}total_net_revenue as revenue",
        )
        for sign, totals in (("-", old), ("+", new))
    )
    return (
        negated_old.union(signed_new)
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(
            F.sum("rooms").alias("rooms_gained"),
            total("revenue").alias("revenue_gained"),
        )
        .filter("rooms_gained != 0 or revenue_gained != 0")
    )


def average_daily_rate(rooms_col: str = "occupied_rooms") -> Column:
    """Return net revenue per occupied room, rounded to a whole number."""
    return rounded_ratio(F.col("total_net_revenue"), F.col(rooms_col)).alias("adr")


def _occupancy(available: Column) -> Column:
    occupied = F.col("occupied_rooms") * 100
    return rounded_ratio(occupied, available, decimals=2).alias("occupancy_percentage")


def with_kpis(totals: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """Add ADR and standard occupancy: occupied rooms as a percentage of the inventory *row count*."""
    return (
        totals.withColumn("_rows", capacity.row_count(inventory_rows))
        .select("*", _occupancy(F.col("_rows")), average_daily_rate())
        .drop("_rows")
    )


def daily_kpi(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute the standard daily KPIs.

    The occupancy denominator is the number of active inventory rows across all hotels, matching
    existing reports. See :func:`daily_kpi_by_rooms` for the conventional definition of occupancy.
    """
    totals = nightly_totals(nights.occupied_stays(headers, segments, inventory))
    return with_kpis(totals, inventory.filter("is_active")).select(
        *HOTEL_NIGHT_KEY, *KPI_COLUMNS
    )


def daily_kpi_by_rooms(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute daily KPIs and revenue per available room (RevPAR) using each hotel's capacity."""
    totals = nightly_totals(nights.occupied_stays(headers, segments, inventory))
    return totals.join(capacity.active_rooms(inventory, "hotel_id"), "hotel_id").select(
        *HOTEL_NIGHT_KEY,
        "occupied_rooms",
        "capacity",
        _occupancy(F.col("capacity")),
        "total_net_revenue",
        average_daily_rate(),
        ratio("total_net_revenue", "capacity").alias("revpar"),
    )


def daily_kpi_all_snapshots(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute the legacy KPIs, which use both active and inactive inventory rows.

    The legacy logic repeats each night once per inventory row of its room type. A room type listed
    twice is therefore treated as an overlap, and its reservations are excluded. Use this only to
    reconcile old reports.
    """
    listing_counts = build_lookup_table(
        inventory, ROOM_TYPE_KEY, F.count("*").alias("listings")
    )
    stays = (
        nights.active_stays(headers, segments)
        .join(listing_counts, ROOM_TYPE_KEY)
        .withColumn(
            "listings", F.max("listings").over(Window.partitionBy(*VERSION_KEY))
        )
        .filter("listings = 1")
    )
    return with_kpis(nightly_totals(stays), inventory).select(
        *HOTEL_NIGHT_KEY, *KPI_COLUMNS
    )


def filter_loaded_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the headers or segments ingested strictly before ``cutoff``."""
    return df.filter(F.col("ingested_at") < timestamp_ntz_lit(cutoff))


def daily_kpi_as_of(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute point-in-time standard KPIs using only data ingested before ``cutoff``."""
    return daily_kpi(
        filter_loaded_before(headers, cutoff),
        filter_loaded_before(segments, cutoff),
        capacity.inventory_as_of(inventory, cutoff),
    )


def daily_kpi_by_historic_capacity(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute occupancy from each night's inventory, so later snapshots don't alter past results."""
    snapshots = inventory.withColumnRenamed("ingested_at", "snapshot_at")
    room_types = snapshots.select("snapshot_at", *ROOM_TYPE_KEY).distinct()
    capacities = snapshots.groupBy("snapshot_at", "hotel_id").agg(
        F.sum("quantity").alias("capacity")
    )
    totals = nightly_totals(nights.active_stays(headers, segments), "room_type_id")
    return (
        capacity.with_snapshot_of_night(totals, inventory)
        .join(room_types, room_types.columns)
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(
            F.max("snapshot_at").alias("snapshot_at"),
            F.sum("occupied_rooms").alias("occupied_rooms"),
            total("total_net_revenue").alias("total_net_revenue"),
        )
        .join(capacities, ["snapshot_at", "hotel_id"])
        .select(
            *HOTEL_NIGHT_KEY,
            "snapshot_at",
            "occupied_rooms",
            "capacity",
            ratio(F.col("occupied_rooms") * 100, "capacity").alias(
                "occupancy_percentage"
            ),
            "total_net_revenue",
        )
    )


def sort_by_hotel_and_night_desc(kpis: DataFrame) -> DataFrame:
    """Sort KPIs for presentation by hotel ascending, then by night descending."""
    return kpis.orderBy("hotel_id", F.desc("night_of_stay"))
