"""Row counts of a store's tables, for reconciling loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import total
from nightaudit.operators import nights
from nightaudit.schemas import RESERVATION_KEY
from nightaudit.sources.drop_folders import RESERVATIONS
from nightaudit.sources.store import Store


def rows_per_hotel(store: Store) -> DataFrame:
    """Count inventory rows, active rooms, versions, reservations and segments per hotel."""
    headers, segments, inventory = (df.groupBy("hotel_id") for df in store.bookings())
    counts = [
        inventory.agg(
            F.count("*").alias("inventory_rows"),
            F.expr("sum(if(is_active, quantity, 0)) as active_rooms"),
        ),
        headers.agg(
            F.count("*").alias("versions"),
            F.count_distinct("reservation_id").alias("reservations"),
        ),
        segments.agg(F.count("*").alias("segments")),
    ]
    return reduce(
        lambda left, right: left.join(right, "hotel_id", "full"), counts
    ).fillna(0)


def rows_per_load_day(store: Store) -> DataFrame:
    """Count rows, distinct hotels and still-active rows per core table and load day."""
    tables = (
        table.read().withColumn("table_name", F.lit(table.schema.name))
        for table in store.core_tables()
    )
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return rows.groupBy("table_name", F.to_date("ingested_at").alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.expr("nullif(count(distinct hotel_id), 0) as hotels"),
        F.expr("sum(int(is_active)) as active_rows"),
    )


def rows_per_poll(store: Store) -> DataFrame:
    """Count each poll's reservation files and the rows stored from them in each table."""
    tables = {
        f"{name}_added": table for name, table in store.reservation_tables().items()
    }
    files = store.ledger.read().filter(F.col("file_kind") == RESERVATIONS).drop(*tables)
    for name, table in tables.items():
        by_file = table.read().groupBy(
            "file_id", F.col("ingested_at").alias("polled_at")
        )
        files = files.join(
            by_file.agg(F.count("*").alias(name)), ["file_id", "polled_at"], "left"
        )
    sum_exprs = (F.sum(name).alias(name) for name in tables)
    return (
        files.groupBy("polled_at")
        .agg(F.count("*").alias("files"), *sum_exprs)
        .fillna(0)
    )


def rows_per_tier(store: Store) -> DataFrame:
    """Return row counts and net revenue per hotel for the live and archive tiers."""
    headers, segments, inventory = store.bookings()
    archived = store.archived_headers.read(), store.archived_segments.read()
    return _summarize_tier("live", headers, segments, inventory).union(
        _summarize_tier("archive", *archived, inventory)
    )


def _summarize_tier(
    tier: str, headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    rows = headers.selectExpr(*RESERVATION_KEY, "true as is_header").union(
        segments.selectExpr(*RESERVATION_KEY, "false")
    )
    counts = rows.groupBy("hotel_id", F.lit(tier).alias("tier")).agg(
        F.count_distinct("reservation_id").alias("reservations"),
        F.count_if("is_header").alias("header_rows"),
        F.count_if(~F.col("is_header")).alias("segment_rows"),
    )
    stays = nights.occupied_stays(headers, segments, inventory)
    revenues = stays.groupBy("hotel_id").agg(
        total(nights.total_over_nights()).alias("net_revenue")
    )
    return counts.join(revenues, "hotel_id", "left").fillna(0)
