"""Temporary views for ad hoc SQL. Each covers only the batches written before it was published."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightaudit.operators import kpi, nights
from nightaudit.sources.store import Store

# View aliases for compatibility with existing SQL.
ALIASES = {"reservation_nights": "view_reservations", "daily_kpi": "view_kpi"}


def _publish(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    if name in ALIASES:
        df.createOrReplaceTempView(ALIASES[name])
    return df.sparkSession.table(name)


def publish_reservation_nights(store: Store) -> DataFrame:
    """Publish and return the ``reservation_nights`` view."""
    return _publish("reservation_nights", nights.reservation_nights(*store.bookings()))


def publish_daily_kpi(store: Store) -> DataFrame:
    """Publish and return the ``daily_kpi`` view, ordered by hotel with the latest night first."""
    return _publish(
        "daily_kpi", kpi.sort_by_hotel_and_night_desc(kpi.daily_kpi(*store.bookings()))
    )


def publish_views(store: Store) -> None:
    """Publish both reporting views."""
    publish_reservation_nights(store)
    publish_daily_kpi(store)


def publish_tables(store: Store) -> None:
    """Publish the four core tables and the file ledger as temporary views of the same name."""
    for table in (*store.core_tables(), store.ledger):
        _publish(table.schema.name, table.read())
