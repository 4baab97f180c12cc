"""Night-level facts and daily KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs import views
from nightaudit.operators import capacity, kpi
from nightaudit.sources.store import Store


def reservation_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view with one row per night of each current, overlap-free booking."""
    return views.publish_reservation_nights(Store(spark, data_dir))


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of occupancy, net revenue and ADR per hotel and night."""
    return views.publish_daily_kpi(Store(spark, data_dir))


def daily_kpi_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs with occupancy and RevPAR based on each hotel's own room capacity."""
    return kpi.daily_kpi_by_rooms(*Store(spark, data_dir).bookings())


def daily_kpi_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy daily KPIs, which treat superseded inventory snapshots as active."""
    return kpi.daily_kpi_all_snapshots(*Store(spark, data_dir).bookings())


def kpi_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 12, 15)
) -> DataFrame:
    """Compute point-in-time daily KPIs as of ``moment``."""
    return kpi.daily_kpi_as_of(*Store(spark, data_dir).bookings(), moment)


def kpi_by_historic_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy using each hotel's room capacity on the night of stay."""
    return kpi.daily_kpi_by_historic_capacity(*Store(spark, data_dir).bookings())


def room_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active rooms per hotel and the row count used as standard occupancy's denominator."""
    return capacity.room_capacity(Store(spark, data_dir).inventory.read())
