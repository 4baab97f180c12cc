"""Forecasts, risk scores and other estimates from models fitted to the stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightaudit.models import cancellations, forecast, lost_demand, peers, rate_levels
from nightaudit.operators import kpi, nights
from nightaudit.schemas import HOTEL_NIGHT_KEY
from nightaudit.sources.store import Store


def rate_decomposition(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Decompose mean rates into a hotel price level, a nightly market factor and a residual."""
    stays = nights.occupied_stays(*Store(spark, data_dir).bookings())
    return rate_levels.decompose_rates(kpi.nightly_totals(stays), iterations)


def hotel_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster hotels by weekly occupancy pattern to identify peer groups."""
    return peers.cluster_hotels(
        nights.occupied_stays(*Store(spark, data_dir).bookings()), clusters
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, split_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Train on arrivals before ``split_date`` and score the cancellation risk of later arrivals."""
    store = Store(spark, data_dir)
    features = cancellations.booking_features(
        store.headers.read(), store.segments.read()
    )
    return cancellations.score_bookings(features, split_date)


def occupancy_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2026, 2, 1), days: int = 28
) -> DataFrame:
    """Return each hotel's forecast and booked rooms as of ``origin``, alongside current actuals."""
    bookings = Store(spark, data_dir).bookings()
    actuals = kpi.nightly_totals(nights.occupied_stays(*bookings))
    return (
        forecast.forecast_occupancy(*bookings, origin, days)
        .join(actuals, HOTEL_NIGHT_KEY, "left")
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            "booked_rooms",
            "coalesce(occupied_rooms, 0) as actual_rooms",
            "forecast_rooms",
        )
    )


def unconstrained_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rooms each hotel could have sold on its sold-out nights."""
    return lost_demand.unconstrained_demand(*Store(spark, data_dir).bookings())
