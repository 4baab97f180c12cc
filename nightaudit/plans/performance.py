"""Revenue management reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators import demand, kpi, nights, revenue
from nightaudit.sources.store import Store


def _load_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return nights.occupied_stays(*Store(spark, data_dir).bookings())


def kpi_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate room nights, revenue and ADR by hotel and month, by hotel, by month and overall."""
    return revenue.period_rollup(_load_stays(spark, data_dir))


def kpi_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per hotel, with rolling sums and week-over-week change."""
    return revenue.calendar_trend(kpi.nightly_totals(_load_stays(spark, data_dir)))


def top_revenue_nights(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each hotel's top nights by net room revenue."""
    return revenue.top_nights(kpi.nightly_totals(_load_stays(spark, data_dir)), count)


def portfolio_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's average rate with that of all other hotels on the same night."""
    return revenue.portfolio_rate_index(
        kpi.nightly_totals(_load_stays(spark, data_dir))
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate room nights and revenue by hotel, month and booking channel."""
    return revenue.channel_mix(_load_stays(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly room and F&B revenue (gross and net) and spend per guest night."""
    return revenue.revenue_breakdown(_load_stays(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of nightly net rates per stay month."""
    return revenue.rate_quantiles(_load_stays(spark, data_dir))


def room_type_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rooms sold with rooms available per room type and night."""
    return demand.room_type_occupancy(*Store(spark, data_dir).bookings())


def sold_out_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive nights on which a room type was sold out or overbooked."""
    return demand.sold_out_streaks(room_type_occupancy(spark, data_dir))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-the-books rooms and revenue per hotel and night at fixed lead times."""
    return demand.booking_pace(
        demand.stays_on_the_books(*Store(spark, data_dir).bookings())
    )


def pickup_report(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Compute the change in rooms and revenue per hotel and night since an earlier report."""
    return demand.pickup_since(*Store(spark, data_dir).bookings(), since)


def guest_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, departures and stay-overs per hotel and day."""
    return demand.guest_movements(Store(spark, data_dir).headers.read())


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and no-show rates per hotel and arrival month."""
    store = Store(spark, data_dir)
    return demand.cancellation_report(store.headers.read(), store.segments.read())


def booking_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize booking lead time and length of stay per hotel and arrival month."""
    return demand.booking_window_profile(Store(spark, data_dir).headers.read())
