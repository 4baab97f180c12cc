"""Revenue reports by month, channel and day, and across the portfolio.

``stays`` is the output of :func:`nightaudit.operators.nights.occupied_stays`, and ``totals`` is
its aggregate from :func:`nightaudit.operators.kpi.nightly_totals`. Monthly totals split stays at
month boundaries instead of exploding them into nights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import ratio, total
from nightaudit.functions.temporal import explode_date_range, month_start
from nightaudit.operators.groups import build_lookup_table
from nightaudit.operators.kpi import average_daily_rate
from nightaudit.operators.nights import (
    explode_by_month,
    explode_by_night,
    night_count,
    total_over_nights,
)
from nightaudit.operators.versions import booking_channel
from nightaudit.schemas import HOTEL_NIGHT_KEY, RESERVATION_KEY

HOTEL_MONTH_KEY = ["hotel_id", "stay_month"]


def period_rollup(stays: DataFrame) -> DataFrame:
    """Roll up room nights, reservations, revenue and ADR by hotel-month, hotel, month and overall."""
    first_month = F.min("stay_month").over(Window.partitionBy(*RESERVATION_KEY))
    hotel_months = (
        explode_by_month(stays)
        .groupBy(*RESERVATION_KEY, "stay_month")
        .agg(
            F.sum(night_count()).alias("nights"),
            total(total_over_nights()).alias("revenue"),
        )
        # Counting a reservation only in its first month makes the distinct count additive.
        .withColumn("begins", F.col("stay_month") == first_month)
        .groupBy(*HOTEL_MONTH_KEY)
        .agg(
            F.sum("nights").alias("nights"),
            total("revenue").alias("revenue"),
            F.count("*").alias("present"),
            F.count_if("begins").alias("begun"),
        )
    )
    rollup_level = F.expr(
        "array('hotel_month', 'hotel', 'month', 'total')[grouping_id()]"
    )
    reservation_count = F.expr("if(grouping(stay_month) = 1, sum(begun), sum(present))")
    return (
        hotel_months.cube(*HOTEL_MONTH_KEY)
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("nights").alias("room_nights"),
            reservation_count.alias("reservations"),
            total("revenue").alias("total_net_revenue"),
        )
        .select(
            "rollup_level",
            *HOTEL_MONTH_KEY,
            "room_nights",
            "reservations",
            "total_net_revenue",
            average_daily_rate("room_nights"),
        )
    )


def channel_mix(stays: DataFrame) -> DataFrame:
    """Aggregate room nights and revenue by hotel, month and booking channel."""
    # The window runs after aggregation, so each partition has only one row per channel.
    total_room_nights = F.sum("room_nights").over(Window.partitionBy(*HOTEL_MONTH_KEY))
    return (
        explode_by_month(stays)
        .withColumn("channel", booking_channel())
        .groupBy(*HOTEL_MONTH_KEY, "channel")
        .agg(
            F.sum(night_count()).alias("room_nights"),
            F.count_distinct("reservation_id").alias("reservations"),
            total(total_over_nights()).alias("net_revenue"),
        )
        .withColumn("adr", ratio("net_revenue", "room_nights"))
        .withColumn("night_share", ratio("room_nights", total_room_nights))
    )


def revenue_breakdown(stays: DataFrame) -> DataFrame:
    """Compute room and food-and-beverage revenue, tax and spend per guest night by hotel-month."""
    amount_columns = {
        "room_gross": "revenue_gross_amount",
        "room_net": "revenue_net_amount",
        "fnb_gross": "fnb_gross_amount",
        "fnb_net": "fnb_net_amount",
    }
    sums = (
        F.coalesce(total(total_over_nights(amount)), F.lit(0)).alias(name)
        for name, amount in amount_columns.items()
    )
    per_guest_night = ratio(
        F.expr("room_net + fnb_net"), F.expr("adult_nights + child_nights")
    )
    return (
        explode_by_month(stays)
        .groupBy(*HOTEL_MONTH_KEY)
        .agg(
            *sums,
            F.sum(total_over_nights("number_of_adults")).alias("adult_nights"),
            F.sum(total_over_nights("number_of_children")).alias("child_nights"),
        )
        .select(
            *HOTEL_MONTH_KEY,
            *amount_columns,
            F.expr("room_gross + fnb_gross - room_net - fnb_net as tax"),
            "adult_nights",
            "child_nights",
            per_guest_night.alias("net_per_guest_night"),
        )
    )


def rate_quantiles(
    stays: DataFrame,
    percent_levels: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of the nightly net rate per month, across all hotels.

    Uses mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = [level / 100 for level in percent_levels]
    rates = F.percentile_approx(
        F.col("revenue_net_amount").cast("double"), fractions, accuracy
    )
    return (
        explode_by_night(stays)
        .groupBy(month_start("night_of_stay").alias("stay_month"))
        .agg(F.count("*").alias("room_nights"), rates.alias("net_rate"))
        .withColumn("percent_level", F.lit(list(percent_levels)))
        .select(
            "stay_month",
            "room_nights",
            F.inline(F.arrays_zip("percent_level", "net_rate")),
        )
        .select("stay_month", "percent_level", "room_nights", "net_rate")
    )


def calendar_trend(totals: DataFrame) -> DataFrame:
    """Build each hotel's gap-filled daily series with rolling 7- and 28-day sums and weekly change."""
    hotel_window = Window.partitionBy("hotel_id").orderBy("night_of_stay")
    # Fill date gaps by extending each row to the day before the next, with zeros for added nights.
    fill_end = F.coalesce(
        F.date_sub(F.lead("night_of_stay").over(hotel_window), 1), "night_of_stay"
    )
    series = (
        totals.withColumn("until", fill_end)
        .withColumn("day", explode_date_range("night_of_stay", "until"))
        .selectExpr(
            "hotel_id",
            "day as night_of_stay",
            "if(day = night_of_stay, occupied_rooms, 0) as occupied_rooms",
            "if(day = night_of_stay, total_net_revenue, 0) as total_net_revenue",
        )
    )
    rolling_sums = {}
    for days in (7, 28):
        rolling_window = hotel_window.rowsBetween(1 - days, Window.currentRow)
        rolling_sums[f"rooms_{days}d"] = F.sum("occupied_rooms").over(rolling_window)
        rolling_sums[f"revenue_{days}d"] = F.sum("total_net_revenue").over(
            rolling_window
        )
    prior_week_revenue = F.lag("total_net_revenue", 7).over(hotel_window)
    return series.withColumns(
        {**rolling_sums, "week_before": prior_week_revenue}
    ).select(
        *series.columns,
        *rolling_sums,
        ratio("revenue_28d", "rooms_28d").alias("adr_28d"),
        F.expr("total_net_revenue - week_before as revenue_change_7d"),
    )


def top_nights(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return each hotel's top ``count`` nights by net revenue, breaking ties by latest night."""
    rank_window = Window.partitionBy("hotel_id").orderBy(
        F.desc("total_net_revenue"), F.desc("night_of_stay")
    )
    return (
        totals.withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= count)
        .select(
            "hotel_id",
            "revenue_rank",
            "night_of_stay",
            "total_net_revenue",
            average_daily_rate(),
        )
    )


def portfolio_rate_index(totals: DataFrame) -> DataFrame:
    """Index each hotel's mean nightly rate against that of all other hotels, where 100 is parity."""
    market = build_lookup_table(
        totals,
        ["night_of_stay"],
        (F.count("*") - 1).alias("other_hotels"),
        F.sum("occupied_rooms").alias("market_rooms"),
        total("total_net_revenue").alias("market_revenue"),
    )
    others_rate = ratio(
        F.expr("market_revenue - total_net_revenue"),
        F.expr("market_rooms - occupied_rooms"),
    )
    return (
        totals.join(market, "night_of_stay")
        .select(
            *HOTEL_NIGHT_KEY,
            ratio("total_net_revenue", "occupied_rooms").alias("hotel_rate"),
            "other_hotels",
            others_rate.alias("others_rate"),
        )
        .withColumn("rate_index", ratio(F.col("hotel_rate") * 100, "others_rate"))
    )
