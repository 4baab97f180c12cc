"""Demand metrics: occupancy by room type, booking pace, pickup and cancellations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import ratio, total
from nightaudit.functions.temporal import (
    explode_date_range,
    month_start,
    timestamp_ntz_lit,
)
from nightaudit.operators import nights, versions
from nightaudit.operators.capacity import active_rooms
from nightaudit.operators.groups import build_key_filter
from nightaudit.operators.kpi import (
    filter_loaded_before,
    nightly_deltas,
    nightly_totals,
)
from nightaudit.operators.versions import has_status
from nightaudit.schemas import RESERVATION_KEY, ROOM_TYPE_KEY

PACE_DAYS = (0, 7, 14, 30, 60, 90)

_ARRIVAL_MONTH = ["hotel_id", "arrival_month"]


def room_type_occupancy(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute occupancy per room type and night. ``rooms_left`` is negative when overbooked."""
    # Aggregate before the join to avoid skew from popular room types.
    rooms_sold = nightly_totals(nights.active_stays(headers, segments), "room_type_id")
    return rooms_sold.join(
        active_rooms(inventory, *ROOM_TYPE_KEY), ROOM_TYPE_KEY
    ).select(
        *ROOM_TYPE_KEY,
        "night_of_stay",
        "occupied_rooms",
        F.expr("capacity as quantity"),
        F.expr("capacity - occupied_rooms as rooms_left"),
        ratio(F.col("occupied_rooms") * 100, "capacity").alias("occupancy_percentage"),
        F.expr("total_net_revenue as net_revenue"),
    )


def sold_out_streaks(occupancy: DataFrame) -> DataFrame:
    """Find runs of consecutive sold-out nights in the output of :func:`room_type_occupancy`."""
    row_number = F.row_number().over(
        Window.partitionBy(*ROOM_TYPE_KEY).orderBy("night_of_stay")
    )
    return (
        occupancy.filter("rooms_left <= 0")
        .withColumn("streak", F.date_sub("night_of_stay", row_number))
        .groupBy(*ROOM_TYPE_KEY, "streak")
        .agg(
            F.min("night_of_stay").alias("first_night"),
            F.max("night_of_stay").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
            (-F.min("rooms_left")).alias("max_overbooked"),
            total("net_revenue").alias("net_revenue"),
        )
        .drop("streak")
    )


def stays_on_the_books(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return stays that were on the books at the end of any day, in source event time.

    A stay is effective at the end of each day from ``booked_on`` (inclusive) to ``replaced_on``
    (exclusive). ``replaced_on`` is null for the current version.
    """
    # Only a day's last version is effective at midnight, so each window partition has at most one row per day.
    key = [*RESERVATION_KEY, "booked_on"]
    daily_versions = versions.latest_versions(
        versions.deduplicate_versions(headers).withColumn(
            "booked_on", F.to_date("updated_at")
        ),
        key,
    )
    replaced_on = F.lead("booked_on").over(
        Window.partitionBy(*RESERVATION_KEY).orderBy("booked_on")
    )
    effective_versions = daily_versions.withColumn("replaced_on", replaced_on).filter(
        ~has_status("cancelled")
    )
    stays = nights.valid_stays(effective_versions, segments)
    return stays.join(nights.listed_room_types(inventory), ROOM_TYPE_KEY)


def booking_pace(
    booked_stays: DataFrame, days_before: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Return rooms and revenue on the books at midnight ``days_before`` each hotel night."""
    # For a fixed lead time, a stay's effective period maps to a range of nights.
    clipped_stays = booked_stays.withColumn(
        "days_before", F.explode(F.lit(list(days_before)))
    ).withColumns(
        {
            "start_date": F.expr(
                "greatest(start_date, date_add(booked_on, days_before + 1))"
            ),
            "end_date": F.expr("least(end_date, date_add(replaced_on, days_before))"),
        }
    )
    return nightly_totals(clipped_stays, "days_before").withColumnsRenamed(
        {"occupied_rooms": "rooms", "total_net_revenue": "net_revenue"}
    )


def pickup_since(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute room and revenue deltas per hotel night from loads at or after ``cutoff``.

    Both states use the current inventory and include only reservations loaded since the cutoff.
    """
    recent_headers, recent_segments = (
        df.filter(F.col("ingested_at") >= timestamp_ntz_lit(cutoff)).select(
            *RESERVATION_KEY
        )
        for df in (headers, segments)
    )
    filter_affected = build_key_filter(
        recent_headers.union(recent_segments), RESERVATION_KEY
    )
    current_tables = filter_affected(headers), filter_affected(segments)
    previous_tables = (filter_loaded_before(df, cutoff) for df in current_tables)
    # Compute reservation sizes from the unfiltered segments. Otherwise key-only rows go through the
    # filter's shuffle, where a hot key compresses so well that Spark detects no skew to split.
    return nightly_deltas(
        old=nightly_totals(
            nights.occupied_stays(*previous_tables, inventory, sized_by=segments)
        ),
        new=nightly_totals(
            nights.occupied_stays(*current_tables, inventory, sized_by=segments)
        ),
    )


def guest_movements(headers: DataFrame) -> DataFrame:
    """Count arrivals, departures and stay-overs per hotel and ``day``.

    Used for front desk and housekeeping planning, so cancelled, no-show and waitlisted reservations
    are excluded. Stay-overs are derived from a running total to avoid exploding individual stays.
    """
    movements = F.expr("stack(2, arrival_date, 1, 0, departure_date, 0, 1)")
    date_window = Window.partitionBy("hotel_id").orderBy("move_day")
    return (
        versions.active_versions(headers)
        .filter(~has_status("no_show") & ~has_status("waiting_list"))
        .filter("arrival_date < departure_date")
        .select("hotel_id", movements.alias("move_day", "arrivals", "departures"))
        .groupBy("hotel_id", "move_day")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
        .withColumn("in_house", F.expr("sum(arrivals - departures)").over(date_window))
        .withColumn("next_move", F.lead("move_day").over(date_window))
        .withColumn("quiet_until", F.expr("if(in_house > 0, next_move - 1, move_day)"))
        .withColumn("day", explode_date_range("move_day", "quiet_until"))
        .selectExpr(
            "hotel_id",
            "day",
            "if(day = move_day, arrivals, 0) as arrivals",
            "if(day = move_day, departures, 0) as departures",
            "in_house - if(day = move_day, arrivals, 0) as stay_overs",
        )
    )


def cancellation_report(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Report cancellations, no-shows and cancelled nights and revenue per hotel and arrival month."""
    latest_headers = versions.latest_versions(headers).withColumn(
        "arrival_month", month_start("arrival_date")
    )
    counts = latest_headers.groupBy(*_ARRIVAL_MONTH).agg(
        F.count("*").alias("reservations"),
        F.count_if(has_status("cancelled")).alias("cancelled"),
        F.count_if(has_status("no_show")).alias("no_shows"),
    )
    cancelled_totals = (
        nights.valid_stays(latest_headers.filter(has_status("cancelled")), segments)
        .groupBy(*_ARRIVAL_MONTH)
        .agg(
            F.sum(nights.night_count()).alias("nights"),
            total(nights.total_over_nights()).alias("revenue"),
        )
    )
    return counts.join(cancelled_totals, _ARRIVAL_MONTH, "left").selectExpr(
        *counts.columns,
        "cancelled / reservations as cancellation_rate",
        "no_shows / reservations as no_show_rate",
        "coalesce(nights, 0) as cancelled_nights",
        "coalesce(revenue, 0) as cancelled_net_revenue",
    )


def booking_window_profile(headers: DataFrame) -> DataFrame:
    """Summarize lead time and length of stay for active reservations per hotel and arrival month.

    Percentiles are exact. They come from a histogram of day counts, bounded in size by the date range.
    """
    measures = F.expr("""stack(2, 'lead', datediff(arrival_date, date(created_at)),
                    'length', datediff(departure_date, arrival_date))""")
    measure_window = Window.partitionBy(*_ARRIVAL_MONTH, "measure")
    histogram = (
        versions.active_versions(headers)
        .withColumn("arrival_month", month_start("arrival_date"))
        .select(*_ARRIVAL_MONTH, measures.alias("measure", "days"))
        .groupBy(*_ARRIVAL_MONTH, "measure", "days")
        .agg(F.count("*").alias("times"))
        .withColumn("through", F.sum("times").over(measure_window.orderBy("days")))
        .withColumn("size", F.sum("times").over(measure_window))
    )

    def mean(measure: str) -> Column:
        return F.expr(f"sum(if(measure = '{measure}', days * times, 0)) / max(size)")

    def percentile(measure: str, percent: int) -> Column:
        condition = f"measure = '{measure}' and 100 * through >= {percent} * size"
        return F.expr(f"min(if({condition}, days, null))")

    return histogram.groupBy(*_ARRIVAL_MONTH).agg(
        F.max("size").alias("reservations"),
        mean("lead").alias("mean_lead"),
        percentile("lead", 50).alias("median_lead"),
        percentile("lead", 90).alias("p90_lead"),
        mean("length").alias("mean_length"),
        percentile("length", 50).alias("median_length"),
        percentile("length", 100).alias("max_length"),
    )
