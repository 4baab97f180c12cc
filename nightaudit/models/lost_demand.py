"""Estimate unconstrained demand for sold-out hotel nights.

Once a night sells out, its demand is censored. The booking curve shows how many days ahead that
happened. The hotel's nights that never sold out provide a baseline: the mean rooms on the books at
that lead time, and the mean pickup afterwards, net of cancellations.

A night pacing ahead of the baseline would also have had more pickup, unless the difference is
noise. Baseline pickup is therefore scaled by the night's pace ratio, shrunk toward 1 for small room
counts. This is the posterior mean for Poisson bookings with a gamma-distributed rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.operators import demand
from nightaudit.operators.capacity import active_rooms
from nightaudit.operators.kpi import nightly_totals
from nightaudit.schemas import HOTEL_NIGHT_KEY
from nightaudit.sources.folders import materialize

CHECKPOINTS = (0, 1, 2, 3, 5, 7, 10, 14, 21, 30, 45, 60, 90)

# Sentinel checkpoint for the final number of rooms sold.
_FINAL_CHECKPOINT = -1


def unconstrained_demand(
    headers: DataFrame,
    segments: DataFrame,
    inventory: DataFrame,
    demand_cv: float = 0.3,
) -> DataFrame:
    """Estimate demand for each hotel night whose ``occupied_rooms`` reach ``capacity``.

    ``full_days_before`` is the earliest checkpoint at which the night was sold out, or null if it
    only sold out on the day. ``estimated_demand`` is at least the rooms sold, and ``turned_away``
    is the excess. ``demand_cv`` is the assumed coefficient of variation of demand across nights.
    """
    curves = materialize(_booking_curves(headers, segments, inventory))
    last_update = headers.agg(F.to_date(F.max("updated_at"))).scalar()
    baseline = _baseline_curves(curves.filter(F.col("night_of_stay") < last_update))
    prior_rooms = f"double({1 / demand_cv**2})"
    pace_ratio = f"(rooms + {prior_rooms}) / (usual_rooms + {prior_rooms})"
    estimate = (
        f"greatest(occupied_rooms, rooms + coalesce(usual_gain * {pace_ratio}, 0))"
    )
    return (
        curves.filter("occupied_rooms >= capacity and days_before = full_at")
        .join(baseline, ["hotel_id", "days_before"], "left")
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            "capacity",
            "occupied_rooms",
            f"nullif(full_at, {_FINAL_CHECKPOINT}) as full_days_before",
            f"{estimate} as estimated_demand",
            f"{estimate} - occupied_rooms as turned_away",
        )
    )


def _booking_curves(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return ``rooms`` per night and checkpoint, with final occupancy and the earliest sellout."""
    stays = materialize(
        demand.stays_on_the_books(headers, segments, inventory).select(
            "hotel_id",
            "start_date",
            "end_date",
            "revenue_net_amount",
            "booked_on",
            "replaced_on",
        )
    )
    rooms_sold = nightly_totals(stays.filter("replaced_on is null")).selectExpr(
        *HOTEL_NIGHT_KEY,
        f"{_FINAL_CHECKPOINT} as days_before",
        "occupied_rooms as rooms",
    )
    night_window = Window.partitionBy(*HOTEL_NIGHT_KEY)
    return (
        demand.booking_pace(stays, CHECKPOINTS)
        .select(rooms_sold.columns)
        .union(rooms_sold)
        .join(active_rooms(inventory, "hotel_id").filter("capacity > 0"), "hotel_id")
        .withColumns(
            {
                "occupied_rooms": F.expr(
                    f"sum(if(days_before = {_FINAL_CHECKPOINT}, rooms, 0))"
                ).over(night_window),
                "full_at": F.expr("max(if(rooms >= capacity, days_before, null))").over(
                    night_window
                ),
            }
        )
    )


def _baseline_curves(past_curves: DataFrame) -> DataFrame:
    """Average rooms and remaining pickup per hotel and checkpoint over nights never sold out."""
    checkpoint_totals = (
        F.expr(f"struct({days}, sum(if(is_open and days_before = {days}, rooms, 0)))")
        for days in CHECKPOINTS
    )
    # Nights without any booking have no curve, but they count as open nights.
    open_nights = """datediff(max(night_of_stay), min(night_of_stay)) + 1
                     - count_if(days_before = full_at)"""
    return (
        past_curves.withColumn("is_open", F.isnull("full_at"))
        .groupBy("hotel_id")
        .agg(
            F.expr(f"{open_nights} as open_nights"),
            F.expr(
                f"sum(if(is_open and days_before = {_FINAL_CHECKPOINT}, rooms, 0)) as sold"
            ),
            F.array(*checkpoint_totals).alias("curve"),
        )
        .selectExpr(
            "hotel_id", "open_nights", "sold", "inline(curve) as (days_before, booked)"
        )
        .selectExpr(
            "hotel_id",
            "days_before",
            "try_divide(booked, open_nights) as usual_rooms",
            "try_divide(sold - booked, open_nights) as usual_gain",
        )
    )
