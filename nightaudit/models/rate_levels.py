"""Decompose mean rates into a price level per hotel times a market factor per night.

A simple nightly average is biased by the mix of hotels that sold rooms that night. Fitting both
effects jointly, by alternating means of the log rates, controls for that mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import ratio
from nightaudit.schemas import HOTEL_NIGHT_KEY
from nightaudit.sources.folders import materialize


def decompose_rates(totals: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose the mean rate of each hotel night with positive revenue.

    The rate is the product of ``hotel_level``, ``night_factor`` and ``residual_factor``.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    log_rate = F.log(ratio("total_net_revenue", "occupied_rooms")).alias("log_rate")
    positive_totals = totals.filter("total_net_revenue > 0")
    observations = materialize(
        positive_totals.select(*HOTEL_NIGHT_KEY, log_rate)
    ).repartition("hotel_id")

    hotel_effect = F.expr("avg(log_rate - night_effect)").over(
        Window.partitionBy("hotel_id")
    )
    fitted = observations.withColumn("night_effect", F.lit(0.0))
    for _ in range(iterations):
        with_hotel_effects = fitted.withColumn("hotel_effect", hotel_effect).drop(
            "night_effect"
        )
        # Safe to broadcast: there is one row per date, regardless of the number of hotels. This
        # lets every iteration reuse the single shuffle of the observations by hotel.
        night_effects = F.broadcast(
            with_hotel_effects.groupBy("night_of_stay").agg(
                F.expr("avg(log_rate - hotel_effect) as night_effect")
            )
        )
        fitted = observations.join(night_effects, "night_of_stay")
    return with_hotel_effects.join(night_effects, "night_of_stay").selectExpr(
        *HOTEL_NIGHT_KEY,
        "exp(hotel_effect) as hotel_level",
        "exp(night_effect) as night_factor",
        "exp(log_rate - hotel_effect - night_effect) as residual_factor",
    )
