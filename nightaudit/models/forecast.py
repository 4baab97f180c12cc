"""Forecast occupied rooms from on-the-books rooms and each hotel's recent average occupancy.

Training examples are built at weekly cutoffs before the forecast origin, for nights whose actuals
are known by the origin. A regression pooled across hotels learns booking retention and pickup at
each horizon. Data ingested at or after the origin is excluded to prevent leakage.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.operators import demand, kpi, nights
from nightaudit.schemas import HOTEL_NIGHT_KEY
from nightaudit.sources.folders import materialize


def forecast_occupancy(
    headers: DataFrame,
    segments: DataFrame,
    inventory: DataFrame,
    origin: date,
    days: int = 28,
    training_weeks: int = 12,
    level_weeks: int = 8,
) -> DataFrame:
    """Return ``booked_rooms`` and ``forecast_rooms`` for ``days`` nights starting at ``origin``.

    Only hotels with an occupied night before the origin are included. The model trains on the last
    ``training_weeks``. A hotel's level is its mean over the ``level_weeks`` before each cutoff.
    """
    origin_ts = datetime.combine(origin, time.min)
    inputs = (
        kpi.filter_loaded_before(headers, origin_ts),
        kpi.filter_loaded_before(segments, origin_ts),
        inventory,
    )
    totals = materialize(
        kpi.nightly_totals(nights.occupied_stays(*inputs)).drop("total_net_revenue")
    )
    booked_stays = demand.stays_on_the_books(*inputs)
    examples = materialize(
        _build_examples(totals, booked_stays, origin, days, training_weeks, level_weeks)
    )
    examples = examples.withColumn("features", _features())
    training_set = examples.filter("weeks_back > 0")
    scoring_set = examples.filter("weeks_back = 0")

    if training_set.filter("level > 0 and occupied_rooms > 0").isEmpty():
        predictions = scoring_set.withColumn("prediction", F.col("booked_rooms"))
    else:
        # Variance grows with the count, so down-weight errors for large hotels.
        regression = LinearRegression(
            labelCol="occupied_rooms",
            weightCol="weight",
            fitIntercept=False,
            regParam=1e-4,
        )
        model = regression.fit(
            training_set.withColumn("weight", F.expr("1 / (1 + level)"))
        )
        predictions = model.transform(scoring_set)
    return predictions.selectExpr(
        *HOTEL_NIGHT_KEY,
        "booked_rooms",
        "greatest(double(prediction), 0) as forecast_rooms",
    )


def _features() -> Column:
    log_horizon = F.log1p("days_ahead")
    base_features = [F.col(name) for name in ("booked_rooms", "level", "weekday_level")]
    return array_to_vector(
        F.array(*base_features, *(feature * log_horizon for feature in base_features))
    )


def _build_examples(
    totals: DataFrame,
    booked_stays: DataFrame,
    origin: date,
    days: int,
    training_weeks: int,
    level_weeks: int,
) -> DataFrame:
    """Build one row per hotel, cutoff (``weeks_back`` from the origin) and forecast night."""
    before_origin = F.col("night_of_stay") < origin
    cutoff = F.date_sub(F.lit(origin), F.col("weeks_back") * 7)

    def explode_cutoffs(df: DataFrame, min_weeks_back: int = 0) -> DataFrame:
        weeks_back = F.explode(F.sequence(F.lit(min_weeks_back), F.lit(training_weeks)))
        return df.withColumn("weeks_back", weeks_back).withColumn("moment", cutoff)

    grid = (
        explode_cutoffs(
            totals.groupBy("hotel_id").agg(F.min("night_of_stay").alias("opened"))
        )
        .filter("opened < moment")
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("night_of_stay", F.date_add("moment", "days_ahead"))
        .filter(before_origin | (F.col("weeks_back") == 0))
    )
    booked_at_cutoff = kpi.nightly_totals(
        explode_cutoffs(booked_stays, min_weeks_back=1)
        .filter("booked_on < moment and (replaced_on is null or moment <= replaced_on)")
        .withColumn("start_date", F.greatest("start_date", "moment"))
        .withColumn("end_date", F.least("end_date", F.date_add("moment", days - 1))),
        "weeks_back",
    ).selectExpr(*HOTEL_NIGHT_KEY, "weeks_back", "occupied_rooms as booked_then")
    weekday_rooms = (
        F.expr(f"sum(if(weekday(night_of_stay) = {weekday}, occupied_rooms, 0))")
        for weekday in range(7)
    )
    trailing_totals = (
        explode_cutoffs(totals.filter(before_origin))
        .filter(f"datediff(moment, night_of_stay) between 1 and {7 * level_weeks}")
        .groupBy("hotel_id", "weeks_back")
        .agg(
            F.sum("occupied_rooms").alias("rooms"),
            F.array(*weekday_rooms).alias("by_weekday"),
        )
    )
    weeks_open = f"least({level_weeks}, greatest(datediff(moment, opened) / 7, 1))"
    return (
        grid.join(totals, HOTEL_NIGHT_KEY, "left")
        .join(booked_at_cutoff, [*HOTEL_NIGHT_KEY, "weeks_back"], "left")
        .join(trailing_totals, ["hotel_id", "weeks_back"], "left")
        .selectExpr(
            *HOTEL_NIGHT_KEY,
            "weeks_back",
            "days_ahead",
            "occupied_rooms",
            "if(weeks_back = 0, occupied_rooms, booked_then) as booked_rooms",
            f"rooms / {weeks_open} / 7 as level",
            f"by_weekday[weekday(night_of_stay)] / {weeks_open} as weekday_level",
        )
        .fillna(0)
    )
