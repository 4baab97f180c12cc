"""Predict cancellation probability using only features available at booking time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators import nights, versions
from nightaudit.schemas import RESERVATION_KEY, VERSION_KEY
from nightaudit.sources.folders import materialize

_FEATURES = {
    "channel": "channel",
    "first_status": "lower(status)",
    "log_lead": "log1p(greatest(datediff(arrival_date, date(created_at)), 0))",
    "log_length": "log1p(greatest(datediff(departure_date, arrival_date), 0))",
    "log_rate": "log1p(greatest(mean_rate, 0))",
    "log_adults": "log1p(greatest(adults, 0))",
    "has_children": "coalesce(children, 0) > 0",
    "has_segments": "adults is not null",
}


def booking_features(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each reservation's first-version features and latest ``is_cancelled`` label."""
    segment_stats = (
        nights.deduplicate_segments(segments)
        .groupBy(*VERSION_KEY)
        .agg(
            F.avg("revenue_net_amount").alias("mean_rate"),
            F.max("number_of_adults").alias("adults"),
            F.max("number_of_children").alias("children"),
        )
    )
    labels = versions.latest_versions(headers).select(
        *RESERVATION_KEY, versions.has_status("cancelled").alias("is_cancelled")
    )
    return (
        versions.first_versions(headers)
        .withColumn("channel", versions.booking_channel())
        .join(segment_stats, VERSION_KEY, "left")
        .join(labels, RESERVATION_KEY)
        .selectExpr(
            *RESERVATION_KEY,
            "arrival_date",
            "is_cancelled",
            *(f"{expression} as {name}" for name, expression in _FEATURES.items()),
        )
    )


def score_bookings(features: DataFrame, split_date: date) -> DataFrame:
    """Train on bookings arriving before ``split_date`` and predict ``risk`` for the rest.

    The model is a logistic regression. Channels are free text, so they are feature-hashed rather
    than indexed. A standard normal prior on the weights shrinks rare channels toward the mean.
    """
    features = materialize(features)
    is_train = F.col("arrival_date") < split_date
    train_df = features.filter(is_train)
    scoring_df = features.filter(~is_train)
    num_bookings, num_cancelled = train_df.agg(
        F.count("*"), F.count_if("is_cancelled")
    ).first()
    if 0 < num_cancelled < num_bookings:
        hasher = FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 12
        )
        regression = LogisticRegression(
            regParam=1 / num_bookings, standardization=False, tol=1e-5
        )
        model = Pipeline(stages=[hasher, regression]).fit(
            train_df.withColumn("label", F.col("is_cancelled").cast("double"))
        )
        scored_df = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed base rate.
        scored_df = scoring_df.withColumn(
            "risk", F.lit((num_cancelled + 1) / (num_bookings + 2))
        )
    return scored_df.select(
        "hotel_id", "reservation_id", "arrival_date", "is_cancelled", "risk"
    )
