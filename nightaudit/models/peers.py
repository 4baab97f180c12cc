"""Cluster hotels by their day-of-week occupancy pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.nights import explode_by_night
from nightaudit.sources.folders import materialize

_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_HOTELS_PER_TASK = 50_000


def weekday_profiles(stays: DataFrame) -> DataFrame:
    """Return each hotel's ``room_nights`` and their share by day of the week."""
    shares = (
        F.expr(f"count_if(weekday(night_of_stay) = {index}) / count(*) as {name}")
        for index, name in enumerate(_WEEKDAYS)
    )
    return (
        explode_by_night(stays)
        .groupBy("hotel_id")
        .agg(F.count("*").alias("room_nights"), *shares)
    )


def cluster_hotels(
    stays: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each hotel a ``cluster`` using the best of several k-means fits on weekday profiles.

    K-means sampling depends on partitioning, so both seeds and partitioning are fixed for reproducibility.
    """
    profiles = materialize(weekday_profiles(stays))
    hotel_count = profiles.count()
    assignments = profiles.withColumn("cluster", F.lit(0))
    if hotel_count > 1:
        features = (
            profiles.repartition(1 + hotel_count // _HOTELS_PER_TASK, "hotel_id")
            .sortWithinPartitions("hotel_id")
            .withColumn("features", array_to_vector(F.array(*_WEEKDAYS)))
        )
        kmeans = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, tol=1e-4)
        models = (kmeans.setSeed(seed).fit(features) for seed in range(num_runs))
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    return assignments.selectExpr(
        "hotel_id", "room_nights", "fri + sat as weekend_share", "cluster"
    )
