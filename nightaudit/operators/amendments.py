"""Changes between reservation versions and their ingestion latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import ratio, total
from nightaudit.functions.temporal import seconds_between
from nightaudit.operators import groups, nights
from nightaudit.operators.groups import ChunkedWindow
from nightaudit.operators.versions import PRECEDENCE_COLUMNS, deduplicate_versions
from nightaudit.schemas import RESERVATION_KEY, VERSION_KEY


def version_changes(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare consecutive versions by status, arrival date, length of stay and value.

    A version's value is the net room revenue of all its segments, even those excluded from KPIs.
    """
    version_values = (
        nights.deduplicate_segments(segments)
        .groupBy(*VERSION_KEY)
        .agg(total(nights.total_over_nights()).alias("value"))
    )
    versions = (
        deduplicate_versions(headers)
        .join(version_values, VERSION_KEY, "left")
        .selectExpr(
            *RESERVATION_KEY,
            *PRECEDENCE_COLUMNS,
            "status",
            "arrival_date",
            "datediff(departure_date, arrival_date) as length",
            "coalesce(value, 0) as value",
        )
    )
    with_previous = ChunkedWindow(RESERVATION_KEY, sized_by=headers).annotate(
        versions,
        PRECEDENCE_COLUMNS,
        version_no=groups.position(),
        old=groups.previous_row("status", "arrival_date", "length", "value"),
    )
    return with_previous.filter("version_no > 1").selectExpr(
        "hotel_id",
        "reservation_id",
        "int(version_no) as version_no",
        "old.status as old_status",
        "status as new_status",
        "datediff(arrival_date, old.arrival_date) as arrival_shift",
        "length - old.length as length_change",
        "value - old.value as value_change",
    )


def status_transitions(headers: DataFrame) -> DataFrame:
    """Count status transitions per hotel, with the mean hours spent in the previous status.

    Consecutive versions with the same status form one period, timed from its first version.
    """
    reservation_window = ChunkedWindow(RESERVATION_KEY, sized_by=headers)
    versions = deduplicate_versions(headers).select(
        *RESERVATION_KEY, *PRECEDENCE_COLUMNS, F.lower("status").alias("status")
    )
    periods = reservation_window.annotate(
        versions, PRECEDENCE_COLUMNS, old=groups.previous_row("status")
    ).filter("old.status is distinct from status")
    transitions = reservation_window.annotate(
        periods.drop("old"),
        PRECEDENCE_COLUMNS,
        old=groups.previous_row("status", "updated_at"),
    ).filter("old is not null")
    seconds = seconds_between(F.col("old.updated_at"), F.col("updated_at"))
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("hotel_id", "from_status")
    )
    return (
        transitions.groupBy(
            "hotel_id",
            F.expr("old.status as from_status"),
            F.expr("status as to_status"),
        )
        .agg(F.count("*").alias("transitions"), F.sum(seconds).alias("seconds"))
        .withColumn("share", ratio("transitions", total_outgoing))
        .withColumn("mean_hours", ratio("seconds", F.col("transitions") * 3600))
        .drop("seconds")
    )


def delivery_lateness(
    headers: DataFrame, late_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Summarize latency per hotel, in seconds from a version's update to its first load.

    A version is *stale* if a newer version of its reservation had been loaded before it.
    """
    first_loads = groups.top_n_per_key(headers, VERSION_KEY, ["ingested_at"]).select(
        *RESERVATION_KEY,
        "ingested_at",
        "updated_at",
        seconds_between(F.col("updated_at"), F.col("ingested_at")).alias("delay"),
    )
    # Break ties by updated_at so versions in the same load never mark each other as stale.
    with_running_max = ChunkedWindow(RESERVATION_KEY, sized_by=headers).annotate(
        first_loads,
        ["ingested_at", "updated_at"],
        newest=groups.running_max("updated_at"),
    )
    counts = with_running_max.groupBy("hotel_id").agg(
        F.count("*").alias("versions"),
        F.expr("count_if(newest > updated_at) as stale_versions"),
        F.count_if(F.col("delay") > late_after // timedelta(seconds=1)).alias(
            "late_versions"
        ),
        F.max("delay").alias("max_delay"),
    )
    medians = groups.exact_median(first_loads, ["hotel_id"], "delay", sized_by=headers)
    return counts.join(medians, "hotel_id").selectExpr(
        "hotel_id",
        "versions",
        "stale_versions",
        "late_versions",
        "double(median) as median_delay",
        "double(max_delay) as max_delay",
    )
