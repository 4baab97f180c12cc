"""Source feed metrics: volume, outages, bookings, cancellations, update bursts and data quality."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import ratio
from nightaudit.functions.temporal import (
    count_days_inclusive,
    seconds_between,
    timestamp_ntz_lit,
)
from nightaudit.operators.records import scan_files
from nightaudit.operators.validation import validate
from nightaudit.operators.versions import has_status
from nightaudit.schemas import RESERVATION_KEY

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_SIZE_BITS = 14


def daily_sketches(headers: DataFrame) -> DataFrame:
    """Return the header row count and a HyperLogLog sketch of reservations per ``load_day``."""
    reservation_key = F.concat_ws(":", "hotel_id", "reservation_id")
    return headers.groupBy(F.to_date("ingested_at").alias("load_day")).agg(
        F.count("*").alias("header_rows"),
        F.hll_sketch_agg(reservation_key, SKETCH_SIZE_BITS).alias("reservation_sketch"),
    )


def reservations_touched(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates of distinct reservations per day, month and 'all'."""
    periods = F.expr(
        "explode(array(string(load_day), left(string(load_day), 7), 'all'))"
    )
    return (
        sketches.withColumn("load_period", periods)
        .groupBy("load_period")
        .agg(
            F.sum("header_rows").alias("header_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("reservation_sketch")).alias(
                "reservations"
            ),
        )
    )


def feed_outages(headers: DataFrame, min_expected: float = 10) -> DataFrame:
    """Find date ranges in which a hotel unexpectedly sent no data.

    A gap is reported if the hotel's daily average predicts at least ``min_expected`` reservations
    during it. ``is_ongoing`` is true if the gap extends to the latest load across all hotels.
    """
    date_window = Window.partitionBy("hotel_id").orderBy("load_day")
    hotel_window = Window.partitionBy("hotel_id")
    span_days = count_days_inclusive(
        F.min("load_day").over(hotel_window), F.max("load_day").over(hotel_window)
    )
    return (
        headers.groupBy("hotel_id", F.to_date("ingested_at").alias("load_day"))
        .agg(F.count_distinct("reservation_id").alias("reservations"))
        .withColumn("per_day", F.sum("reservations").over(hotel_window) / span_days)
        .withColumn("next_load", F.lead("load_day").over(date_window))
        .withColumn(
            "latest_load", headers.agg(F.to_date(F.max("ingested_at"))).scalar()
        )
        .selectExpr(
            "hotel_id",
            "load_day + 1 as first_day",
            "coalesce(next_load - 1, latest_load) as last_day",
            "datediff(coalesce(next_load - 1, latest_load), load_day) * per_day as expected",
            "next_load is null as is_ongoing",
        )
        .filter(
            (F.col("expected") >= min_expected)
            & (F.col("first_day") <= F.col("last_day"))
        )
    )


def feed_quality(files: DataFrame) -> DataFrame:
    """Count files by status and records by outcome per ``poll_day``. Supports streaming input."""
    outcomes = ("accepted", "partial", "rejected")
    total_records = F.expr(" + ".join(f"{outcome}_records" for outcome in outcomes))
    return (
        validate(scan_files(files))
        .groupBy(F.to_date("ingested_at").alias("poll_day"))
        .agg(
            F.expr("count_if(coalesce(record_pos, 0) = 0) as files"),
            F.expr("count_if(file_status = 'ignored') as ignored_files"),
            F.expr("count_if(file_status = 'unreadable') as unreadable_files"),
            *(
                F.expr(f"count_if(outcome = '{name}') as {name}_records")
                for name in outcomes
            ),
        )
        .withColumn("reject_rate", ratio("rejected_records", total_records))
    )


def booking_events(headers: DataFrame) -> DataFrame:
    """Emit a booking event on each header's creation date and any cancellation on its update date."""
    events = F.expr("stack(2, date(created_at), false, date(updated_at), true)")
    return (
        headers.select(
            *RESERVATION_KEY, "status", events.alias("activity_day", "is_cancellation")
        )
        .filter(~F.col("is_cancellation") | has_status("cancelled"))
        .drop("status")
    )


def booking_pickup(events: DataFrame) -> DataFrame:
    """Count already deduplicated :func:`booking_events` per hotel and day."""
    return events.groupBy("hotel_id", "activity_day").agg(
        F.expr("count_if(not is_cancellation) as new_reservations"),
        F.expr("count_if(is_cancellation) as cancellations"),
    )


def update_bursts(headers: DataFrame, gap: timedelta, min_versions: int) -> DataFrame:
    """Find bursts of at least ``min_versions`` reservation versions, each less than ``gap`` apart.

    Updates in the same time bucket of width ``gap`` always belong to one burst. Sessionization
    therefore runs on buckets, so a source stuck in a loop adds no extra rows to the window.
    """
    gap_seconds = Decimal(gap // timedelta(microseconds=1)).scaleb(-6)
    update_seconds = seconds_between(
        timestamp_ntz_lit(datetime.min), F.col("updated_at")
    )
    updates = headers.withColumn(
        "slot", F.call_function("div", update_seconds, F.lit(gap_seconds))
    )

    bucket_window = Window.partitionBy(*RESERVATION_KEY).orderBy("slot")
    idle_seconds = seconds_between(
        F.lag("latest").over(bucket_window), F.col("earliest")
    )
    buckets = (
        updates.groupBy(*RESERVATION_KEY, "slot")
        .agg(F.min("updated_at").alias("earliest"), F.max("updated_at").alias("latest"))
        .withColumn(
            "opens_run",
            F.when(idle_seconds < gap_seconds, None).otherwise(F.col("earliest")),
        )
        .select(
            *RESERVATION_KEY,
            "slot",
            F.max("opens_run").over(bucket_window).alias("first_update"),
        )
    )
    return (
        updates.join(buckets, [*RESERVATION_KEY, "slot"])
        .groupBy("hotel_id", "reservation_id", "first_update")
        .agg(
            F.max("updated_at").alias("last_update"),
            F.count_distinct("reservation_hash").alias("versions"),
        )
        .filter(F.col("versions") >= min_versions)
    )
