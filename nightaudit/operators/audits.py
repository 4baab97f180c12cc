"""Data quality audits for records that are excluded from or distort the daily KPIs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import total
from nightaudit.operators import nights
from nightaudit.operators.groups import exact_median, build_lookup_table
from nightaudit.operators.versions import has_status, latest_versions, active_versions
from nightaudit.schemas import RESERVATION_KEY, ROOM_TYPE_KEY, SEGMENT_KEY, VERSION_KEY
from nightaudit.sources.folders import materialize


def _coverage_deltas(stays: DataFrame) -> DataFrame:
    """Emit two deltas per segment: positive on its first night, negative the day after its last."""
    deltas = F.expr("""stack(2, start_date, 1, revenue_net_amount,
                    date_add(end_date, 1), -1, -revenue_net_amount)""")
    return stays.filter("start_date <= end_date").select(
        *RESERVATION_KEY, deltas.alias("first_night", "depth", "rate")
    )


def _coverage_spans(deltas: DataFrame) -> DataFrame:
    """Accumulate each reservation's deltas into spans of ``nights`` starting at ``first_night``.

    ``depth`` is the number of segments covering the span and ``rate`` is their summed price. Cost
    is independent of stay length, and each window partition has at most one row per day.
    """
    daily_deltas = deltas.groupBy(*RESERVATION_KEY, "first_night").agg(
        F.sum("depth").alias("depth"), F.sum("rate").alias("rate")
    )
    date_window = Window.partitionBy(*RESERVATION_KEY).orderBy("first_night")
    return daily_deltas.select(
        *RESERVATION_KEY,
        "first_night",
        F.datediff(F.lead("first_night").over(date_window), "first_night").alias(
            "nights"
        ),
        F.sum("depth").over(date_window).alias("depth"),
        F.sum("rate").over(date_window).alias("rate"),
    ).filter("nights is not null")


def overlapping_reservations(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Find current reservations with overlapping segments and report their nights and revenue."""
    stays = nights.build_stays(latest_versions(headers), segments)
    return (
        _coverage_spans(_coverage_deltas(stays))
        .filter("depth > 0")
        .groupBy("hotel_id", "reservation_id")
        .agg(
            F.sum("nights").alias("nights"),
            F.expr("sum(if(depth > 1, nights, 0)) as repeated_nights"),
            F.expr("min(if(depth > 1, first_night, null)) as first_repeated_night"),
            total(F.expr("rate * nights")).alias("net_revenue"),
        )
        .filter("repeated_nights > 0")
    )


def stay_coverage_gaps(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Find ranges of nights within active reservations that no segment covers."""
    active_headers = active_versions(headers).filter("arrival_date < departure_date")
    clipped_stays = nights.build_stays(active_headers, segments).withColumns(
        {
            "start_date": F.greatest("start_date", "arrival_date"),
            "end_date": F.least("end_date", F.date_sub("departure_date", 1)),
        }
    )
    stay_bounds = active_headers.selectExpr(
        *RESERVATION_KEY,
        "explode(array(arrival_date, departure_date)) as first_night",
        "0 as depth",
    )
    deltas = _coverage_deltas(clipped_stays).unionByName(
        stay_bounds, allowMissingColumns=True
    )
    return (
        _coverage_spans(deltas)
        .filter("depth = 0")
        .selectExpr(
            "hotel_id",
            "reservation_id",
            "first_night as gap_start",
            "date_add(first_night, nights - 1) as gap_end",
            "nights as gap_nights",
        )
    )


def inventory_mismatches(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find booked room types missing from active inventory, with ``cause`` and excluded revenue."""
    is_active = F.bool_or("is_active")
    room_types = inventory.groupBy(*ROOM_TYPE_KEY).agg(
        is_active.alias("type_is_active")
    )
    hotels = build_lookup_table(
        inventory, ["hotel_id"], is_active.alias("hotel_is_active")
    )
    cause = (
        F.when(F.col("was_listed"), "retired")
        .when(F.col("hotel_is_active"), "unknown_room_type")
        .otherwise("unknown_hotel")
    )
    booked_totals = (
        nights.active_stays(headers, segments)
        .groupBy(*ROOM_TYPE_KEY)
        .agg(
            F.sum(nights.night_count()).alias("room_nights"),
            F.count_distinct("reservation_id").alias("reservations"),
            total(nights.total_over_nights()).alias("net_revenue"),
            F.min("start_date").alias("first_night"),
            F.max("end_date").alias("last_night"),
        )
    )
    return (
        booked_totals.join(room_types, ROOM_TYPE_KEY, "left")
        .filter("type_is_active is not true")
        .join(hotels, "hotel_id", "left")
        .withColumn("was_listed", F.isnotnull("type_is_active"))
        .select(
            *ROOM_TYPE_KEY,
            cause.alias("cause"),
            *booked_totals.drop(*ROOM_TYPE_KEY).columns,
        )
    )


def revenue_reconciliation(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Aggregate all stored segment rows by hotel and first matching category (``fate``).

    The categories are 'no_header', 'superseded', 'copy', 'overlap', 'cancelled', 'mismatched' and
    'counted'. A hotel's 'counted' revenue equals the total revenue in its daily KPIs.
    """
    night_count = nights.night_count()
    revenue = nights.total_over_nights()
    measures = {
        "all_rows": F.count("*"),
        "all_nights": F.sum(night_count),
        "all_revenue": total(revenue),
        "kept_rows": F.lit(1),
        "kept_nights": F.max_by(night_count, "ingested_at"),
        "kept_revenue": F.max_by(revenue, "ingested_at"),
    }
    segment_totals = (
        segments.groupBy(*SEGMENT_KEY)
        .agg(
            F.max_by("room_type_id", "ingested_at").alias("room_type_id"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .groupBy(*VERSION_KEY, "room_type_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    overlaps = overlapping_reservations(headers, segments).select(
        *RESERVATION_KEY, "repeated_nights"
    )
    latest_headers = latest_versions(headers).join(overlaps, RESERVATION_KEY, "left")
    versions = (
        headers.select(*VERSION_KEY, F.lit(True).alias("has_header"))
        .distinct()
        .join(
            latest_headers.select(*VERSION_KEY, "status", "repeated_nights"),
            VERSION_KEY,
            "left",
        )
    )
    dedup_breakdown = F.expr("""stack(2, false, kept_rows, kept_nights, kept_revenue,
                    true, all_rows - kept_rows, all_nights - kept_nights,
                          all_revenue - kept_revenue)""").alias(
        "is_copy", "segments", "room_nights", "net_revenue"
    )
    category = (
        F.when(F.isnull("has_header"), "no_header")
        .when(F.isnull("status"), "superseded")
        .when(F.col("is_copy"), "copy")
        .when(F.isnotnull("repeated_nights"), "overlap")
        .when(has_status("cancelled"), "cancelled")
        .when(F.isnull("is_listed"), "mismatched")
        .otherwise("counted")
    )
    return (
        segment_totals.join(versions, VERSION_KEY, "left")
        .join(nights.listed_room_types(inventory), ROOM_TYPE_KEY, "left")
        .select("*", dedup_breakdown)
        .filter("segments > 0")
        .groupBy("hotel_id", category.alias("fate"))
        .agg(
            F.sum("segments").alias("segments"),
            F.sum("room_nights").alias("room_nights"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def store_integrity(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Find versions with duplicate or missing headers or segments, one row per ``problem``."""
    header_counts = headers.groupBy(*VERSION_KEY).agg(F.count("*").alias("header_rows"))
    segment_counts = segments.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("segment_rows"),
        F.count_distinct("stay_date_hash").alias("segments"),
    )
    problems = F.expr(
        """stack(4, 'no_segments', if(segment_rows is null, header_rows, null),
                    'no_header', if(header_rows is null, segment_rows, null),
                    'header_copies', header_rows - 1,
                    'segment_copies', segment_rows - segments)"""
    )
    current_hashes = latest_versions(headers).selectExpr(
        *RESERVATION_KEY, "reservation_hash as current_hash"
    )
    return (
        header_counts.join(segment_counts, VERSION_KEY, "full")
        .select(*VERSION_KEY, problems.alias("problem", "affected_rows"))
        .filter("affected_rows > 0")
        .join(current_hashes, RESERVATION_KEY, "left")
        .selectExpr(
            "hotel_id",
            "reservation_id",
            "reservation_hash",
            "problem",
            "affected_rows",
            "reservation_hash <=> current_hash as is_current",
        )
    )


def rate_outliers(
    headers: DataFrame, segments: DataFrame, factor: float = 3
) -> DataFrame:
    """Find active segments priced at 0 or less, or over ``factor`` times above or below the median.

    The median is exact and is computed over positive rates per hotel and room type.
    """
    columns = [
        "hotel_id",
        "reservation_id",
        "stay_date_hash",
        "room_type_id",
        "start_date",
    ]
    rate = F.col("revenue_net_amount")
    median = F.col("median")
    multiplier = Decimal(str(factor))
    segment_rates = materialize(
        nights.build_stays(active_versions(headers), segments).select(*columns, rate)
    )
    medians = exact_median(
        segment_rates.filter(rate > 0), ROOM_TYPE_KEY, "revenue_net_amount"
    )
    finding = (
        F.when(rate <= 0, "not_positive")
        .when(rate > median * multiplier, "high")
        .when(rate * multiplier < median, "low")
    )
    return (
        segment_rates.join(medians, ROOM_TYPE_KEY, "left")
        .withColumn("finding", finding)
        .filter("finding is not null")
        .select(*columns, rate, median.cast("double").alias("median_rate"), "finding")
    )
