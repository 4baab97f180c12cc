"""Derive reportable room nights from stored reservation versions and segments.

A *stay* is a segment joined to its header. All business rules are applied to stays, and only the
stays that pass are exploded into nights.

Order matters. Filtering on status or dates before selecting the current version would select an
older version, and filtering on dates before the overlap check would miss overlaps outside the range.

Segments are shuffled once, by version, and that partitioning is reused for the join, deduplication
and overlap check. Only the segments of reservations too large for one task are reduced beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.temporal import (
    count_days_inclusive,
    explode_date_range,
    month_start,
)
from nightaudit.operators.groups import SkewedKeys, top_n_per_key, build_lookup_table
from nightaudit.operators.versions import has_status, latest_versions, active_versions
from nightaudit.schemas import (
    RESERVATION_KEY,
    ROOM_TYPE_KEY,
    SEGMENT_KEY,
    SEGMENT_VALUE_COLUMNS,
    VERSION_KEY,
)

_NUM_SALT_BUCKETS = 4096


def night_count() -> Column:
    """Return the number of nights a segment covers."""
    return count_days_inclusive("start_date", "end_date")


def total_over_nights(amount_col: str = "revenue_net_amount") -> Column:
    """Multiply a segment's nightly amount by its number of nights."""
    return night_count().cast("bigint") * F.col(amount_col)


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the most recently ingested row for each segment of each version."""
    return top_n_per_key(segments, SEGMENT_KEY, [F.desc("ingested_at")])


def _join_then_deduplicate(versions: DataFrame, segments: DataFrame) -> DataFrame:
    version_window = Window.partitionBy(*VERSION_KEY).orderBy(
        "stay_date_hash", F.desc("_loaded_at")
    )
    return (
        segments.selectExpr(
            *SEGMENT_KEY, *SEGMENT_VALUE_COLUMNS, "ingested_at as _loaded_at"
        )
        .join(versions, VERSION_KEY)
        .withColumn("_hash_before", F.lag("stay_date_hash").over(version_window))
        .withColumn("copies", F.count("*").over(Window.partitionBy(*SEGMENT_KEY)))
        .filter("stay_date_hash is distinct from _hash_before")
        .drop("_loaded_at", "_hash_before")
    )


def _deduplicate_then_join(versions: DataFrame, segments: DataFrame) -> DataFrame:
    """Deduplicate, then join on a salted key, replicating each header only to the buckets it uses."""
    salt = F.pmod(F.xxhash64("stay_date_hash"), _NUM_SALT_BUCKETS).alias("_slice")
    salted_versions = (
        segments.select(*VERSION_KEY, salt).distinct().join(versions, VERSION_KEY)
    )
    latest_values = (
        F.max_by(name, "ingested_at").alias(name) for name in SEGMENT_VALUE_COLUMNS
    )
    return (
        segments.groupBy(*SEGMENT_KEY)
        .agg(*latest_values, F.count("*").alias("copies"), salt)
        .join(salted_versions, [*VERSION_KEY, "_slice"])
        .drop("_slice")
    )


def build_stays(versions: DataFrame, segments: DataFrame) -> DataFrame:
    """Join segments to the headers of the given versions.

    The most recently ingested row of each segment is kept; ``copies`` is its stored row count.
    """
    skewed_keys = SkewedKeys(RESERVATION_KEY, segments)
    return _join_then_deduplicate(versions, skewed_keys.outside(segments)).unionByName(
        _deduplicate_then_join(
            skewed_keys.within(versions), skewed_keys.within(segments)
        )
    )


def current_segments(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the segments of every current version, regardless of status or overlaps."""
    return build_stays(latest_versions(headers), segments).select(
        "hotel_id",
        "reservation_id",
        "stay_date_hash",
        "reservation_hash",
        "status",
        "arrival_date",
        "departure_date",
        *SEGMENT_VALUE_COLUMNS,
        "copies",
    )


def valid_stays(
    versions: DataFrame, segments: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Like :func:`build_stays`, but exclude reversed date ranges and versions with overlapping stays.

    Skewed reservations are detected from ``segments``, or from ``sized_by`` if given, which must
    contain all of the segments.
    """
    has_nights = F.expr("start_date <= end_date")
    # Counting by ID is much cheaper than counting by hash, and a reservation's row count is an
    # upper bound for each of its versions.
    skewed_keys = SkewedKeys(
        RESERVATION_KEY, segments if sized_by is None else sized_by
    )
    # Two segments with the same start date are enough to detect an overlap. Dropping the rest does
    # not change the result, and bounds a version's row count by its number of distinct dates.
    deduplicated = deduplicate_segments(skewed_keys.within(segments)).filter(has_nights)
    trimmed = top_n_per_key(
        deduplicated, [*VERSION_KEY, "start_date"], ["end_date"], keep=2
    )
    bounded_segments = skewed_keys.outside(segments).unionByName(trimmed)
    stays = (
        _join_then_deduplicate(versions, bounded_segments)
        .filter(has_nights)
        .drop("copies")
    )
    version_window = Window.partitionBy(*VERSION_KEY)
    has_overlap = F.lag("end_date").over(version_window.orderBy("start_date")) >= F.col(
        "start_date"
    )
    return (
        stays.withColumn("_clashes", has_overlap)
        .withColumn("_clashes", F.max("_clashes").over(version_window))
        .filter("_clashes is not true")
        .drop("_clashes")
    )


def listed_room_types(inventory: DataFrame) -> DataFrame:
    """Return the active inventory's room types, even with zero quantity, flagged ``is_listed``."""
    return build_lookup_table(
        inventory.filter("is_active"), ROOM_TYPE_KEY, F.lit(True).alias("is_listed")
    )


def active_stays(headers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the stays of current versions that are not cancelled and have no overlaps."""
    return valid_stays(active_versions(headers), segments)


def occupied_stays(
    headers: DataFrame,
    segments: DataFrame,
    inventory: DataFrame,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return the stays that count as occupied rooms, including no-shows and provisional bookings.

    See :func:`valid_stays` for ``sized_by``.
    """
    stays = valid_stays(active_versions(headers), segments, sized_by)
    return stays.join(listed_room_types(inventory), ROOM_TYPE_KEY)


def explode_by_night(stays: DataFrame) -> DataFrame:
    """Return one row per ``night_of_stay``, end date inclusive. Amounts are repeated, not split."""
    return stays.withColumn(
        "night_of_stay", explode_date_range("start_date", "end_date")
    )


def explode_by_month(stays: DataFrame) -> DataFrame:
    """Return one row per ``stay_month`` that a stay spans, with its dates clipped to that month."""
    months = F.sequence(
        month_start("start_date"), month_start("end_date"), F.expr("interval 1 month")
    )
    return stays.withColumn("stay_month", F.explode(months)).withColumns(
        {
            "start_date": F.greatest("start_date", "stay_month"),
            "end_date": F.least("end_date", F.last_day("stay_month")),
        }
    )


def reservation_nights(
    headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build the fact table with one row per night of each current reservation without overlaps.

    Cancelled nights and nights with unlisted room types are retained and flagged.
    """
    stays = valid_stays(latest_versions(headers), segments)
    return stays.join(listed_room_types(inventory), ROOM_TYPE_KEY, "left").select(
        "reservation_hash",
        "hotel_id",
        "reservation_id",
        "status",
        "arrival_date",
        "departure_date",
        "source_name",
        "source_id",
        "created_at",
        "updated_at",
        "ingested_at",
        explode_date_range("start_date", "end_date").alias("stay_night"),
        *SEGMENT_VALUE_COLUMNS,
        F.isnull("is_listed").alias("is_inventory_mismatched"),
        has_status("cancelled").alias("is_cancelled"),
    )
