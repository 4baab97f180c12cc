"""Derive current reservation versions and version history from the header log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.text import strip
from nightaudit.operators.groups import (
    ChunkedWindow,
    top_n_per_key,
    next_row,
    position,
    rough_key_filter,
)
from nightaudit.schemas import RESERVATION_KEY, VERSION_KEY

# The version with the highest values takes precedence. Rows loaded by this pipeline have a file ID
# and position, so they win ties against rows migrated from a legacy system, where those are null.
PRECEDENCE_COLUMNS = [
    "updated_at",
    "ingested_at",
    "file_id",
    "record_pos",
    "reservation_hash",
]


def has_status(status: str) -> Column:
    """Check whether the lowercased ``status`` column equals the given value."""
    return F.lower("status") == status


def booking_channel() -> Column:
    """Return a header's trimmed, lowercased booking channel, or 'unknown' if null or blank."""
    return F.coalesce(
        F.nullif(F.lower(strip("source_name")), F.lit("")), F.lit("unknown")
    )


def latest_versions(
    headers: DataFrame, per: Sequence[str] = RESERVATION_KEY
) -> DataFrame:
    """Return each reservation's latest header, regardless of late or duplicate deliveries."""
    return top_n_per_key(headers, per, [F.desc(name) for name in PRECEDENCE_COLUMNS])


def active_versions(headers: DataFrame) -> DataFrame:
    """Return the latest header of each reservation that is not cancelled."""
    return latest_versions(headers).filter(~has_status("cancelled"))


def deduplicate_versions(headers: DataFrame) -> DataFrame:
    """Deduplicate headers by version key, keeping the latest row."""
    return latest_versions(headers, per=VERSION_KEY)


def first_versions(headers: DataFrame) -> DataFrame:
    """Return the earliest version of each reservation."""
    return top_n_per_key(
        deduplicate_versions(headers), RESERVATION_KEY, PRECEDENCE_COLUMNS
    )


def latest_version_agg(headers: DataFrame) -> Column:
    """Build an aggregate that returns the latest header as a struct, without the reservation key."""
    value_columns = [
        name
        for name in headers.columns
        if name not in (*RESERVATION_KEY, *PRECEDENCE_COLUMNS)
    ]
    return F.max(F.struct(*PRECEDENCE_COLUMNS, *value_columns))


def latest_with_version_count(headers: DataFrame) -> DataFrame:
    """Return :func:`latest_versions` with each reservation's distinct version count, ``versions``."""
    return (
        deduplicate_versions(headers)
        .groupBy(*RESERVATION_KEY)
        .agg(
            latest_version_agg(headers).alias("winner"), F.count("*").alias("versions")
        )
        .select(*RESERVATION_KEY, "winner.*", "versions")
    )


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, hash_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming headers or segments that are not yet stored, matching on ``hash_columns``.

    Among duplicates, the earliest file's row is kept, so a redelivery never advances the load time.
    Within that file the last row is kept, so it still takes precedence over earlier records.

    Incoming rows are shuffled once, along with potentially matching stored hashes, which rank first.
    """
    stored_hashes = (
        stored.select(*hash_columns)
        .dropna()
        .transform(rough_key_filter(incoming, hash_columns))
    )
    combined = incoming.withColumn("_is_new", F.lit(True)).unionByName(
        stored_hashes.withColumn("_is_new", F.lit(False)), allowMissingColumns=True
    )
    order_by = ["_is_new", "ingested_at", "file_id", F.desc("record_pos")]
    return (
        top_n_per_key(combined, hash_columns, order_by)
        .filter("_is_new")
        .drop("_is_new")
    )


def version_history(headers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one numbered row per version, over ``[valid_from, valid_to)``.

    Intervals use the source's event time, so late-arriving versions are ordered correctly. Versions
    with equal timestamps are all kept, and the superseded ones get an empty interval.
    """
    numbered = ChunkedWindow(RESERVATION_KEY, sized_by=headers).annotate(
        deduplicate_versions(headers),
        PRECEDENCE_COLUMNS,
        version_no=position(),
        successor=next_row("updated_at"),
    )
    return numbered.selectExpr(
        "hotel_id",
        "reservation_id",
        "int(version_no) as version_no",
        "reservation_hash",
        "status",
        "arrival_date",
        "departure_date",
        "updated_at as valid_from",
        "successor.updated_at as valid_to",
        "successor is null as is_current",
    )
