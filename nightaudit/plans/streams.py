"""Queries that run the streaming jobs until all available input in ``data_dir`` is processed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs.kpi_table import DAILY_KPI
from nightaudit.schemas import RAW_RECORD_KEY
from nightaudit.sources.store import Store
from nightaudit.sources.tables import Table
from nightaudit.streaming import ingest, monitors

_RATE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 << 30)}


def _read_rate_limited_stream(table: Table) -> DataFrame:
    """Stream a table in size-limited micro-batches, so a backlog is checkpointed incrementally."""
    return table.read_stream(**_RATE_LIMIT_OPTIONS)


def stream_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all reservation files as a stream and return the daily KPI table."""
    store = Store.in_scratch(spark, history=data_dir)
    files = Store(spark, data_dir).reservation_files
    ingest.start_daily_kpi(files, store, **_RATE_LIMIT_OPTIONS).awaitTermination()
    return store.keyed_table(DAILY_KPI).read().drop("occupied_rooms")


def stream_current_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's current version, tracked from the header stream."""
    store = Store.in_scratch(spark, history=data_dir)
    monitors.start_tracking_reservations(
        _read_rate_limited_stream(store.headers), store
    ).awaitTermination()
    return (
        store.keyed_table(monitors.TRACKED_RESERVATIONS)
        .read()
        .drop(*RAW_RECORD_KEY, "source_filename")
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, unreadable files, and accepted and rejected records per day."""
    store = Store.in_scratch(spark, history=data_dir)
    files = _read_rate_limited_stream(Store(spark, data_dir).reservation_files)
    monitors.start_feed_quality(files, store).awaitTermination()
    return store.keyed_table(monitors.FEED_QUALITY).read()


def stream_booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated new bookings and cancellations per hotel and day."""
    store = Store.in_scratch(spark, history=data_dir)
    monitors.start_booking_pickup(
        _read_rate_limited_stream(store.headers), store
    ).awaitTermination()
    return store.keyed_table(monitors.BOOKING_PICKUP).read()


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, gap_minutes: float = 30.0, min_versions: int = 3
) -> DataFrame:
    """Detect bursts of updates to one reservation, e.g. from a source system stuck in a loop."""
    store = Store.in_scratch(spark, history=data_dir)
    monitors.start_edit_bursts(
        _read_rate_limited_stream(store.headers),
        store,
        gap=timedelta(minutes=gap_minutes),
        min_versions=min_versions,
    ).awaitTermination()
    return store.keyed_table(monitors.EDIT_BURSTS).read()
