"""Current versions and change history of reservations and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs import maintenance
from nightaudit.operators import activity, amendments, capacity, nights, versions
from nightaudit.schemas import HEADERS, RAW_RECORD_KEY
from nightaudit.sources.store import Store


def latest_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest header and the version count for each reservation."""
    latest = versions.latest_with_version_count(Store(spark, data_dir).headers.read())
    return latest.select(*HEADERS.names(without=RAW_RECORD_KEY), "versions")


def current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated segments of each reservation's current version."""
    store = Store(spark, data_dir)
    return nights.current_segments(store.headers.read(), store.segments.read())


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with the validity interval of each reservation version."""
    return maintenance.write_version_history(Store.in_scratch(spark, history=data_dir))


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amendment's changes to status, arrival, length of stay and room revenue."""
    store = Store(spark, data_dir)
    return amendments.version_changes(store.headers.read(), store.segments.read())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reservation status transitions and their durations per hotel."""
    return amendments.status_transitions(Store(spark, data_dir).headers.read())


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hotel's ingestion lag and the number of versions superseded before loading."""
    return amendments.delivery_lateness(Store(spark, data_dir).headers.read())


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room types added, removed or resized between consecutive snapshots."""
    return capacity.inventory_changes(Store(spark, data_dir).inventory.read())


def approx_distinct_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reservations with activity per load day, per month and overall."""
    summaries = maintenance.write_daily_activity(
        Store.in_scratch(spark, history=data_dir)
    )
    return activity.reservations_touched(summaries)
