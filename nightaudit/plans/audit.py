"""Data quality queries: rejected records, excluded reservations and store integrity issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators import activity, audits, rejects
from nightaudit.sources.store import Store


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reject reasons by month, field and message, to show what needs fixing upstream."""
    return rejects.reject_reasons(Store(spark, data_dir).rejects.read())


def unresolved_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations missing or stale in reports because their latest delivery was rejected."""
    store = Store(spark, data_dir)
    return rejects.unresolved_rejects(store.rejects.read(), store.headers.read())


def reject_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected versions that pass validation once ISO timestamps are allowed."""
    return rejects.revalidate(Store(spark, data_dir).rejects.read())


def overlapping_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations excluded from reports because their segments cover a night twice."""
    store = Store(spark, data_dir)
    return audits.overlapping_reservations(store.headers.read(), store.segments.read())


def stay_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nights within active reservations that no segment covers."""
    store = Store(spark, data_dir)
    return audits.stay_coverage_gaps(store.headers.read(), store.segments.read())


def inventory_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booked room types missing from the active inventory and the bookings this excludes."""
    return audits.inventory_mismatches(*Store(spark, data_dir).bookings())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all stored segment rows per hotel as included or excluded, with the reason."""
    return audits.revenue_reconciliation(*Store(spark, data_dir).bookings())


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that earlier loads duplicated or only partially wrote."""
    store = Store(spark, data_dir)
    return audits.store_integrity(store.headers.read(), store.segments.read())


def feed_silences(
    spark: SparkSession, data_dir: str, min_expected: float = 10.0
) -> DataFrame:
    """Detect likely feed outages: unusually long periods without data from a hotel."""
    return activity.feed_outages(Store(spark, data_dir).headers.read(), min_expected)


def rate_outliers(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Find nightly rates that are zero, negative, or outliers for their room type."""
    store = Store(spark, data_dir)
    return audits.rate_outliers(store.headers.read(), store.segments.read(), factor)
