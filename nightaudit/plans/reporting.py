"""Queries that validate report requests and build and export the requested reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.jobs import kpi_table
from nightaudit.jobs.export import export_requests, reissue_reports
from nightaudit.jobs.ingest import load_deliveries
from nightaudit.operators import reports
from nightaudit.sources.drop_folders import RESERVATIONS, open_deliveries
from nightaudit.sources.folders import create_scratch_folder
from nightaudit.sources.store import Store


def report_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed arguments and file name, or its first invalid argument."""
    return reports.validate_requests(
        Store(spark, data_dir).report_requests.read()
    ).selectExpr(
        "request_id",
        "bad_argument",
        "from_date",
        "to_date",
        "array_size(array_distinct(excluded)) as excluded_days",
        "export_type",
        "file_name",
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs for each valid request, numbered by night in descending order."""
    store = Store(spark, data_dir)
    requests = store.report_requests.read()
    kpis = reports.compute_requested_kpis(requests, *store.bookings())
    return reports.build_report_lines(reports.validate_requests(requests), kpis)


def kpi_csv_export(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Write a file for each CSV export request and return one row per exported line."""
    lines = F.split(F.expr(r"trim(trailing '\n' from content)"), "\n")
    return _export(spark, data_dir, "CSV", export_folder).select(
        "request_id", "file_name", F.posexplode(lines).alias("line_no", "line_text")
    )


def kpi_html_export(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Write a document for each HTML export request and return one row per document."""
    return _export(spark, data_dir, "HTML", export_folder).selectExpr(
        "request_id",
        "file_name",
        "excluded_text",
        "line_count",
        "table_text",
        "content as html",
    )


def report_reissue(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Load the reservation files into a scratch store and re-export the affected reports."""
    store = Store.in_scratch(spark, history=data_dir)
    kpi_table.refresh(store)
    load_deliveries(store, open_deliveries(spark, data_dir, RESERVATIONS))
    requests = Store(spark, data_dir).report_requests.read()
    export_folder = export_folder or create_scratch_folder(spark, "reports")
    return reissue_reports(store, requests, kpi_table.refresh(store), export_folder)


def _export(
    spark: SparkSession, data_dir: str, export_type: str, export_folder: str | None
) -> DataFrame:
    store = Store(spark, data_dir)
    export_folder = export_folder or create_scratch_folder(spark, "reports")
    return export_requests(
        store, store.report_requests.read(), export_type, export_folder
    )
