"""Export reports as CSV and HTML files without modifying the store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import parse_integer
from nightaudit.jobs.kpi_table import DAILY_KPI
from nightaudit.operators import kpi, reports
from nightaudit.operators.groups import build_key_filter
from nightaudit.schemas import TOTAL_TYPE
from nightaudit.sources.documents import write_documents, written
from nightaudit.sources.folders import Folder, materialize
from nightaudit.sources.store import Store


class InvalidReportRequestError(ValueError):
    """Raised when a report argument is missing or malformed."""


def export_report(
    store: Store,
    hotel_id: int | str,
    from_date: date | str,
    to_date: date | str,
    *,
    exclude_dates: Sequence[date | str] = (),
    export_type: str = "CSV",
    export_folder: str = ".",
    report_time: datetime | None = None,
) -> str:
    """Write one hotel's daily KPIs, latest night first, and return the file path.

    The date range is inclusive. An existing report with the same name is overwritten.
    """
    arguments = {
        "hotel_id": hotel_id,
        "from_date": from_date,
        "to_date": to_date,
        "exclude_dates": ",".join(map(str, exclude_dates)) if exclude_dates else None,
        "export_type": export_type,
    }
    string_columns = {
        name: F.lit(None if value is None else str(value)).cast("string")
        for name, value in arguments.items()
    }
    request = reports.validate_requests(
        store.spark.sql("select 0 as request_id")
        .withColumns(string_columns)
        .withColumn("hotel_id", parse_integer("hotel_id"))
    )
    validated = request.select(
        "bad_argument", "hotel_id", "export_type", "file_name"
    ).first()
    if validated.bad_argument:
        raise InvalidReportRequestError(
            f"bad {validated.bad_argument}: {arguments[validated.bad_argument]!r}"
        )

    # Do not filter inventory: the standard occupancy denominator uses the rows of all hotels.
    headers, segments, inventory = store.bookings()
    hotel_filter = F.col("hotel_id") == validated.hotel_id
    kpis = kpi.daily_kpi(
        headers.filter(hotel_filter), segments.filter(hotel_filter), inventory
    )
    document = _render(request, kpis, validated.export_type, report_time)
    folder = Folder(store.spark, export_folder)
    write_documents(document.withColumnRenamed("file_name", "entry_name"), folder.uri())
    return f"{folder.path}/{validated.file_name}"


def export_requests(
    store: Store,
    requests: DataFrame,
    export_type: str,
    export_folder: str,
    report_time: datetime | None = None,
) -> DataFrame:
    """Export all valid requests of one type, 'CSV' or 'HTML', in a single pass over the store.

    Files are written to ``request_<id>/<file_name>``, so requests with the same file name do not
    collide and a rerun overwrites them. Returns the documents with their ``entry_name`` and the
    ``content`` that was written.
    """
    kpis = reports.compute_requested_kpis(requests, *store.bookings())
    documents = _render(
        reports.validate_requests(requests), kpis, export_type, report_time
    )
    return materialize(_write_request_reports(documents, export_folder))


def reissue_reports(
    store: Store,
    requests: DataFrame,
    restatements: DataFrame,
    export_folder: str,
    report_time: datetime | None = None,
) -> DataFrame:
    """Re-export only the reports affected by restatements and return a change summary for each.

    ``restatements`` is the output of :func:`nightaudit.jobs.kpi_table.refresh` for loads without
    new inventory. Reports are built from the refreshed table to avoid recomputing KPIs.
    """
    validated = reports.validate_requests(requests)
    changed_reports = materialize(
        reports.find_changed_reports(validated, restatements, store.inventory.read())
    )
    affected_requests = validated.join(changed_reports, "request_id", "left_semi")
    kpis = (
        store.keyed_table(DAILY_KPI)
        .read()
        .transform(build_key_filter(affected_requests, ["hotel_id"]))
    )
    csv, html = (
        _render(affected_requests, kpis, export_type, report_time)
        for export_type in ("CSV", "HTML")
    )
    documents = _write_request_reports(
        csv.union(html.select(csv.columns)), export_folder
    )
    files = materialize(documents.select("request_id", "file_name"))
    lines = reports.build_report_lines(affected_requests, kpis)
    revenues = lines.groupBy("request_id").agg(
        F.sum("total_net_revenue").alias("revenue")
    )
    return (
        files.join(changed_reports, "request_id")
        .join(revenues, "request_id", "left")
        .withColumn(
            "old_revenue",
            F.expr("coalesce(revenue, 0) - revenue_gained").cast(TOTAL_TYPE),
        )
        .withColumn("new_revenue", F.expr("coalesce(revenue, 0)").cast(TOTAL_TYPE))
        .drop("revenue", "revenue_gained")
    )


def _write_request_reports(documents: DataFrame, export_folder: str) -> DataFrame:
    folder = Folder(documents.sparkSession, export_folder)
    folder.create()
    entry_name = F.format_string("request_%s/%s", "request_id", "file_name")
    return written(documents.withColumn("entry_name", entry_name), folder.uri())


def _render(
    requests: DataFrame, kpis: DataFrame, export_type: str, report_time: datetime | None
) -> DataFrame:
    if export_type == "CSV":
        return reports.render_csv_documents(requests, kpis)
    if export_type == "HTML":
        return reports.render_html_documents(
            requests, kpis, report_time or datetime.now(UTC)
        )
    raise InvalidReportRequestError(f"bad export_type: {export_type!r}")
