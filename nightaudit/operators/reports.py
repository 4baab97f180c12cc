"""Validate report requests, select the requested nights and render the documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import format_trimmed_decimals, format_two_decimals
from nightaudit.functions.temporal import format_temporal, parse_date
from nightaudit.operators.field_checks import with_column_evaluated_once
from nightaudit.operators.groups import build_key_filter
from nightaudit.operators.kpi import KPI_COLUMNS, daily_kpi, with_kpis

EXPORT_TYPES = ("CSV", "HTML")

# Downstream report consumers depend on these exact strings.
CSV_HEADER = "HOTEL_ID,NIGHT_OF_STAY,OCCUPANCY_PERCENTAGE,TOTAL_NET_REVENUE,ADR"
NO_EXCLUDED_DATES_TEXT = "No dates excluded!"
FILE_NAME_TEMPLATE = "kpi_%s_%s_to_%s.%s"
FILE_NAME_DATE_FORMAT = "%Y_%m_%d"

_HTML_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Daily figures for hotel %2$s</title>
<style>
body { font: 15px/1.5 system-ui, sans-serif; margin: 2em auto; max-width: 46em; }
dl { display: grid; grid-template-columns: max-content auto; }
dt { font-weight: 600; }
table { border-collapse: collapse; font-variant-numeric: tabular-nums; }
th, td { border-bottom: 1px solid #ccc; padding: .3em 1.2em; text-align: right; }
</style>
</head>
<body>
<h1>Daily figures for hotel %2$s</h1>
<dl>
<dt>Report time</dt><dd>%1$s</dd>
<dt>Hotel</dt><dd>%2$s</dd>
<dt>From</dt><dd>%3$s</dd>
<dt>To</dt><dd>%4$s</dd>
<dt>Excluded dates</dt><dd>%5$s</dd>
</dl>
<table>
<thead>
<tr><th>Night</th><th>Occupancy</th><th>Net revenue</th><th>Average daily rate</th></tr>
</thead>
<tbody>
%6$s
</tbody>
</table>
</body>
</html>
"""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's arguments and add its file name, or report the first ``bad_argument``.

    Inputs are not trimmed. An unknown hotel or a reversed range is valid and yields an empty report.
    ``excluded`` lists the excluded dates as given. The parsed columns are null for invalid requests.
    """
    arguments = F.struct(
        parse_date("from_date").alias("from_date"),
        parse_date("to_date").alias("to_date"),
        F.coalesce(
            F.transform(F.split("exclude_dates", ","), lambda text: parse_date(text)),
            F.array(),
        ).alias("excluded"),
        F.coalesce(F.upper("export_type"), F.lit("CSV")).alias("export_type"),
    )
    bad_argument = (
        F.when(F.isnull("hotel_id"), "hotel_id")
        .when(F.isnull("from_date"), "from_date")
        .when(F.isnull("to_date"), "to_date")
        .when(F.exists("excluded", F.isnull), "exclude_dates")
        .when(~F.col("export_type").isin(*EXPORT_TYPES), "export_type")
    )
    file_name = F.format_string(
        FILE_NAME_TEMPLATE,
        "hotel_id",
        format_temporal(F.col("from_date"), FILE_NAME_DATE_FORMAT),
        format_temporal(F.col("to_date"), FILE_NAME_DATE_FORMAT),
        F.lower("export_type"),
    )
    parsed_columns = ("from_date", "to_date", "excluded", "export_type", "file_name")
    return (
        with_column_evaluated_once(requests, "arguments", arguments)
        .select("request_id", "hotel_id", "arguments.*")
        .withColumns({"bad_argument": bad_argument, "file_name": file_name})
        .selectExpr(
            "request_id",
            "hotel_id",
            "bad_argument",
            *(
                f"if(bad_argument is null, {name}, null) as {name}"
                for name in parsed_columns
            ),
        )
    )


def compute_requested_kpis(
    requests: DataFrame, headers: DataFrame, segments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute daily KPIs for the requested hotels, filtering out other hotels first.

    Inventory is not filtered, because the standard occupancy denominator uses all hotels' rows.
    """
    filter_hotels = build_key_filter(requests, ["hotel_id"])
    return daily_kpi(filter_hotels(headers), filter_hotels(segments), inventory)


def _requested_nights(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    # Include the year in the join key to avoid joining a request to its hotel's entire history.
    years = F.explode(F.sequence(F.year("from_date"), F.year("to_date")))
    return (
        requests.filter("from_date <= to_date")
        .withColumn("year", years)
        .join(kpis.withColumn("year", F.year("night_of_stay")), ["hotel_id", "year"])
        .filter("night_of_stay between from_date and to_date")
        .filter("not array_contains(excluded, night_of_stay)")
    )


def build_report_lines(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    """Return the daily KPIs for each validated request, numbered from the latest night."""
    line_no = F.row_number().over(
        Window.partitionBy("request_id").orderBy(F.desc("night_of_stay"))
    )
    return _requested_nights(requests, kpis).select(
        "request_id",
        line_no.alias("line_no"),
        "hotel_id",
        "night_of_stay",
        *KPI_COLUMNS,
    )


def find_changed_reports(
    requests: DataFrame, restated: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return restated night counts by change kind and the revenue delta per affected request.

    Expects validated requests. Room changes too small to affect a rounded KPI are ignored.
    """
    for state in ("old", "new"):
        totals = {
            "occupied_rooms": F.col(f"{state}_rooms"),
            "total_net_revenue": F.col(f"{state}_revenue"),
        }
        kpis = with_kpis(restated.withColumns(totals), inventory.filter("is_active"))
        restated = kpis.withColumn(state, F.struct(*KPI_COLUMNS)).drop(*KPI_COLUMNS)
    counts = (
        F.count_if(F.col("change_kind") == kind).cast("int").alias(f"nights_{kind}")
        for kind in ("added", "removed", "changed")
    )
    revenue_delta = F.expr(
        "coalesce(sum(new_revenue), 0) - coalesce(sum(old_revenue), 0) as revenue_gained"
    )
    changed_nights = restated.filter("old is distinct from new")
    return (
        _requested_nights(requests, changed_nights)
        .groupBy("request_id")
        .agg(*counts, revenue_delta)
    )


def _with_lines(requests: DataFrame, kpis: DataFrame, line: Column) -> DataFrame:
    """Add ``lines``, latest night first. A report has at most one line per day of its range."""
    night_and_line = F.struct("night_of_stay", line.alias("line"))
    reports = (
        _requested_nights(requests, kpis)
        .groupBy("request_id")
        .agg(
            F.sort_array(F.collect_list(night_and_line), asc=False)["line"].alias(
                "lines"
            )
        )
    )
    return requests.join(reports, "request_id", "left").withColumn(
        "lines", F.coalesce("lines", F.array())
    )


def render_csv_documents(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    """Return the ``file_name`` and rendered ``content`` for each validated CSV request."""
    cells = [
        "hotel_id",
        "night_of_stay",
        *(format_trimmed_decimals(F.col(name)) for name in KPI_COLUMNS),
    ]
    reports = _with_lines(
        requests.filter("export_type = 'CSV'"), kpis, F.concat_ws(",", *cells)
    )
    content = F.concat_ws("\n", F.lit(CSV_HEADER), "lines", F.lit(""))
    return reports.select("request_id", "file_name", content.alias("content"))


def format_display_cells() -> Column:
    """Format a night's KPIs for display: ``2026-05-31``, ``87.50%``, ``912.02 €``, ``130.00 €``."""
    occupancy, revenue, rate = (
        format_two_decimals(F.col(name)) for name in KPI_COLUMNS
    )
    return F.array(
        F.col("night_of_stay").cast("string"),
        F.concat(occupancy, F.lit("%")),
        F.concat(revenue, F.lit(" €")),
        F.concat(rate, F.lit(" €")),
    )


def render_html_documents(
    requests: DataFrame, kpis: DataFrame, report_time: datetime
) -> DataFrame:
    """Return the ``file_name`` and rendered ``content`` for each validated HTML request.

    ``excluded_text``, ``line_count`` and ``table_text`` expose the content without markup.
    Only numbers and dates are interpolated, so no HTML escaping is needed.
    """
    reports = _with_lines(
        requests.filter("export_type = 'HTML'"), kpis, format_display_cells()
    )
    excluded = F.array_join(F.col("excluded").cast("array<string>"), ", ")

    def render_table(prefix: str, separator: str, suffix: str) -> Column:
        def render_row(cells: Column) -> Column:
            return F.concat(
                F.lit(prefix), F.array_join(cells, separator), F.lit(suffix)
            )

        return F.array_join(F.transform("lines", render_row), "\n")

    content = F.format_string(
        _HTML_TEMPLATE,
        F.lit(f"{report_time:%Y-%m-%d %H:%M:%S}"),
        "hotel_id",
        F.col("from_date").cast("string"),
        F.col("to_date").cast("string"),
        "excluded_text",
        render_table("<tr><td>", "</td><td>", "</td></tr>"),
    )
    return reports.withColumn(
        "excluded_text",
        F.coalesce(F.nullif(excluded, F.lit("")), F.lit(NO_EXCLUDED_DATES_TEXT)),
    ).select(
        "request_id",
        "file_name",
        "excluded_text",
        F.size("lines").alias("line_count"),
        render_table("", "|", "").alias("table_text"),
        content.alias("content"),
    )
