"""Command-line interface. Run with ``python -m nightaudit <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from nightaudit.jobs import (
    archival,
    current_table,
    export,
    ingest,
    kpi_table,
    maintenance,
    views,
)
from nightaudit.plans import catalog
from nightaudit.session import build_session
from nightaudit.settings import IngestSettings, SettingsError
from nightaudit.sources.store import Store
from nightaudit.streaming.ingest import run_ingestion_with_restarts

_MAINTENANCE_JOBS = {
    "refresh-kpi": kpi_table.refresh,
    "refresh-current": current_table.refresh,
    "version-history": maintenance.write_version_history,
    "daily-activity": maintenance.write_daily_activity,
    "recover-rejects": ingest.recover_rejects,
    "remove-copies": maintenance.remove_segment_copies,
    "compact": maintenance.compact,
}

_OPTION_TYPES = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightaudit").setLevel(logging.INFO)
    try:
        options.run(options)
    except (SettingsError, export.InvalidReportRequestError) as exc:
        parser.error(str(exc))


def _run_once(options: argparse.Namespace) -> None:
    """Ingest pending files from the drop folders and show the result for each."""
    settings = IngestSettings.from_file(options.settings)
    _write_or_show(ingest.run_once(_get_or_create_session(options), settings), options)


def _schedule(options: argparse.Namespace) -> None:
    """Keep loading files as they arrive, until interrupted."""
    settings = IngestSettings.from_file(options.settings)
    spark = _get_or_create_session(options)
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    run_ingestion_with_restarts(
        spark, settings, options.interval_minutes, until=stop_event
    )


def _report(options: argparse.Namespace) -> None:
    """Write one hotel's daily KPIs as a CSV or HTML file."""
    path = export.export_report(
        Store(_get_or_create_session(options), options.data),
        options.hotel_id,
        options.from_date,
        options.to_date,
        exclude_dates=options.exclude_dates,
        export_type=options.export_type,
        export_folder=options.export_folder,
    )
    print(path)


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and the views reservation_nights and daily_kpi."""
    store = Store(_get_or_create_session(options), options.data)
    views.publish_tables(store)
    views.publish_views(store)
    _write_or_show(store.spark.sql(options.statement), options)


def _run_maintenance(options: argparse.Namespace) -> None:
    """Refresh a derived table or rewrite stored tables."""
    settings = IngestSettings.from_file(options.settings)
    store = Store.create(
        _get_or_create_session(options), settings.store_folder, settings.history_folder
    )
    _MAINTENANCE_JOBS[options.task](store)


def _archive(options: argparse.Namespace) -> None:
    """Move reservations that ended before the cutoff to the archive tables."""
    settings = IngestSettings.from_file(options.settings)
    store = Store.create(
        _get_or_create_session(options), settings.store_folder, settings.history_folder
    )
    archival.archive_closed(store, options.cutoff)


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = catalog.queries()[options.name]
    query_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_params(query)
    }
    _write_or_show(
        query(_get_or_create_session(options), options.data, **query_kwargs), options
    )


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(options.conf))


def _parse_conf(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _get_query_params(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    settings_parser, data_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    settings_parser.add_argument(
        "--settings", required=True, help="JSON file of ingestion settings"
    )
    data_parser.add_argument(
        "--data", required=True, help="folder of a store or an extract"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, help="how many rows to print"
    )
    output_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="nightaudit")
    parser.add_argument(
        "--conf",
        type=_parse_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, which also overrides the library's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("run-once", _run_once, settings_parser, output_parser)
    schedule_parser = add_command("schedule", _schedule, settings_parser)
    schedule_parser.add_argument("--interval-minutes", type=float, required=True)

    report_parser = add_command("report", _report, data_parser)
    report_parser.add_argument("--hotel-id", required=True)
    report_parser.add_argument(
        "--from-date", required=True, help="first night, as 2026-05-01"
    )
    report_parser.add_argument("--to-date", required=True, help="last night")
    report_parser.add_argument(
        "--exclude-dates", type=lambda text: text.split(","), default=()
    )
    report_parser.add_argument(
        "--export-type", default="CSV", help="CSV or HTML, in any case"
    )
    report_parser.add_argument("--export-folder", default=".")

    add_command("sql", _run_sql, data_parser, output_parser).add_argument("statement")
    add_command("maintain", _run_maintenance, settings_parser).add_argument(
        "task", choices=_MAINTENANCE_JOBS
    )
    archive_parser = add_command("archive", _archive, settings_parser)
    archive_parser.add_argument("--cutoff", required=True, type=datetime.fromisoformat)

    query_subparsers = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query in catalog.queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__, parents=[data_parser, output_parser]
        )
        for parameter in _get_query_params(query):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(type(parameter.default), str),
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser
