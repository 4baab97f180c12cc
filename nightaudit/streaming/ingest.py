"""Streaming ingestion."""

from __future__ import annotations

import logging
import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightaudit.functions.temporal import timestamp_ntz_lit
from nightaudit.jobs import kpi_table
from nightaudit.jobs.ingest import load_deliveries, filter_new_files, poll
from nightaudit.settings import IngestSettings
from nightaudit.sources.drop_folders import RESERVATIONS, DropFolders
from nightaudit.sources.store import Deliveries, Store
from nightaudit.sources.tables import ExternalParquet, Table
from nightaudit.streaming import batches

_log = logging.getLogger(__name__)


def start_ingestion(
    spark: SparkSession, settings: IngestSettings, interval_minutes: float
) -> StreamingQuery:
    """Poll both drop folders at every trigger, as :func:`~nightaudit.jobs.ingest.run_once` does.

    Invalid files are recorded in the ledger and do not stop polling. The query is safe to stop at
    any time: the ledger tracks progress, and a restart first completes any interrupted load.
    """
    folders = DropFolders.from_settings(spark, settings)
    store = Store.create(spark, settings.store_folder, settings.history_folder)
    return batches.start(
        spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        ),
        lambda batch_df, batch_id: poll(store, folders, settings.column_separator),
        store,
        "polls",
        interval_minutes,
    )


def await_poll(query: StreamingQuery) -> None:
    """Block until all files currently in the drop folders have been polled."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress["batchId"]

    # Wait for two batches, because the in-flight poll may already have listed the folders.
    for _ in range(2):
        previous_batch_id = get_last_batch_id()
        while get_last_batch_id() == previous_batch_id and not query.awaitTermination(
            0.05
        ):
            continue


def run_ingestion_with_restarts(
    spark: SparkSession,
    settings: IngestSettings,
    interval_minutes: float,
    until: threading.Event,
) -> None:
    """Run :func:`start_ingestion`, restarting on failure, and stop once ``until`` is set."""
    while not until.is_set():
        query = start_ingestion(spark, settings, interval_minutes)
        try:
            while not (until.is_set() or query.awaitTermination(1)):
                continue
        except StreamingQueryException:
            _log.exception(
                "ingestion failed; it resumes in %s minutes", interval_minutes
            )
            until.wait(interval_minutes * 60)
        finally:
            query.stop()


def start_daily_kpi(
    reservation_files: Table | ExternalParquet,
    store: Store,
    interval_minutes: float | None = None,
    files_per_step: int = 100_000,
    **options: str,
) -> StreamingQuery:
    """Incrementally load a table of reservation files and keep the daily KPI table up to date.

    The source is streamed in storage order; ``options`` are passed to its ``read_stream``. Each
    micro-batch sets a high-water mark, and all files up to it are loaded in ``polled_at``,
    ``file_id`` order, in chunks of at most ``files_per_step``. Each chunk is committed to the
    ledger and followed by a KPI refresh.
    """
    sort_key = F.struct("polled_at", "file_id")

    def load_to_high_water_mark(batch_df: DataFrame, _: int) -> None:
        eligible = reservation_files.read().filter(
            sort_key <= batch_df.agg(F.max(sort_key)).scalar()
        )
        size = files_per_step
        while size == files_per_step:
            pending = filter_new_files(store, eligible, RESERVATIONS).select(
                "polled_at", "file_id"
            )
            chunk = pending.orderBy("polled_at", "file_id").limit(files_per_step)
            size, min_ts, max_key = chunk.agg(
                F.count("*"), F.min("polled_at"), F.max(sort_key)
            ).first()
            if size:
                max_ts = timestamp_ntz_lit(max_key.polled_at)
                files = reservation_files.read().filter(
                    F.col("polled_at").between(timestamp_ntz_lit(min_ts), max_ts)
                    & (
                        (F.col("polled_at") < max_ts)
                        | (F.col("file_id") <= max_key.file_id)
                    )
                )
                load_deliveries(store, Deliveries(reservation_files=files).spread())
                kpi_table.refresh(store)

    kpi_table.refresh(store)
    file_stream = reservation_files.read_stream(
        columns=["polled_at", "file_id"], **options
    )
    name = kpi_table.DAILY_KPI.name
    return batches.start(
        file_stream, load_to_high_water_mark, store, name, interval_minutes
    )
