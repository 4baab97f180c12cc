"""Archive closed reservations out of the live tables that every load and report reads.

Each run is a single store batch, visible atomically in the live and archive tables once it is
committed to the ledger. An interrupted run therefore has no effect and can simply be retried.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.temporal import timestamp_ntz_lit
from nightaudit.jobs.ingest import require_no_pending_batch
from nightaudit.operators.groups import build_lookup_table
from nightaudit.schemas import RESERVATION_KEY
from nightaudit.session import run_concurrently
from nightaudit.sources.folders import staging
from nightaudit.sources.store import Store
from nightaudit.sources.tables import Table


def closed_reservations(
    headers: DataFrame, segments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return reservations with a header whose versions all ended and loaded before ``cutoff``."""
    header_times, segment_times = (
        df.selectExpr(
            *RESERVATION_KEY,
            f"greatest(cast({end_date_col} as timestamp_ntz), ingested_at) as last_moment",
            f"{df is headers} as is_header",
        )
        for df, end_date_col in ((headers, "departure_date"), (segments, "end_date"))
    )
    is_closed = F.max("is_header") & (F.max("last_moment") < timestamp_ntz_lit(cutoff))
    closed_flags = build_lookup_table(
        header_times.union(segment_times), RESERVATION_KEY, is_closed.alias("is_closed")
    )
    return closed_flags.filter("is_closed").drop("is_closed")


def archive_closed(store: Store, cutoff: datetime) -> None:
    """Move all rows of :func:`closed_reservations`, including duplicates, to the archive tables.

    KPIs for nights on or after ``cutoff`` are unchanged. Loads deduplicate against the live tables
    only, so choose a cutoff before which no data is redelivered.
    """
    require_no_pending_batch(store)
    batch = store.begin_batch()
    headers, segments, _ = store.bookings(batch - 1)
    with staging(store.spark) as stage:
        closed_keys = stage(closed_reservations(headers, segments, cutoff))
        if closed_keys.isEmpty():
            return

        def archive_rows(
            df: DataFrame, live_table: Table, archive_table: Table
        ) -> None:
            archive_table.append(
                df.join(closed_keys, RESERVATION_KEY, "left_semi"), batch
            )
            live_table.overwrite(
                df.join(closed_keys, RESERVATION_KEY, "left_anti"), batch
            )

        run_concurrently(
            store.spark,
            lambda: archive_rows(headers, store.headers, store.archived_headers),
            lambda: archive_rows(segments, store.segments, store.archived_segments),
        )
    store.ledger.append(store.ledger.schema.empty(store.spark), batch)
