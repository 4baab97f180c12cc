"""Monitoring tables maintained incrementally from streams of loaded headers or delivered files.

Results do not depend on arrival order or batch boundaries. Duplicate headers have no effect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightaudit.operators import activity
from nightaudit.operators.groups import top_n_per_key, build_key_filter
from nightaudit.operators.versions import latest_version_agg
from nightaudit.schemas import HEADERS, RESERVATION_KEY, TIMESTAMP_TYPE, TableSchema
from nightaudit.sources.folders import staging
from nightaudit.sources.store import Store
from nightaudit.streaming import batches

TRACKED_RESERVATIONS = TableSchema(
    "tracked_reservations", HEADERS.columns, key=tuple(RESERVATION_KEY)
)

FEED_QUALITY = TableSchema(
    "feed_quality",
    {
        "poll_day": "date",
        "files": "bigint",
        "ignored_files": "bigint",
        "unreadable_files": "bigint",
        "accepted_records": "bigint",
        "partial_records": "bigint",
        "rejected_records": "bigint",
        "reject_rate": "double",
    },
    key=("poll_day",),
)

BOOKING_PICKUP = TableSchema(
    "booking_pickup",
    {
        "hotel_id": "bigint",
        "activity_day": "date",
        "new_reservations": "bigint",
        "cancellations": "bigint",
    },
    key=("hotel_id", "activity_day"),
)

EDITS = TableSchema(
    "reservation_edits",
    {
        "hotel_id": "bigint",
        "reservation_id": "string",
        "updated_at": TIMESTAMP_TYPE,
        "reservation_hash": "string",
    },
)

EDIT_BURSTS = TableSchema(
    "edit_bursts",
    {
        "hotel_id": "bigint",
        "reservation_id": "string",
        "first_update": TIMESTAMP_TYPE,
        "last_update": TIMESTAMP_TYPE,
        "versions": "bigint",
    },
    key=(*RESERVATION_KEY, "first_update"),
)


def start_tracking_reservations(
    headers: DataFrame, store: Store, interval_minutes: float | None = None
) -> StreamingQuery:
    """Upsert each reservation's latest header into :data:`TRACKED_RESERVATIONS`."""
    latest_headers = (
        headers.groupBy(*RESERVATION_KEY)
        .agg(latest_version_agg(headers).alias("winner"))
        .select(*RESERVATION_KEY, "winner.*")
    )
    table = store.keyed_table(TRACKED_RESERVATIONS)
    return batches.start(
        latest_headers, table.merge, store, table.schema.name, interval_minutes
    )


def start_feed_quality(
    reservation_files: DataFrame, store: Store, interval_minutes: float | None = None
) -> StreamingQuery:
    """Validate incoming files and upsert daily quality metrics into :data:`FEED_QUALITY`."""
    table = store.keyed_table(FEED_QUALITY)
    quality = activity.feed_quality(reservation_files)
    return batches.start(
        quality, table.merge, store, table.schema.name, interval_minutes
    )


def start_booking_pickup(
    headers: DataFrame, store: Store, interval_minutes: float | None = None
) -> StreamingQuery:
    """Maintain new booking and cancellation counts per hotel and day in :data:`BOOKING_PICKUP`."""
    table = store.keyed_table(BOOKING_PICKUP)
    key = BOOKING_PICKUP.key

    def increment_counts(events: DataFrame, batch_id: int) -> None:
        with staging(store.spark) as stage:
            deltas = stage(activity.booking_pickup(events))
            combined = (
                table.read(batch_id - 1)
                .transform(build_key_filter(deltas, key))
                .unionByName(deltas)
            )
            sums = (
                F.sum(name).alias(name) for name in BOOKING_PICKUP.names(without=key)
            )
            table.merge(combined.groupBy(*key).agg(*sums), batch_id)

    events = batches.deduplicate_stream(activity.booking_events(headers))
    return batches.start(
        events, increment_counts, store, table.schema.name, interval_minutes
    )


def start_edit_bursts(
    headers: DataFrame,
    store: Store,
    interval_minutes: float | None = None,
    *,
    gap: timedelta = timedelta(minutes=30),
    min_versions: int = 3,
) -> StreamingQuery:
    """Track bursts of rapid updates to each reservation in :data:`EDIT_BURSTS`.

    A late-arriving edit can merge two bursts, so each affected reservation's bursts are recomputed
    from its full edit history. Changing ``gap`` or ``min_versions`` requires a new store.
    """
    edits = store.table(EDITS)
    bursts = store.keyed_table(EDIT_BURSTS)

    def recompute_bursts(new_edits: DataFrame, batch_id: int) -> None:
        edits.append(new_edits, batch_id)
        filter_affected = build_key_filter(
            edits.read_batches(batch_id), RESERVATION_KEY
        )
        old_bursts = filter_affected(bursts.read(batch_id - 1))
        new_bursts = activity.update_bursts(
            filter_affected(edits.read(batch_id)), gap, min_versions
        )
        changes = new_bursts.withColumn("is_deleted", F.lit(False)).unionByName(
            old_bursts.withColumn("is_deleted", F.lit(True))
        )
        bursts.merge(top_n_per_key(changes, EDIT_BURSTS.key, ["is_deleted"]), batch_id)

    distinct_edits = batches.deduplicate_stream(headers.select(*EDITS.names()))
    return batches.start(
        distinct_edits, recompute_bursts, store, bursts.schema.name, interval_minutes
    )
