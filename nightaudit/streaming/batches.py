"""Shared streaming helpers for starting queries and deduplicating rows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightaudit.session import STATE_STORE_SETTINGS
from nightaudit.settings import SettingsError
from nightaudit.sources.store import Store


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    interval_minutes: float | None,
) -> StreamingQuery:
    """Start an update-mode ``foreachBatch`` query. ``handle_batch`` must be idempotent."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.checkpoint_path(name))
        .foreachBatch(handle_batch)
    )
    if interval_minutes is None:
        writer = writer.trigger(availableNow=True)
    elif interval_minutes > 0:
        milliseconds = math.ceil(interval_minutes * 60_000)
        writer = writer.trigger(processingTime=f"{milliseconds} milliseconds")
    else:
        raise SettingsError(
            f"interval_minutes must be positive, not {interval_minutes!r}"
        )
    # Spark's default on-heap state store cannot hold the state for every reservation.
    for setting, value in STATE_STORE_SETTINGS.items():
        if stream.sparkSession.conf.get(setting, None) is None:
            stream.sparkSession.conf.set(setting, value)
    return writer.start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first occurs.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. ``current_timestamp`` is the micro-batch
    timestamp, which is stable across retries.
    """
    return (
        stream.withColumn("_seen_at", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
