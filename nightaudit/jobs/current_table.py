"""Materialized table with the latest version of each reservation, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.groups import build_key_filter
from nightaudit.operators.versions import PRECEDENCE_COLUMNS, latest_versions
from nightaudit.schemas import HEADERS, RESERVATION_KEY, TableSchema
from nightaudit.sources.store import Store

CURRENT_RESERVATIONS = TableSchema(
    "current_reservations",
    {**HEADERS.columns, "merge_action": "string", "merged_batch": "bigint"},
    key=tuple(RESERVATION_KEY),
)


def refresh(store: Store) -> DataFrame:
    """Upsert the headers loaded since the last refresh and return the full table.

    ``merge_action`` reports what this call did to each row: 'inserted', 'updated' or 'kept'. The
    first call builds the table. Cancelled reservations are retained; older versions are ignored.
    """
    table = store.keyed_table(CURRENT_RESERVATIONS)
    previous_batch = table.last_batch()
    current_batch = store.last_load()
    if previous_batch is None:
        merge_defaults = {
            "merge_action": F.lit("kept"),
            "merged_batch": F.lit(current_batch),
        }
        table.create(
            latest_versions(store.headers.read(current_batch)).withColumns(
                merge_defaults
            ),
            current_batch,
        )
        return table.read()
    if previous_batch < current_batch:
        headers = store.headers
        was_compacted = headers.replaced_after(previous_batch)
        new_headers = (
            headers.read(current_batch)
            if was_compacted
            else headers.read_batches(previous_batch + 1, current_batch)
        )
        upserts = _get_upserts(new_headers, table.read())
        table.merge(
            upserts.withColumn("merged_batch", F.lit(current_batch)), current_batch
        )
    merge_action = F.when(F.col("merged_batch") > previous_batch, F.col("merge_action"))
    return table.read().withColumn("merge_action", merge_action.otherwise("kept"))


def _get_upserts(new_headers: DataFrame, current: DataFrame) -> DataFrame:
    existing = current.transform(build_key_filter(new_headers, RESERVATION_KEY)).select(
        *RESERVATION_KEY, F.struct(*PRECEDENCE_COLUMNS).alias("held")
    )
    return (
        latest_versions(new_headers)
        .join(existing, RESERVATION_KEY, "left")
        .filter(F.isnull("held") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("held")))
        .withColumn("merge_action", F.expr("if(held is null, 'inserted', 'updated')"))
    )
