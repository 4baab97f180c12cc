"""Analyze quarantined records: why they were rejected and which can be recovered."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.json_values import (
    VARIANT_ARRAY,
    allow_duplicate_keys,
    json_type,
    get_field,
    read_json,
    get_string_field,
)
from nightaudit.functions.numbers import parse_integer
from nightaudit.functions.temporal import (
    TIMESTAMP_FORMAT,
    format_temporal,
    month_start,
    timestamp_ntz_lit,
)
from nightaudit.operators.field_checks import with_column_evaluated_once
from nightaudit.operators.records import FILE_SUFFIX, SEGMENTS_KEY
from nightaudit.operators.validation import validate
from nightaudit.schemas import RESERVATION_KEY

WITH_ISO_TIMESTAMPS = (TIMESTAMP_FORMAT, "%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%SZ")


def parse_rejects(rejects: DataFrame) -> DataFrame:
    """Add ``header_errors`` and the payload's segment ``entries``, as arrays of variants.

    Malformed JSON or JSON with an unexpected structure yields an empty array.
    """
    allow_duplicate_keys(rejects.sparkSession)
    return rejects.withColumns(
        {
            "header_errors": F.coalesce(
                read_json("validation_errors", as_type=VARIANT_ARRAY), F.array()
            ),
            "entries": F.coalesce(
                read_json("rejected_row", SEGMENTS_KEY, VARIANT_ARRAY), F.array()
            ),
        }
    )


def _filter_fully_rejected(rejects: DataFrame) -> DataFrame:
    return (
        parse_rejects(rejects)
        .filter("size(header_errors) > 0")
        .drop("header_errors", "entries")
    )


def describe_rejects(rejects: DataFrame) -> DataFrame:
    """Add each stored reject's ``outcome`` and its header error and segment entry counts."""

    def count_entries_with(key: str) -> Column:
        return F.size(
            F.filter("entries", lambda entry: F.isnotnull(get_field(entry, key)))
        )

    return parse_rejects(rejects).select(
        *rejects.columns,
        F.expr("if(size(header_errors) > 0, 'rejected', 'partial') as outcome"),
        F.size("header_errors").alias("header_errors"),
        count_entries_with("stay_date").alias("bad_entries"),
        count_entries_with("row").alias("good_entries"),
    )


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Count errors and affected records and files by month, level, field and message."""
    segment_errors = F.flatten(
        F.transform(
            "entries",
            lambda entry: F.coalesce(
                get_field(entry, "validation_errors", VARIANT_ARRAY), F.array()
            ),
        )
    )
    source_columns = ["load_month", "payload_hash", "source_filename"]
    errors_by_level = F.expr(
        "stack(2, 'header', header_errors, 'segment', segment_errors)"
    )
    errors = (
        parse_rejects(rejects)
        .withColumns(
            {
                "load_month": month_start("ingested_at"),
                "payload_hash": F.sha2("rejected_row", 256),
                "segment_errors": segment_errors,
            }
        )
        .select(*source_columns, errors_by_level.alias("error_level", "errors"))
        .select(*source_columns, "error_level", F.explode("errors").alias("error"))
        .filter(json_type("error") == "object")
    )
    error_columns = (
        F.coalesce(get_string_field("error", key), F.lit("")).alias(key)
        for key in ("field_name", "message")
    )
    return errors.groupBy("load_month", "error_level", *error_columns).agg(
        F.count("*").alias("errors"),
        F.count_distinct("payload_hash").alias("records"),
        F.count_distinct("source_filename").alias("files"),
    )


def unresolved_rejects(rejects: DataFrame, headers: DataFrame) -> DataFrame:
    """Return reservations whose latest delivery was fully rejected: 'never_loaded' or 'outdated'."""
    rejected = (
        with_column_evaluated_once(
            _filter_fully_rejected(rejects), "payload", read_json("rejected_row")
        )
        .withColumns(
            {
                "hotel_id": parse_integer(get_string_field("payload", "hotel_id")),
                "reservation_id": get_string_field("payload", "reservation_id"),
            }
        )
        .dropna(subset=RESERVATION_KEY)
        .groupBy(*RESERVATION_KEY)
        .agg(
            F.count_distinct(F.sha2("rejected_row", 256)).alias("rejected_payloads"),
            F.max("ingested_at").alias("last_rejected_at"),
        )
    )
    accepted = headers.groupBy(*RESERVATION_KEY).agg(
        F.max("ingested_at").alias("last_accepted_at")
    )
    return (
        rejected.join(accepted, RESERVATION_KEY, "left")
        .filter("last_accepted_at is null or last_accepted_at <= last_rejected_at")
        .selectExpr(
            "hotel_id",
            "reservation_id",
            "if(last_accepted_at is null, 'never_loaded', 'outdated') as problem",
            "rejected_payloads",
            "last_rejected_at",
            "last_accepted_at",
        )
    )


def _recover_rejects(rejects: DataFrame, timestamp_forms: Sequence[str]) -> DataFrame:
    """Restore and revalidate distinct fully rejected payloads, keeping those with a valid header."""

    def unwrap_segment(entry: Column) -> Column:
        return F.coalesce(get_field(entry, "stay_date"), get_field(entry, "row"))

    payloads = _filter_fully_rejected(rejects).select("rejected_row").distinct()
    restored = with_column_evaluated_once(
        payloads, "record", read_json("rejected_row")
    ).withColumn(
        "raw_segments",
        F.transform(get_field("record", SEGMENTS_KEY, VARIANT_ARRAY), unwrap_segment),
    )
    return validate(restored, timestamp_forms).filter("outcome != 'rejected'")


def revalidate(
    rejects: DataFrame, timestamp_forms: Sequence[str] = WITH_ISO_TIMESTAMPS
) -> DataFrame:
    """Return fully rejected records whose headers are valid with additional timestamp formats."""
    return _recover_rejects(rejects, timestamp_forms).selectExpr(
        "header.hotel_id",
        "header.reservation_id",
        "header.status",
        "header.arrival_date",
        "header.departure_date",
        "header.created_at",
        "header.updated_at",
        "size(good_segments) as good_segments",
        "size(bad_segments) as bad_segments",
    )


def build_redelivery_files(
    rejects: DataFrame,
    polled_at: datetime,
    timestamp_forms: Sequence[str] = WITH_ISO_TIMESTAMPS,
) -> DataFrame:
    """Build reservation files from the :func:`revalidate` records, with normalized timestamps.

    Each file ID is negative and derived from the payload, so a record is loaded only once.
    """

    def serialize_segment(entry: Column, segment: Column) -> Column:
        # Read objects from the raw JSON text to preserve numeric types, which affect the hash.
        wrapped = F.from_json(entry, "stay_date string, row string")
        raw_json = F.coalesce(wrapped["stay_date"], wrapped["row"])
        is_object = json_type(segment) == "object"
        return F.coalesce(
            F.when(is_object, raw_json), F.to_json(segment), F.lit("null")
        )

    entries = F.from_json("rejected_row", f"{SEGMENTS_KEY} array<string>")[SEGMENTS_KEY]
    # Append the repaired values to the payload, since the last duplicate key takes precedence.
    file_text = F.format_string(
        '{"data": [%s, "stay_dates": [%s], "created_at": "%s", "updated_at": "%s"}]}',
        F.regexp_replace("rejected_row", r"\}\s*\z", ""),
        F.array_join(F.zip_with(entries, "raw_segments", serialize_segment), ", "),
        format_temporal(F.col("header.created_at"), TIMESTAMP_FORMAT),
        format_temporal(F.col("header.updated_at"), TIMESTAMP_FORMAT),
    )
    return _recover_rejects(rejects, timestamp_forms).select(
        F.xxhash64("rejected_row").bitwiseOR(-(2**63)).alias("file_id"),
        F.lit(f"recovered{FILE_SUFFIX}").alias("file_name"),
        timestamp_ntz_lit(polled_at).alias("polled_at"),
        file_text.alias("file_text"),
    )
