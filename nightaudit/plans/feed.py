"""Queries that inspect and validate input files without loading them.

For these queries, ``data_dir`` may also be a plain directory of CSV or JSON files, so files can be
validated before delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions import checks, temporal
from nightaudit.functions.json_values import get_string_field
from nightaudit.operators import inventory_files, records, validation
from nightaudit.operators.field_checks import ObjectValidator, convert_temporal_columns
from nightaudit.schemas import HEADERS, RAW_RECORD_KEY, SEGMENTS, TIMESTAMP_TYPE
from nightaudit.sources.drop_folders import INVENTORY, RESERVATIONS, open_deliveries

_RAW_SEGMENT_KEY = [*RAW_RECORD_KEY, "segment_pos"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deliveries(spark, data_dir, RESERVATIONS).reservation_files


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.scan_records(_files(spark, data_dir))


def _check_records(
    spark: SparkSession, data_dir: str, *rules: checks.Check
) -> DataFrame:
    return ObjectValidator(*rules).report(
        _records(spark, data_dir), "record", RAW_RECORD_KEY
    )


def _check_segments(
    spark: SparkSession, data_dir: str, kind: type[checks.Check]
) -> DataFrame:
    rules = (
        rule for rule in validation.SEGMENT_CHECKS.checks if isinstance(rule, kind)
    )
    segments = records.explode_segments(_records(spark, data_dir))
    return ObjectValidator(*rules).report(segments, "segment", _RAW_SEGMENT_KEY)


def _scan_inventory(
    spark: SparkSession, data_dir: str, column_separator: str, row_separator: str
) -> tuple[DataFrame, DataFrame]:
    deliveries = open_deliveries(
        spark, data_dir, INVENTORY, row_separator=row_separator
    )
    files = deliveries.inventory_files
    return files, inventory_files.scan_lines(
        files, deliveries.inventory_lines, column_separator
    )


def inventory_csv_scan(
    spark: SparkSession,
    data_dir: str,
    column_separator: str = ",",
    row_separator: str = "\n",
) -> DataFrame:
    """Parse inventory data lines into string columns, matched by header name."""
    _, parsed_lines = _scan_inventory(spark, data_dir, column_separator, row_separator)
    return inventory_files.data_lines(parsed_lines)


def inventory_file_verdict(
    spark: SparkSession,
    data_dir: str,
    column_separator: str = ",",
    row_separator: str = "\n",
) -> DataFrame:
    """Return each inventory file's validation result, including any rejection reason."""
    files, parsed_lines = _scan_inventory(
        spark, data_dir, column_separator, row_separator
    )
    results = inventory_files.validate_files(files, parsed_lines)
    return results.select("file_id", "verdict", *inventory_files.LINE_STATS_COLUMNS)


def reservation_file_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reservation files that are ignored, unreadable or duplicates of an earlier file."""
    return records.judge_files(_files(spark, data_dir))


def reservation_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in the readable reservation files, with its lineage and JSON."""
    return records.describe_records(
        records.scan_records(_files(spark, data_dir), with_text=True)
    )


def check_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's IDs and status are non-blank strings and its status is allowed."""
    return _check_records(
        spark,
        data_dir,
        checks.StringCheck("hotel_id"),
        checks.StringCheck("reservation_id"),
        checks.StringCheck("status", allowed=validation.STATUSES),
    )


def check_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each segment's guest counts are integers within bounds."""
    return _check_segments(spark, data_dir, checks.IntegerCheck)


def check_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each segment's amounts are finite numbers and return their values in cents."""
    return _check_segments(spark, data_dir, checks.NumberCheck)


def check_boolean(
    spark: SparkSession, data_dir: str, field: str = "is_refundable"
) -> DataFrame:
    """Check that ``field`` is a boolean or a boolean string in each record."""
    return _check_records(spark, data_dir, checks.BooleanCheck(field)).drop(
        "field_name"
    )


def check_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's arrival and departure are valid dates in the expected format."""
    rules = map(checks.DateCheck, ("arrival_date", "departure_date"))
    return _check_records(spark, data_dir, *rules)


def check_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``created_at`` and ``updated_at`` are valid timestamps in the expected format."""
    rules = map(checks.TimestampCheck, ("created_at", "updated_at"))
    return _check_records(spark, data_dir, *rules)


def normalize_temporal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's arrival and update time as dates, timestamps and formatted strings."""
    raw_df = _records(spark, data_dir).withColumns(
        {
            name: get_string_field("record", name)
            for name in ("arrival_date", "updated_at")
        }
    )
    typed_df = convert_temporal_columns(
        raw_df,
        dates={"arrival_date": temporal.DATE_FORMAT},
        timestamps={"updated_at": temporal.TIMESTAMP_FORMAT},
    )
    arrival_date = F.col("arrival_date")
    updated_at = F.col("updated_at")
    return typed_df.select(
        *RAW_RECORD_KEY,
        arrival_date,
        arrival_date.cast(TIMESTAMP_TYPE).alias("arrival_at"),
        temporal.format_temporal(arrival_date, "%d.%m.%Y").alias("arrival_text"),
        updated_at,
        updated_at.cast("date").alias("updated_day"),
        temporal.format_temporal(updated_at, "%d.%m.%Y %H:%M:%S").alias("updated_text"),
    )


def header_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per header validation error."""
    validated = validation.validate_headers(_records(spark, data_dir))
    return validation.explode_errors(validated, "header_errors", RAW_RECORD_KEY)


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per segment validation error."""
    validated = validation.validate_segments(
        validation.validate_headers(_records(spark, data_dir))
    )
    segments = validated.select(*RAW_RECORD_KEY, F.inline("segments"))
    return validation.explode_errors(segments, "errors", _RAW_SEGMENT_KEY)


def accept_reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as accepted, rejected or partially accepted (some segments dropped)."""
    array_columns = ("header_errors", "good_segments", "bad_segments")
    return validation.validate(_records(spark, data_dir)).select(
        *RAW_RECORD_KEY,
        "outcome",
        *(F.size(name).alias(name) for name in array_columns),
    )


def record_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's content hash (ignoring key order and formatting) and copy count."""
    raw_records = records.scan_records(_files(spark, data_dir), with_text=True)
    return records.fingerprint_records(raw_records)


def reservation_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed header of each accepted record, with the hash of its accepted content."""
    value_columns = HEADERS.names(
        without=[*RAW_RECORD_KEY, "source_filename", "ingested_at"]
    )
    prepared = validation.prepare_records(_files(spark, data_dir))
    return validation.header_rows(prepared).select(*RAW_RECORD_KEY, *value_columns)


def stay_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, valid segments of each accepted record, with their hashes."""
    value_columns = SEGMENTS.names(without=["file_id", "ingested_at"])
    prepared = validation.prepare_records(_files(spark, data_dir))
    return validation.segment_rows(prepared).select(*_RAW_SEGMENT_KEY, *value_columns)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the feed to detect schema drift."""
    return records.profile_fields(_records(spark, data_dir))
