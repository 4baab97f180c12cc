"""Validate reservation records and build their header, segment and reject rows.

A record with an invalid header is *rejected*. Otherwise it is loaded with its valid segments, even
if there are none: as *accepted* if all were valid, else as *partial*. Rejected and partial records
are quarantined. Cross-field rules apply only after the field-level checks pass.

All transformations are row-level, so they need no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import checks, json_values
from nightaudit.functions.fingerprints import (
    canonical_parts,
    fingerprint,
    assemble_canonical_json,
)
from nightaudit.functions.temporal import TIMESTAMP_FORMAT
from nightaudit.operators.field_checks import (
    ObjectValidator,
    error,
    collect_errors,
    with_column_evaluated_once,
)
from nightaudit.operators.records import SEGMENTS_KEY, scan_files
from nightaudit.schemas import RAW_RECORD_KEY

# Reservation statuses that source systems may send.
STATUSES = (
    "provisional",
    "waiting_list",
    "confirmed",
    "cancelled",
    "no_show",
    "checked_in",
    "checked_out",
)

ERROR_MESSAGES = {
    "missing": "the field is missing",
    "wrong_type": "the value has the wrong JSON type",
    "blank": "the text is blank",
    "not_allowed": "the value is not among those allowed",
    "not_storable": "the id is not a 64-bit integer",
    "bad_format": "the text is not in the expected form",
    "out_of_range": "the value is out of range",
    "not_before_departure": "arrival is not before departure",
    "before_created": "the update is earlier than the creation",
    "no_segments": "the stay is not a list with at least one segment",
    "after_end": "the segment starts after its end",
    "unknown_stay": "arrival or departure is unreadable, so the segment cannot be placed",
    "outside_stay": "the segment is not between arrival and departure",
}

SEGMENT_CHECKS = ObjectValidator(
    checks.DateCheck("start_date"),
    checks.DateCheck("end_date"),
    checks.StringCheck("room_type_id"),
    checks.StringCheck("room_type_name"),
    checks.IntegerCheck("number_of_adults", minimum=1),
    checks.IntegerCheck("number_of_children", minimum=0),
    checks.NumberCheck("room_revenue_gross_amount"),
    checks.NumberCheck("room_revenue_net_amount"),
    checks.NumberCheck("fnb_gross_amount", optional=True),
    checks.NumberCheck("fnb_net_amount", optional=True),
)

_CHANNEL_FIELDS = ("source_name", "source_id")
_LINEAGE_COLUMNS = [*RAW_RECORD_KEY, "source_filename", "ingested_at"]
_IS_LOADABLE = "outcome != 'rejected'"
_IS_QUARANTINED = "outcome != 'accepted'"


@cache
def _header_checks(timestamp_forms: tuple[str, ...]) -> ObjectValidator:
    return ObjectValidator(
        checks.NumericIdCheck("hotel_id"),
        checks.StringCheck("reservation_id"),
        checks.StringCheck("status", allowed=STATUSES),
        checks.DateCheck("departure_date"),
        checks.DateCheck("arrival_date"),
        checks.TimestampCheck("created_at", forms=timestamp_forms),
        checks.TimestampCheck("updated_at", forms=timestamp_forms),
    )


def _has_no_errors(errors: Column | str) -> Column:
    return F.size(errors) == 0


def _field_or_logic_errors(check_result: Column, *logic_rules: Column) -> Column:
    field_errors = check_result["errors"]
    return F.when(_has_no_errors(field_errors), collect_errors(*logic_rules)).otherwise(
        field_errors
    )


def validate_headers(
    records: DataFrame, timestamp_forms: Sequence[str] = (TIMESTAMP_FORMAT,)
) -> DataFrame:
    """Add the typed ``header`` struct and the array of ``header_errors`` to scanned records."""
    validated = _header_checks(tuple(timestamp_forms)).apply(
        records, "record", "checked"
    )
    no_nights = F.expr("header.arrival_date >= header.departure_date")
    updated_before_created = F.expr("header.updated_at < header.created_at")
    no_segments = F.expr("coalesce(array_size(raw_segments), 0) = 0")
    header_errors = F.concat(
        _field_or_logic_errors(
            F.col("checked"),
            error("arrival_date", F.when(no_nights, "not_before_departure")),
            error("updated_at", F.when(updated_before_created, "before_created")),
        ),
        collect_errors(error(SEGMENTS_KEY, F.when(no_segments, "no_segments"))),
    )
    with_header = validated.withColumn("header", F.col("checked.values"))
    return with_column_evaluated_once(with_header, "header_errors", header_errors).drop(
        "checked"
    )


def validate_segments(records: DataFrame) -> DataFrame:
    """Add ``segments``: a ``segment_pos``, typed ``values`` and ``errors`` for each raw segment.

    Expects :func:`validate_headers` output. Segments are validated even if the header is invalid.
    """
    arrival = F.col("header.arrival_date")
    departure = F.col("header.departure_date")

    def validate_date_range(check_result: Column, segment_pos: Column) -> Column:
        values = check_result["values"]
        start = values["start_date"]
        end = values["end_date"]
        range_error = F.when(
            F.isnull(arrival) | F.isnull(departure), "unknown_stay"
        ).when((start < arrival) | (end > departure), "outside_stay")
        errors = _field_or_logic_errors(
            check_result,
            error("start_date", F.when(start > end, "after_end")),
            error(SEGMENTS_KEY, range_error),
        )
        return F.struct(
            segment_pos.alias("segment_pos"),
            values.alias("values"),
            errors.alias("errors"),
        )

    validated = SEGMENT_CHECKS.apply_each(records, "raw_segments", "checked")
    segments = F.coalesce(F.transform("checked", validate_date_range), F.array())
    return with_column_evaluated_once(validated, "segments", segments).drop("checked")


def validate(
    records: DataFrame, timestamp_forms: Sequence[str] = (TIMESTAMP_FORMAT,)
) -> DataFrame:
    """Validate scanned records and add ``good_segments``, ``bad_segments`` and ``outcome``.

    The placeholder rows of files without records get a null outcome.
    """
    outcome = F.expr("""case when record is null then null
                when size(header_errors) > 0 then 'rejected'
                when size(bad_segments) > 0 then 'partial'
                else 'accepted' end""")
    segment_columns = {
        "good_segments": F.expr(
            "filter(segments, segment -> size(segment.errors) = 0)"
        ),
        "bad_segments": F.expr("filter(segments, segment -> size(segment.errors) > 0)"),
    }
    validated = validate_segments(validate_headers(records, timestamp_forms))
    return (
        validated.withColumns(segment_columns)
        .withColumn("outcome", outcome)
        .drop("segments")
    )


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into loadable and quarantined DataFrames. Partial records appear in both.

    Loadable records retain only their valid segments, in both ``record`` and ``raw_segments``.
    """
    valid_segments_sql = (
        "transform(good_segments, segment -> raw_segments[segment.segment_pos])"
    )
    record_sql = f"""if(outcome = 'accepted', record, to_variant_object(transform_values(
        cast(record as map<string, variant>),
        (key, value) -> if(key = '{SEGMENTS_KEY}', to_variant_object(raw_segments), value))))"""
    loadable = (
        validated.filter(_IS_LOADABLE)
        .withColumn("raw_segments", F.expr(valid_segments_sql))
        .withColumn("record", F.expr(record_sql))
        .drop("header_errors", "bad_segments", "record_json")
    )
    return loadable, validated.filter(_IS_QUARANTINED)


def explode_errors(df: DataFrame, errors_column: str, keys: Sequence[str]) -> DataFrame:
    """Explode an error array into rows with the keys, a 1-based ``error_no``, field and code."""
    return df.select(
        *keys, F.posexplode(errors_column).alias("error_pos", "error")
    ).selectExpr(
        *keys, "error_pos + 1 as error_no", "error.field_name", "error.error_code"
    )


def prepare_records(files: DataFrame) -> DataFrame:
    """Scan, validate and hash reservation files into one load-ready row per record.

    The result feeds :func:`header_rows`, :func:`segment_rows` and :func:`build_reject_rows`. Files
    without records keep a placeholder row, as in :func:`nightaudit.operators.records.scan_files`.
    """
    records = validate(scan_files(files, with_text=True)).withColumn(
        "canonical", canonical_parts("record_json", SEGMENTS_KEY, _CHANNEL_FIELDS)
    )
    # A version is identified by its accepted content, so its hash excludes invalid segments.
    accepted_json = assemble_canonical_json(
        F.col("canonical"), F.transform("good_segments", _segment_json)
    )
    header = F.struct(
        "header.*",
        *(f"canonical.{name}" for name in _CHANNEL_FIELDS),
        fingerprint(accepted_json).alias("reservation_hash"),
    )
    segments = F.transform(
        "good_segments",
        lambda segment: segment["values"]
        .withField("segment_pos", segment["segment_pos"])
        .withField("stay_date_hash", fingerprint(_segment_json(segment))),
    )
    is_loadable = F.expr(_IS_LOADABLE)
    return records.select(
        *_LINEAGE_COLUMNS,
        "file_status",
        "outcome",
        F.when(is_loadable, header).alias("header"),
        F.when(is_loadable, segments).alias("segments"),
        F.when(F.expr(_IS_QUARANTINED), _build_reject_struct()).alias("reject"),
    )


def header_rows(prepared: DataFrame) -> DataFrame:
    """Return one typed header per accepted or partial record."""
    return prepared.filter(_IS_LOADABLE).select(*_LINEAGE_COLUMNS, "header.*")


def segment_rows(prepared: DataFrame) -> DataFrame:
    """Return one typed row per valid segment of an accepted or partial record, with version keys."""
    header_columns = (
        "hotel_id",
        "reservation_id",
        "created_at",
        "updated_at",
        "reservation_hash",
    )
    return (
        prepared.filter(_IS_LOADABLE)
        .select(
            *_LINEAGE_COLUMNS,
            *(f"header.{name}" for name in header_columns),
            F.inline(F.coalesce("segments", F.array())),
        )
        .withColumnsRenamed(
            {
                "room_revenue_gross_amount": "revenue_gross_amount",
                "room_revenue_net_amount": "revenue_net_amount",
            }
        )
    )


def build_reject_rows(prepared: DataFrame) -> DataFrame:
    """Return one row per rejected or partial record, with its payload and errors as JSON."""
    return prepared.filter(_IS_QUARANTINED).select(
        *_LINEAGE_COLUMNS, "outcome", "reject.*"
    )


def _segment_json(segment: Column) -> Column:
    return F.get("canonical.entries", segment["segment_pos"])


def _errors_json(errors: Column, raw: Column) -> Column:
    """Serialize errors as a JSON array, each with a message and the invalid value from ``raw``."""
    messages = F.create_map(
        *(F.lit(text) for entry in ERROR_MESSAGES.items() for text in entry)
    )

    def build_error_struct(entry: Column) -> Column:
        field_name = entry["field_name"]
        code = entry["error_code"]
        return F.struct(
            F.try_element_at(messages, code).alias("message"),
            field_name.alias("field_name"),
            F.try_element_at(json_values.members(raw), field_name).alias("value"),
            F.create_map(F.lit("error_code"), code).alias("metadata"),
        )

    return F.to_json(
        F.transform(errors, build_error_struct), {"ignoreNullFields": "false"}
    )


def _build_reject_struct() -> Column:
    """Build the quarantine struct for a record.

    The segment list contains the invalid segments with their errors. Valid segments are appended
    only for fully rejected records, since otherwise they are loaded. Numbers keep full precision.
    """
    canonical = F.col("canonical").dropFields("written", *_CHANNEL_FIELDS)
    lossless_parts = F.coalesce("canonical.written", canonical)

    def get_payload(segment: Column) -> Column:
        return F.get(lossless_parts["entries"], segment["segment_pos"])

    def format_invalid_entry(segment: Column) -> Column:
        errors = _errors_json(
            segment["errors"], F.get("raw_segments", segment["segment_pos"])
        )
        template = '{"stay_date": %s, "validation_errors": %s}'
        return F.format_string(template, get_payload(segment), errors)

    def format_valid_entry(segment: Column) -> Column:
        return F.format_string(
            '{"row": %s, "validation_errors": null}', get_payload(segment)
        )

    entries = F.concat(
        F.transform("bad_segments", format_invalid_entry),
        F.transform(
            F.expr("if(outcome = 'rejected', good_segments, array())"),
            format_valid_entry,
        ),
    )
    return F.struct(
        F.coalesce(
            assemble_canonical_json(lossless_parts, entries), "record_json"
        ).alias("rejected_row"),
        _errors_json(F.col("header_errors"), F.col("record")).alias(
            "validation_errors"
        ),
    )
