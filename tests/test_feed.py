"""Tests for scanning and validation against a row-by-row reference, including malformed files."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, time

import pytest

from nightaudit.plans import feed
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows, run


@pytest.fixture(scope="module")
def records(tables) -> list[plain.Record]:
    return plain.all_records(tables)


def iter_segments(records):
    for record in records:
        for segment in record.segments:
            yield record.origin | {"segment_pos": segment.position}, segment


def iter_field_results(origin: dict, raw: object, readers: dict):
    values, errors = plain.validate_fields(raw, readers)
    for name, value in values.items():
        code = dict(errors).get(name)
        if code or value is not None:
            yield origin | {
                "field_name": name,
                "error_code": code,
                "parsed_value": value,
            }


def enumerate_errors(origin: dict, errors: list[tuple[str, str]]):
    for error_no, (name, code) in enumerate(errors, 1):
        yield origin | {"error_no": error_no, "field_name": name, "error_code": code}


def test_scan_preserves_all_records_and_json_types(spark, extract, records):
    scanned = collect_rows(run(feed.reservation_json_scan, spark, extract))
    for row in scanned:
        row["record_json"] = plain.to_canonical_json(json.loads(row["record_json"]))
    expected = [
        record.origin
        | {
            "record_kind": plain.get_json_type(record.raw),
            "reservation_id": plain.get(record.raw, "reservation_id", str),
            "segment_count": (
                None
                if plain.get(record.raw, "stay_dates", list) is None
                else len(record.segments)
            ),
            "record_json": plain.to_canonical_json(record.raw),
        }
        for record in records
    ]
    assert_same_rows(scanned, expected)


@pytest.mark.parametrize(
    ("query", "readers"),
    [
        (
            feed.check_string,
            {
                "hotel_id": plain.as_text,
                "reservation_id": plain.as_text,
                "status": plain.as_status,
            },
        ),
        (feed.check_boolean, {"is_refundable": plain.as_flag}),
        (
            feed.check_date,
            dict.fromkeys(["arrival_date", "departure_date"], plain.as_date),
        ),
        (
            feed.check_timestamp,
            dict.fromkeys(["created_at", "updated_at"], plain.as_time),
        ),
    ],
)
def test_record_field_validation(spark, extract, records, query, readers):
    expected = [
        row for r in records for row in iter_field_results(r.origin, r.raw, readers)
    ]
    assert_same_rows(run(query, spark, extract), expected)


@pytest.mark.parametrize(
    ("query", "word"),
    [(feed.check_integer, "number_of"), (feed.check_number, "amount")],
)
def test_segment_field_validation(spark, extract, records, query, word):
    readers = {
        name: reader for name, reader in plain.SEGMENT_FIELDS.items() if word in name
    }
    expected = [
        row
        for origin, segment in iter_segments(records)
        for row in iter_field_results(origin, segment.raw, readers)
    ]
    assert_same_rows(run(query, spark, extract), expected)


def test_temporal_conversion_is_timezone_naive(spark, extract, records):
    def build_expected_row(record: plain.Record) -> dict:
        arrival = record.values["arrival_date"]
        updated = record.values["updated_at"]
        return record.origin | {
            "arrival_date": arrival,
            "arrival_at": arrival and datetime.combine(arrival, time.min),
            "arrival_text": arrival and f"{arrival:%d.%m}.{arrival.year:04}",
            "updated_at": updated,
            "updated_day": updated and updated.date(),
            "updated_text": updated
            and f"{updated:%d.%m}.{updated.year:04} {updated:%H:%M:%S}",
        }

    assert_same_rows(
        run(feed.normalize_temporal_columns, spark, extract),
        map(build_expected_row, records),
    )


def test_header_errors(spark, extract, records):
    expected = [
        row
        for record in records
        for row in enumerate_errors(record.origin, record.errors)
    ]
    assert_same_rows(run(feed.header_rules, spark, extract), expected)


def test_segment_errors(spark, extract, records):
    expected = [
        row
        for origin, segment in iter_segments(records)
        for row in enumerate_errors(origin, segment.errors)
    ]
    assert_same_rows(run(feed.segment_rules, spark, extract), expected)


def test_accept_reject_split_classifies_every_record(spark, extract, records):
    expected = [
        record.origin
        | {
            "outcome": record.outcome,
            "header_errors": len(record.errors),
            "good_segments": len(record.good),
            "bad_segments": len(record.bad),
        }
        for record in records
    ]
    assert_same_rows(run(feed.accept_reject_split, spark, extract), expected)


def test_fingerprints_and_duplicate_counts(spark, extract, records):
    hashes = [plain.fingerprint(record.raw) for record in records]
    hash_counts = Counter(hashes)
    expected = [
        record.origin | {"fingerprint": record_hash, "copies": hash_counts[record_hash]}
        for record, record_hash in zip(records, hashes)
    ]
    assert_same_rows(run(feed.record_fingerprint, spark, extract), expected)


def test_typed_headers_match_reference_and_overlap_stored_hashes(
    spark, extract, tables, records
):
    headers = collect_rows(run(feed.reservation_headers, spark, extract))
    assert_same_rows(
        headers, [record.header_row() for record in records if not record.errors]
    )
    stored_hashes = {row["reservation_hash"] for row in tables["reservation_imports"]}
    assert stored_hashes & {row["reservation_hash"] for row in headers}


def test_typed_segments(spark, extract, records):
    expected = [
        row for record in records if not record.errors for row in record.segment_rows()
    ]
    assert_same_rows(run(feed.stay_segments, spark, extract), expected)


def test_field_profile(spark, extract, records):
    values = [("record", record.origin, record.raw) for record in records]
    values += [
        ("segment", origin, segment.raw) for origin, segment in iter_segments(records)
    ]
    object_counts = Counter()
    occurrences = defaultdict(list)
    for level, origin, raw in values:
        if isinstance(raw, dict):
            object_counts[level] += 1
            for name, value in raw.items():
                occurrences[level, name, plain.get_json_type(value)].append(origin)
    expected = [
        {
            "object_level": level,
            "field_name": name,
            "json_type": json_type,
            "occurrences": len(origins),
            "share": len(origins) / object_counts[level],
            "files": len({origin["file_id"] for origin in origins}),
            "first_seen": min(origin["ingested_at"] for origin in origins),
            "last_seen": max(origin["ingested_at"] for origin in origins),
        }
        for (level, name, json_type), origins in occurrences.items()
    ]
    assert_same_rows(run(feed.feed_field_profile, spark, extract), expected)


def test_inventory_scan_resolves_columns_by_header_name(spark, extract, tables):
    expected = [
        row
        for file in tables["inventory_files"]
        if file["file_name"].endswith(".csv")
        for row in plain.inventory_lines(tables, file)[1]
    ]
    assert_same_rows(run(feed.inventory_csv_scan, spark, extract), expected)


def test_inventory_file_validation(spark, extract, tables):
    expected = [
        plain.validate_inventory_file(tables, file)
        for file in tables["inventory_files"]
    ]
    assert_same_rows(run(feed.inventory_file_verdict, spark, extract), expected)


def test_reservation_file_validation(spark, extract, tables):
    expected, first_file_id_by_text = [], {}
    for file in sorted(
        tables["reservation_files"], key=lambda f: (f["polled_at"], f["file_id"])
    ):
        records = plain.parse_records(file)
        is_json = file["file_name"].endswith(".json")
        status = (
            "ignored"
            if not is_json
            else "unreadable" if records is None else "readable"
        )
        duplicate_of = first_file_id_by_text.get(file["file_text"]) if is_json else None
        result = {
            "verdict": status,
            "records": len(records or []),
            "copy_of": duplicate_of,
        }
        expected.append(file | result)
        if is_json and file["file_text"] is not None:
            first_file_id_by_text.setdefault(file["file_text"], file["file_id"])
    assert_same_rows(run(feed.reservation_file_verdict, spark, extract), expected)
