"""The quarantine preserves full payloads, and reject reports handle any payload structure."""

from __future__ import annotations

import json
from collections import defaultdict

from nightaudit.plans import audit, loading
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows, run


def get_fully_rejected(tables) -> list[dict]:
    errors = (
        plain.parse(row["validation_errors"]) for row in tables["rejected_imports"]
    )
    return [
        row
        for row, e in zip(tables["rejected_imports"], errors)
        if isinstance(e, list) and e
    ]


def assert_errors(
    actual: list[dict], expected: list[tuple[str, str]], raw: object
) -> None:
    assert all(entry.pop("message") for entry in actual)
    assert actual == [
        {
            "field_name": name,
            "value": plain.get(raw, name),
            "metadata": {"error_code": code},
        }
        for name, code in expected
    ]


def test_quarantine_preserves_payloads_and_all_errors(spark, tables, extract):
    rejected = {
        (record.origin["file_id"], record.origin["record_pos"]): record
        for record in plain.all_records(tables)
        if record.outcome != "accepted"
    }
    rows = collect_rows(run(loading.reject_quarantine, spark, extract))
    assert sorted((row["file_id"], row["record_pos"]) for row in rows) == sorted(
        rejected
    )

    for row in rows:
        record = rejected[row["file_id"], row["record_pos"]]
        valid_segments = record.good if record.errors else []
        payload = json.loads(row.pop("rejected_row"))
        assert_errors(
            json.loads(row.pop("validation_errors")), record.errors, record.raw
        )
        assert row == record.origin | {
            "outcome": record.outcome,
            "header_errors": len(record.errors),
            "bad_entries": len(record.bad),
            "good_entries": len(valid_segments),
        }
        if not isinstance(record.raw, dict):
            assert payload == record.raw
            continue
        for entry, segment in zip(payload["stay_dates"], record.bad):
            assert_errors(entry.pop("validation_errors"), segment.errors, segment.raw)
        entries = [{"stay_date": segment.raw} for segment in record.bad]
        entries += [
            {"row": segment.raw, "validation_errors": None}
            for segment in valid_segments
        ]
        assert plain.to_canonical_json(payload) == plain.to_canonical_json(
            record.raw | {"stay_dates": entries}
        )


def test_reject_reasons_are_counted_by_month_level_field_and_message(
    spark, tables, extract
):
    groups = defaultdict(list)
    for row in tables["rejected_imports"]:
        header_errors = plain.parse(row["validation_errors"])
        errors = (
            [("header", e) for e in header_errors]
            if isinstance(header_errors, list)
            else []
        )
        for entry in (
            plain.get(plain.parse(row["rejected_row"]), "stay_dates", list) or []
        ):
            errors += [
                ("segment", e)
                for e in plain.get(entry, "validation_errors", list) or []
            ]
        for level, error in errors:
            if isinstance(error, dict):
                reason = (
                    plain.get(error, key, str) or ""
                    for key in ("field_name", "message")
                )
                groups[row["ingested_at"].date().replace(day=1), level, *reason].append(
                    row
                )
    expected = [
        dict(zip(["load_month", "error_level", "field_name", "message"], key))
        | {
            "errors": len(rows),
            "records": len({row["rejected_row"] for row in rows}),
            "files": len({row["source_filename"] for row in rows}),
        }
        for key, rows in groups.items()
    ]
    assert_same_rows(run(audit.reject_reason_summary, spark, extract), expected)


def test_reject_is_unresolved_until_later_version_is_loaded(spark, tables, extract):
    rejected = defaultdict(list)
    load_times = defaultdict(list)
    for row in get_fully_rejected(tables):
        payload = plain.parse(row["rejected_row"])
        hotel = plain.parse_bounded_integer(plain.get(payload, "hotel_id", str))
        rejected[hotel, plain.get(payload, "reservation_id", str)].append(row)
    for row in tables["reservation_imports"]:
        load_times[row["hotel_id"], row["reservation_id"]].append(row["ingested_at"])
    expected = []
    for key, rows in rejected.items():
        last_rejected_at = max(row["ingested_at"] for row in rows)
        if None not in key and all(
            loaded_at <= last_rejected_at for loaded_at in load_times[key]
        ):
            expected.append(
                {
                    "hotel_id": key[0],
                    "reservation_id": key[1],
                    "problem": "outdated" if load_times[key] else "never_loaded",
                    "rejected_payloads": len({row["rejected_row"] for row in rows}),
                    "last_rejected_at": last_rejected_at,
                    "last_accepted_at": max(load_times[key], default=None),
                }
            )
    assert_same_rows(run(audit.unresolved_rejects, spark, extract), expected)


def get_recoverable_records(tables) -> list[plain.Record]:
    records = []
    for payload in map(
        plain.parse, {row["rejected_row"] for row in get_fully_rejected(tables)}
    ):
        if entries := plain.get(payload, "stay_dates", list):
            payload["stay_dates"] = [
                (
                    entry.get("stay_date", entry.get("row"))
                    if isinstance(entry, dict)
                    else None
                )
                for entry in entries
            ]
        records.append(plain.Record(payload, {}, plain.as_time_or_iso))
    return [record for record in records if not record.errors]


def test_revalidation_accepts_records_with_iso_timestamps(spark, tables, extract):
    expected = [
        record.values
        | {"good_segments": len(record.good), "bad_segments": len(record.bad)}
        for record in get_recoverable_records(tables)
    ]
    assert expected
    assert_same_rows(run(audit.reject_revalidation, spark, extract), expected)


def test_recovery_matches_corrected_redelivery(spark, tables, extract):
    corrected = {}
    for record in get_recoverable_records(tables):
        for name in ("created_at", "updated_at"):
            record.raw[name] = record.values[name].isoformat(" ", "microseconds")
        corrected[record.header_row()["reservation_hash"]] = record.header_row()
    for row in tables["reservation_imports"]:
        corrected.pop(row["reservation_hash"], None)
    assert_same_rows(run(loading.reject_recovery, spark, extract), corrected.values())
