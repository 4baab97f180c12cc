"""Sequential, pure-Python reference implementation of record validation and file loading."""

from __future__ import annotations

import csv
import hashlib
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import regex

from tests.support.extracts import Tables, run_sql

STATUSES = "provisional waiting_list confirmed cancelled no_show checked_in checked_out".split()
COUNT_COLUMNS = ("inventory_added", "headers_added", "segments_added", "rejects_added")
LEDGER_COLUMNS = (
    "file_kind",
    "file_id",
    "file_name",
    "polled_at",
    "outcome",
    *COUNT_COLUMNS,
)
NOT_JSON = object()


class ValidationError(Exception):
    """Raised when a value fails validation. The argument is the error code."""


class RawNumber(float):
    """A JSON number that retains its source text."""

    def __init__(self, text: str) -> None:
        self.text = text


def parse(text: str | None) -> object:
    try:
        return json.loads(text, parse_float=RawNumber, parse_constant=int)
    except (TypeError, ValueError):
        return NOT_JSON


def to_canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def fingerprint(value: object) -> str:
    return hashlib.sha256(to_canonical_json(value).encode()).hexdigest()


def get_json_type(value: object) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def get(value: object, key: str, expected_type: type = object) -> object:
    field_value = value.get(key) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, expected_type) else None


def trim(text: str) -> str:
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text)


def parse_bounded_integer(
    text: str | None, minimum: int = -(2**63), maximum: int = 2**63 - 1
) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", trim(text)):
        return None
    return int(trim(text)) if minimum <= int(trim(text)) <= maximum else None


def require(condition: object, error_code: str) -> None:
    if not condition:
        raise ValidationError(error_code)


def as_text(value: object) -> str:
    require(isinstance(value, str), "wrong_type")
    require(trim(value), "blank")
    return value


def as_status(value: object) -> str:
    require(as_text(value) in STATUSES, "not_allowed")
    return value


def as_hotel(value: object) -> int:
    require(parse_bounded_integer(as_text(value)) is not None, "not_storable")
    return parse_bounded_integer(value)


def as_flag(value: object) -> bool:
    require(isinstance(value, bool | str), "wrong_type")
    normalized = trim(str(value)).lower()
    require(normalized in ("true", "false"), "bad_format")
    return normalized == "true"


def _as_decimal(value: object, pattern: str) -> Decimal:
    require(get_json_type(value) in ("number", "string"), "wrong_type")
    if isinstance(value, str):
        require(re.fullmatch(pattern, trim(value)), "bad_format")
        return Decimal(trim(value))
    return Decimal(getattr(value, "text", value))


def as_count(minimum: int) -> Callable[[object], int]:
    def parse_count(value: object) -> int:
        count = int(_as_decimal(value, r"[+-]?[0-9]+"))
        require(minimum <= count < 2**31, "out_of_range")
        return count

    return parse_count


def as_amount(value: object) -> Decimal:
    amount = _as_decimal(value, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    require(amount.copy_abs() < Decimal("9999999999999999.995"), "out_of_range")
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _as_datetime(value: object, time_pattern: str) -> datetime:
    require(isinstance(value, str), "wrong_type")
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)" + time_pattern, value, re.ASCII)
    require(match, "bad_format")
    parts = [*match.groups("0"), "0", "0", "0", "0"]
    try:
        return datetime(*map(int, parts[:6]), int(parts[6].ljust(6, "0")))
    except ValueError:
        raise ValidationError("bad_format") from None


def as_date(value: object) -> date:
    return _as_datetime(value, "").date()


def as_time(value: object) -> datetime:
    return _as_datetime(value, r" (\d\d?):(\d\d?):(\d\d?)\.(\d{1,6})")


def as_time_or_iso(value: object) -> datetime:
    if isinstance(value, str) and "T" in value:
        return _as_datetime(value, r"T(\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?Z")
    return as_time(value)


SEGMENT_FIELDS = {
    "start_date": as_date,
    "end_date": as_date,
    "room_type_id": as_text,
    "room_type_name": as_text,
    "number_of_adults": as_count(1),
    "number_of_children": as_count(0),
    "room_revenue_gross_amount": as_amount,
    "room_revenue_net_amount": as_amount,
    "fnb_gross_amount": as_amount,
    "fnb_net_amount": as_amount,
}


def validate_fields(
    raw: object, parsers: dict[str, Callable]
) -> tuple[dict, list[tuple[str, str]]]:
    """Return each field's parsed value (None if missing or invalid) and the validation errors."""
    values, errors = dict.fromkeys(parsers), []
    for name, parser in parsers.items():
        try:
            if isinstance(raw, dict) and name in raw:
                values[name] = parser(raw[name])
            else:
                require(name.startswith("fnb_"), "missing")
        except ValidationError as error:
            errors.append((name, error.args[0]))
    return values, errors


@dataclass
class Segment:
    position: int
    raw: object
    values: dict
    errors: list[tuple[str, str]]


class Record:
    """A raw record and its validation result."""

    def __init__(
        self, raw: object, origin: dict, parse_timestamp: Callable = as_time
    ) -> None:
        self.raw, self.origin = raw, origin
        parsers = {"hotel_id": as_hotel, "reservation_id": as_text, "status": as_status}
        parsers |= {"departure_date": as_date, "arrival_date": as_date}
        parsers |= {"created_at": parse_timestamp, "updated_at": parse_timestamp}
        self.values, self.errors = validate_fields(raw, parsers)
        if not self.errors:
            if self.values["arrival_date"] >= self.values["departure_date"]:
                self.errors.append(("arrival_date", "not_before_departure"))
            if self.values["updated_at"] < self.values["created_at"]:
                self.errors.append(("updated_at", "before_created"))
        entries = get(raw, "stay_dates", list) or []
        if not entries:
            self.errors.append(("stay_dates", "no_segments"))
        self.segments = [self._segment(*entry) for entry in enumerate(entries)]
        self.good = [segment for segment in self.segments if not segment.errors]
        self.bad = [segment for segment in self.segments if segment.errors]
        self.outcome = (
            "rejected" if self.errors else "partial" if self.bad else "accepted"
        )

    def _segment(self, position: int, raw: object) -> Segment:
        values, errors = validate_fields(raw, SEGMENT_FIELDS)
        arrival = self.values["arrival_date"]
        departure = self.values["departure_date"]
        if not errors:
            if values["start_date"] > values["end_date"]:
                errors.append(("start_date", "after_end"))
            if not (arrival and departure):
                errors.append(("stay_dates", "unknown_stay"))
            elif values["start_date"] < arrival or values["end_date"] > departure:
                errors.append(("stay_dates", "outside_stay"))
        return Segment(position, raw, values, errors)

    def header_row(self) -> dict:
        row = self.origin | self.values
        for name in ("source_name", "source_id"):
            value = self.raw.get(name)
            row[name] = (
                value if isinstance(value, str | None) else to_canonical_json(value)
            )
        cleaned_record = self.raw | {
            "stay_dates": [segment.raw for segment in self.good]
        }
        return row | {"reservation_hash": fingerprint(cleaned_record)}

    def segment_rows(self) -> Iterator[dict]:
        for segment in self.good:
            values = {
                k.replace("room_revenue", "revenue"): v
                for k, v in segment.values.items()
            }
            metadata = {
                "segment_pos": segment.position,
                "stay_date_hash": fingerprint(segment.raw),
            }
            yield self.header_row() | values | metadata


def parse_records(file: dict) -> list[Record] | None:
    """Return the file's records, or None if the file is ignored or cannot be parsed."""
    data = get(parse(file["file_text"]), "data", list)
    if data is None or not file["file_name"].endswith(".json"):
        return None
    origin = {
        "file_id": file["file_id"],
        "source_filename": file["file_name"],
        "ingested_at": file["polled_at"],
    }
    return [
        Record(raw, origin | {"record_pos": position})
        for position, raw in enumerate(data)
    ]


def all_records(tables: Tables) -> list[Record]:
    return [
        record
        for file in tables["reservation_files"]
        for record in parse_records(file) or []
    ]


def parse_csv_line(line: str) -> list[str]:
    """Parse a CSV line, masking carriage returns so ``csv.reader`` does not end the line early."""
    return [
        field.replace("<CR>", "\r")
        for field in next(csv.reader([line.replace("\r", "<CR>")]))
    ]


def inventory_lines(tables: Tables, file: dict) -> tuple[list[str], list[dict]]:
    """Return an inventory file's header fields and parsed data rows."""
    file_lines = sorted(
        (line["line_no"], line["line_text"].removesuffix("\r"))
        for line in tables["inventory_lines"]
        if line["file_id"] == file["file_id"] and trim(line["line_text"])
    )
    parsed_lines = [(line_no, parse_csv_line(text)) for line_no, text in file_lines]
    columns = parsed_lines[0][1] if parsed_lines else []
    rows = []
    for line_no, fields in parsed_lines[1:]:
        fields_by_name = dict(reversed(list(zip(columns, fields))))
        row = {
            name: fields_by_name.get(name)
            for name in ("hotel_id", "room_type_id", "quantity")
        }
        rows.append(file | row | {"line_no": line_no, "field_count": len(fields)})
    return columns, rows


def validate_inventory_file(tables: Tables, file: dict) -> dict:
    columns, rows = inventory_lines(tables, file)
    csv_files = [
        f for f in tables["inventory_files"] if f["file_name"].endswith(".csv")
    ]
    result = file | dict.fromkeys(["data_lines", "bad_lines", "first_bad_line"])
    if file not in csv_files:
        return result | {"verdict": "ignored"}
    if sum(csv_file["polled_at"] == file["polled_at"] for csv_file in csv_files) > 1:
        return result | {"verdict": "several_files"}
    if not {"hotel_id", "room_type_id", "quantity"} <= set(columns):
        return result | {"verdict": "bad_header"}
    invalid_line_numbers = [
        row["line_no"]
        for row in rows
        if row["field_count"] < len(columns)
        or not trim(row["room_type_id"])
        or None
        in (
            parse_bounded_integer(row["hotel_id"]),
            parse_bounded_integer(row["quantity"], 0, 2**31 - 1),
        )
    ]
    return result | {
        "verdict": "bad_row" if invalid_line_numbers else "valid",
        "data_lines": len(rows),
        "bad_lines": len(invalid_line_numbers),
        "first_bad_line": min(invalid_line_numbers, default=None),
    }


class Loader:
    """Loads an extract's files sequentially. ``added`` maps table names to inserted rows."""

    def __init__(self, tables: Tables, *, inventory: bool = True) -> None:
        self.tables = dict(tables)
        self.added = {
            "reservation_imports": [],
            "reservation_stay_dates": [],
            "rejected_imports": [],
        }
        self.ledger = []
        self._known = {row["reservation_hash"] for row in tables["reservation_imports"]}
        self._known |= set(map(self._segment_key, tables["reservation_stay_dates"]))
        for file in self._in_order(tables["inventory_files"] if inventory else []):
            self._load_inventory(file)
        for file in self._in_order(tables["reservation_files"]):
            self._load_reservations(file)
        for name, rows in self.added.items():
            self.tables[name] = tables[name] + rows

    def figures(self, query_name: str = "daily_kpi") -> list[dict]:
        """Run a SQL query, rewriting hashes so the final tiebreaker prefers the later delivery."""
        sort_key_by_hash = {
            row["reservation_hash"]: f"z{row['file_id']:020}{row['record_pos']:010}"
            for row in self.added["reservation_imports"]
        }
        rekeyed_tables = {
            name: [
                (
                    row
                    | {"reservation_hash": sort_key_by_hash[row["reservation_hash"]]}
                    if row["reservation_hash"] in sort_key_by_hash
                    else row
                )
                for row in self.tables[name]
            ]
            for name in ("reservation_imports", "reservation_stay_dates")
        }
        return run_sql(query_name, self.tables | rekeyed_tables)

    @staticmethod
    def _in_order(files: list[dict]) -> list[dict]:
        return sorted(files, key=lambda file: (file["polled_at"], file["file_id"]))

    @staticmethod
    def _segment_key(row: dict) -> tuple[str, str]:
        return row["reservation_hash"], row["stay_date_hash"]

    def _record(
        self, kind: str, suffix: str, file: dict, success: bool, row_counts: Counter
    ) -> None:
        outcome = "success" if success else "error"
        self.ledger.append(
            file
            | {"file_kind": kind}
            | {"outcome": outcome if file["file_name"].endswith(suffix) else "ignored"}
            | {name: row_counts[name] for name in COUNT_COLUMNS}
        )

    def _load_inventory(self, file: dict) -> None:
        is_valid = validate_inventory_file(self.tables, file)["verdict"] == "valid"
        origin = {
            "source_filename": file["file_name"],
            "ingested_at": file["polled_at"],
        }
        snapshot = [
            row
            | origin
            | {
                name: parse_bounded_integer(row[name])
                for name in ("hotel_id", "quantity")
            }
            | {"is_active": True}
            for row in (inventory_lines(self.tables, file)[1] if is_valid else [])
        ]
        if snapshot:
            inactive_rows = [
                row | {"is_active": False} for row in self.tables["inventory"]
            ]
            self.tables["inventory"] = inactive_rows + snapshot
        self._record(
            "inventory", ".csv", file, is_valid, Counter(inventory_added=len(snapshot))
        )

    def _load_reservations(self, file: dict) -> None:
        records = parse_records(file)
        row_counts = Counter()
        for record in reversed(records or []):
            if record.outcome != "accepted":
                self.added["rejected_imports"].append(record.origin)
                row_counts["rejects_added"] += 1
            if record.outcome == "rejected":
                continue
            header = record.header_row()
            if header["reservation_hash"] not in self._known:
                self._known.add(header["reservation_hash"])
                self.added["reservation_imports"].append(header)
                row_counts["headers_added"] += 1
            for row in record.segment_rows():
                if self._segment_key(row) not in self._known:
                    self._known.add(self._segment_key(row))
                    self.added["reservation_stay_dates"].append(row)
                    row_counts["segments_added"] += 1
        self._record("reservations", ".json", file, records is not None, row_counts)
