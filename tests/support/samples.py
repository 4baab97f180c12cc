"""Factories for small synthetic records and rows. Day numbers refer to May 2026."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from nightaudit.schemas import TableSchema

ABSENT = object()
APRIL = datetime(2026, 4, 1)


def may(day: int) -> date:
    return date(2026, 4, 30) + timedelta(days=day)


def digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def make_df(spark: SparkSession, schema: TableSchema, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from the rows, filling missing columns with null."""
    values = [tuple(row.get(name) for name in schema.columns) for row in rows]
    return spark.createDataFrame(spark.sparkContext.parallelize(values, 2), schema.ddl)


def _apply_overrides(defaults: dict, changes: dict) -> dict:
    return {
        key: value for key, value in (defaults | changes).items() if value is not ABSENT
    }


def make_raw_segment(
    room: str = "DBL", first: int = 1, last: int = 3, net="100.00", **changes
) -> dict:
    defaults = {
        "start_date": str(may(first)),
        "end_date": str(may(last)),
        "room_type_id": room,
        "room_type_name": "Room",
        "number_of_adults": 2,
        "number_of_children": "0",
        "room_revenue_gross_amount": "110.00",
        "room_revenue_net_amount": net,
    }
    return _apply_overrides(defaults, changes)


def make_raw_record(
    name: str = "A", *segments: object, day: int = 2, **changes
) -> dict:
    """Build a valid raw record, updated on the given day of April."""
    defaults = {
        "hotel_id": "1",
        "reservation_id": name,
        "status": "confirmed",
        "arrival_date": "2026-05-01",
        "departure_date": "2026-05-04",
        "created_at": "2026-04-01 09:00:00.000000",
        "updated_at": f"2026-04-{day:02} 09:00:00.000000",
        "stay_dates": list(segments) or [make_raw_segment()],
    }
    return _apply_overrides(defaults, changes)


def make_document(*records: object) -> str:
    return json.dumps({"data": records})


def make_file_row(
    file_id: int, text: str | None, hour: int = 0, name: str = "feed.json"
) -> dict:
    polled_at = datetime(2026, 4, 10) + timedelta(hours=hour)
    return {
        "file_id": file_id,
        "file_name": name,
        "polled_at": polled_at,
        "file_text": text,
    }


def make_header(name: str, version: int = 0, hotel: int = 1, **changes) -> dict:
    """Build a stored header row. Each successive version is updated and ingested an hour later."""
    timestamp = APRIL + timedelta(hours=version)
    defaults = {
        "hotel_id": hotel,
        "reservation_id": name,
        "status": "confirmed",
        "arrival_date": may(1),
        "departure_date": may(4),
        "source_name": None,
        "source_id": None,
        "created_at": APRIL,
        "updated_at": timestamp,
        "source_filename": "earlier.json",
        "ingested_at": timestamp,
        "reservation_hash": digest(hotel, name, version),
    }
    return defaults | changes


def segment(
    of: dict, room: str = "DBL", first: int = 1, last: int = 3, net=100, **changes
) -> dict:
    """Build a stored segment row for ``of``, a parent row from :func:`make_header`."""
    inherited_columns = (
        "hotel_id reservation_id created_at updated_at ingested_at reservation_hash"
    )
    defaults = {
        "start_date": may(first),
        "end_date": may(last),
        "room_type_id": room,
        "room_type_name": "Room",
        "number_of_adults": 2,
        "number_of_children": 0,
        "revenue_gross_amount": Decimal("110.00"),
        "revenue_net_amount": Decimal(net),
        "fnb_gross_amount": None,
        "fnb_net_amount": None,
        "stay_date_hash": digest(room, first, last, net),
    }
    return {name: of[name] for name in inherited_columns.split()} | defaults | changes


def make_inventory_row(
    hotel: int = 1, room: str | None = "DBL", quantity: int = 5, **changes
) -> dict:
    """Build a stored inventory row, active by default."""
    defaults = {
        "hotel_id": hotel,
        "room_type_id": room,
        "quantity": quantity,
        "source_filename": "earlier.csv",
        "is_active": True,
        "ingested_at": datetime(2026, 1, 1),
    }
    return defaults | changes
