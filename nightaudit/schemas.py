"""Explicit schemas for all tables. Schema inference is never used.

A *reservation* is identified by a hotel ID and a reservation ID. Each change arrives as a complete
new *version*, stored as one *header* plus its stay *segments*. A segment covers the *nights* from
its start date to its end date, inclusive, and its amounts are per-night prices.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Put the most selective column first: Spark compares a prefix of the first key when sorting.
RESERVATION_KEY = ["reservation_id", "hotel_id"]
VERSION_KEY = ["reservation_hash", *RESERVATION_KEY]
SEGMENT_KEY = [*VERSION_KEY, "stay_date_hash"]
ROOM_TYPE_KEY = ["hotel_id", "room_type_id"]
HOTEL_NIGHT_KEY = ["hotel_id", "night_of_stay"]
RAW_RECORD_KEY = ["file_id", "record_pos"]

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class TableSchema:
    """A table definition: name, columns with their SQL types, and upsert key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    row_group_bytes: int = 128 << 20

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def names(self, *, without: tuple[str, ...] | list[str] = ()) -> list[str]:
        return [name for name in self.columns if name not in without]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {sql_type}) as {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
        nulls = (
            f"cast(null as {sql_type}) as {name}"
            for name, sql_type in self.columns.items()
        )
        return spark.range(1).limit(0).selectExpr(*nulls)


# File attributes from a drop folder listing. The name includes the dated sub-folder, if any.
_FILE_LISTING_COLUMNS = {
    "sub_folder": "string",
    "entry_name": "string",
    "size_bytes": "bigint",
    "modified_ns": "bigint",
}

# File metadata recorded at poll time. Only the first three columns are populated for files
# collected by another system. The hash is the SHA-256 of the bytes, or null for unsupported
# file types.
_FILE_METADATA_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "polled_at": TIMESTAMP_TYPE,
    **_FILE_LISTING_COLUMNS,
    "poll_no": "int",
    "content_hash": "string",
}

# Previously ingested files that reappeared with the same content but a different modification time.
FILE_REPEATS = TableSchema(
    "file_repeats", {"file_kind": "string", **_FILE_LISTING_COLUMNS}
)

# Keep row groups small: documents compress 10x, and a reader may decompress a whole group at once.
RESERVATION_FILES = TableSchema(
    "reservation_files",
    {**_FILE_METADATA_COLUMNS, "file_text": "string"},
    row_group_bytes=8 << 20,
)

INVENTORY_FILES = TableSchema("inventory_files", _FILE_METADATA_COLUMNS)

INVENTORY_LINES = TableSchema(
    "inventory_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)

DELIVERY_MANIFEST = TableSchema(
    "delivery_manifest",
    {
        "file_kind": "string",
        "entry_name": "string",
        "file_id": "bigint",
        "file_name": "string",
        "polled_at": TIMESTAMP_TYPE,
    },
)

REPORT_REQUESTS = TableSchema(
    "report_requests",
    {
        "request_id": "bigint",
        "requested_at": TIMESTAMP_TYPE,
        "hotel_id": "bigint",
        "from_date": "string",
        "to_date": "string",
        "exclude_dates": "string",
        "export_type": "string",
    },
)

# In the four core tables, file_id and record_pos track row lineage. They are null for rows
# migrated from a legacy system.
INVENTORY = TableSchema(
    "inventory",
    {
        "hotel_id": "bigint",
        "room_type_id": "string",
        "quantity": "int",
        "source_filename": "string",
        "is_active": "boolean",
        "ingested_at": TIMESTAMP_TYPE,
        "file_id": "bigint",
    },
)

HEADERS = TableSchema(
    "reservation_imports",
    {
        "hotel_id": "bigint",
        "reservation_id": "string",
        "status": "string",
        "arrival_date": "date",
        "departure_date": "date",
        "source_name": "string",
        "source_id": "string",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
        "source_filename": "string",
        "ingested_at": TIMESTAMP_TYPE,
        "reservation_hash": "string",
        "file_id": "bigint",
        "record_pos": "int",
    },
)

SEGMENT_VALUE_COLUMNS = {
    "start_date": "date",
    "end_date": "date",
    "room_type_id": "string",
    "room_type_name": "string",
    "number_of_adults": "int",
    "number_of_children": "int",
    "revenue_gross_amount": AMOUNT_TYPE,
    "revenue_net_amount": AMOUNT_TYPE,
    "fnb_gross_amount": AMOUNT_TYPE,
    "fnb_net_amount": AMOUNT_TYPE,
}

SEGMENTS = TableSchema(
    "reservation_stay_dates",
    {
        "hotel_id": "bigint",
        "reservation_id": "string",
        **SEGMENT_VALUE_COLUMNS,
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
        "ingested_at": TIMESTAMP_TYPE,
        "reservation_hash": "string",
        "stay_date_hash": "string",
        "file_id": "bigint",
    },
)

ARCHIVED_HEADERS = TableSchema("archived_reservation_imports", HEADERS.columns)

ARCHIVED_SEGMENTS = TableSchema("archived_reservation_stay_dates", SEGMENTS.columns)

REJECTS = TableSchema(
    "rejected_imports",
    {
        "rejected_row": "string",
        "validation_errors": "string",
        "source_filename": "string",
        "ingested_at": TIMESTAMP_TYPE,
        "file_id": "bigint",
        "record_pos": "int",
    },
)

FILE_LEDGER = TableSchema(
    "file_ledger",
    {
        "file_kind": "string",
        **_FILE_METADATA_COLUMNS,
        "outcome": "string",
        "reason": "string",
        "inventory_added": "bigint",
        "headers_added": "bigint",
        "segments_added": "bigint",
        "rejects_added": "bigint",
    },
)
