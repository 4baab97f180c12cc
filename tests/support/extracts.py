"""Read, write and query Parquet extracts as plain Python rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from nightaudit import schemas
from nightaudit.plans import sql

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.AMOUNT_TYPE: pa.decimal128(18, 2),
}
_FILE_METADATA_COLUMNS = (
    "sub_folder",
    "entry_name",
    "size_bytes",
    "modified_ns",
    "poll_no",
    "content_hash",
)

# Extracts omit columns that are populated only by this library's jobs.
SCHEMAS = {
    schema.name: pa.schema(
        {
            name: _ARROW_TYPES[schema.columns[name]]
            for name in schema.names(without=excluded_columns)
        }
    )
    for schema, excluded_columns in [
        (schemas.RESERVATION_FILES, _FILE_METADATA_COLUMNS),
        (schemas.INVENTORY_FILES, _FILE_METADATA_COLUMNS),
        (schemas.INVENTORY_LINES, ()),
        (schemas.REPORT_REQUESTS, ()),
        (schemas.INVENTORY, schemas.RAW_RECORD_KEY),
        (schemas.HEADERS, schemas.RAW_RECORD_KEY),
        (schemas.SEGMENTS, schemas.RAW_RECORD_KEY),
        (schemas.REJECTS, schemas.RAW_RECORD_KEY),
    ]
}


def read(folder: Path) -> Tables:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }


def write(folder: Path, **tables: list[dict]) -> str:
    """Write an extract as Parquet files. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(query_name: str, tables: Tables) -> list[dict]:
    """Run one of the library's SQL queries on the given tables in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table_name, rows in tables.items():
            connection.register(
                table_name, pa.Table.from_pylist(rows, SCHEMAS[table_name])
            )
        return connection.sql(sql.statement(query_name)).to_arrow_table().to_pylist()
