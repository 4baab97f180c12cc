"""Parse and validate inventory CSV files and build snapshots from them.

Each file is a full snapshot of all hotels, so loading is all-or-nothing. Column order may differ
between files, so each file is parsed using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import parse_integer
from nightaudit.functions.text import is_blank, split_fields, unquote
from nightaudit.operators.groups import broadcast_if_small

FILE_SUFFIX = ".csv"
REQUIRED_COLUMNS = ("hotel_id", "room_type_id", "quantity")
LINE_STATS_COLUMNS = ("data_lines", "bad_lines", "first_bad_line")


def is_csv() -> Column:
    return F.endswith("file_name", F.lit(FILE_SUFFIX))


def _non_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and repartition, since the highly compressed input yields too few tasks."""
    without_cr = F.expr(
        r"left(line_text, length(line_text) - int(endswith(line_text, '\r')))"
    )
    return (
        lines.filter(F.isnull("line_text") | ~is_blank("line_text"))
        .repartition("file_id", "line_no")
        .withColumn("line_text", without_cr)
    )


def _parse_header_layouts(
    files: DataFrame, lines: DataFrame, separator: str
) -> DataFrame:
    """Return the line number, field count and required column positions of each CSV header."""
    header_lines = (
        _non_blank_lines(lines)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
        )
        .join(files.filter(is_csv()).select("file_id"), "file_id")
    )
    column_names = F.transform(split_fields("header", separator), unquote)
    position_exprs = (
        f"int(nullif(array_position(names, '{name}'), 0)) as {name}"
        for name in REQUIRED_COLUMNS
    )
    return header_lines.withColumn("names", column_names).selectExpr(
        "file_id", "header_no", "size(names) as header_width", *position_exprs
    )


def scan_lines(files: DataFrame, lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse each non-blank CSV line into a row, including headers (flagged by ``is_header``).

    The required columns hold untrimmed text; they are null if missing from the header or if the
    line has too few fields. ``field_count`` and ``header_width`` are the number of fields in the
    line and in its header, respectively.
    """
    return (
        _non_blank_lines(lines)
        .join(
            broadcast_if_small(
                _parse_header_layouts(files, lines, separator), sized_by=files
            ),
            "file_id",
        )
        .withColumn("fields", split_fields("line_text", separator))
        .select(
            "file_id",
            "line_no",
            F.expr("line_no = header_no as is_header"),
            "header_width",
            F.array_size("fields").alias("field_count"),
            *(
                unquote(F.try_element_at("fields", name)).alias(name)
                for name in REQUIRED_COLUMNS
            ),
        )
    )


def data_lines(parsed_lines: DataFrame) -> DataFrame:
    """Remove header rows from the output of :func:`scan_lines`."""
    return parsed_lines.filter("not is_header").drop("is_header", "header_width")


def _cast_columns(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.withColumns(
        {
            "hotel_id": parse_integer("hotel_id"),
            "quantity": parse_integer("quantity").try_cast("int"),
        }
    )


def validate_files(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Validate each file and set ``verdict`` to the first matching status.

    ``ignored``        the file is not a CSV file
    ``several_files``  the same poll found another CSV file, so their order is unknown
    ``bad_header``     the header is missing or lacks a required column
    ``bad_row``        a line has too few fields, is not UTF-8, or has an invalid room type,
                       hotel ID or quantity
    ``valid``          none of the above, even if the file has only a header

    ``data_lines``, ``bad_lines`` and ``first_bad_line`` are populated only for the last two.
    """
    has_columns = F.expr(
        " and ".join(f"{name} is not null" for name in REQUIRED_COLUMNS)
    )
    is_valid = F.expr(
        "field_count >= header_width and hotel_id is not null and quantity >= 0"
    )
    is_invalid = ~F.col("is_header") & ~F.coalesce(
        is_valid & ~is_blank("room_type_id"), F.lit(False)
    )
    line_stats = (
        _cast_columns(parsed_lines.withColumn("has_columns", has_columns))
        .withColumn("is_bad", is_invalid)
        .groupBy("file_id")
        .agg(
            F.expr("bool_or(is_header and has_columns) as has_header"),
            F.expr("count_if(not is_header) as data_lines"),
            F.expr("count_if(is_bad) as bad_lines"),
            F.expr("min(if(is_bad, line_no, null)) as first_bad_line"),
        )
    )
    files_per_poll = (
        files.filter(is_csv()).groupBy("polled_at").agg(F.count("*").alias("csv_files"))
    )
    status = (
        F.when(~is_csv(), "ignored")
        .when(F.expr("csv_files > 1"), "several_files")
        .when(F.expr("has_header is not true"), "bad_header")
        .when(F.expr("bad_lines > 0"), "bad_row")
        .otherwise("valid")
    )
    return (
        files.join(files_per_poll, "polled_at", "left")
        .join(line_stats, "file_id", "left")
        .withColumn("verdict", status)
        .selectExpr(
            *files.columns,
            "verdict",
            *(
                f"if(verdict in ('bad_row', 'valid'), {name}, null) as {name}"
                for name in LINE_STATS_COLUMNS
            ),
        )
    )


def build_snapshot_rows(
    validation_results: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Return typed inventory rows from all valid files, with only the latest snapshot active."""
    valid_files = validation_results.filter("verdict = 'valid' and data_lines > 0")
    snapshots = valid_files.select(
        "file_id",
        F.expr("file_name as source_filename"),
        F.expr("polled_at as ingested_at"),
        (F.col("polled_at") == valid_files.agg(F.max("polled_at")).scalar()).alias(
            "is_active"
        ),
    )
    return _cast_columns(data_lines(parsed_lines)).join(snapshots, "file_id")
