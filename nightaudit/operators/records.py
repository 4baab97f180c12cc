"""Parse source JSON documents into one row per raw reservation record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import json_values
from nightaudit.functions.fingerprints import canonical_json, fingerprint
from nightaudit.functions.json_values import VARIANT_ARRAY
from nightaudit.operators.groups import build_lookup_table
from nightaudit.schemas import RAW_RECORD_KEY
from nightaudit.session import limit_python_batches
from nightaudit.sources.folders import materialize

FILE_SUFFIX = ".json"
RECORDS_KEY = "data"
SEGMENTS_KEY = "stay_dates"


def is_json() -> Column:
    return F.endswith("file_name", F.lit(FILE_SUFFIX))


def scan_files(files: DataFrame, *, with_text: bool = False) -> DataFrame:
    """Like :func:`scan_records`, but emit a row with null ``record_pos`` for files with no records.

    ``file_status`` is 'ignored', 'unreadable' or 'readable', so a single pass covers all files.
    Each document is split once in the JVM; only those it cannot parse fall back to Python, in chunks.
    """
    json_values.allow_duplicate_keys(files.sparkSession)
    limit_python_batches(files.sparkSession)
    json_text = F.when(is_json(), F.col("file_text"))
    file_status = (
        F.when(~is_json(), "ignored")
        .when(F.isnull("ordinary") & F.isnull("unusual"), "unreadable")
        .otherwise("readable")
    )
    if with_text:
        # Use the JSON text: a variant serializes 2.0 as 2, which would change the record's hash.
        elements_sql = "coalesce(unusual, transform(ordinary, x -> (x as written, null as checkable)))"
        record_cols = {
            "record": F.expr(
                "try_parse_json(coalesce(element.checkable, element.written))"
            ),
            "record_json": F.col("element.written"),
        }
    else:
        parse_sql = "try_parse_json(coalesce(x.checkable, x.written))"
        elements_sql = f"coalesce(ordinary, transform(unusual, x -> {parse_sql}))"
        record_cols = {"record": F.col("element")}
    jvm_parsed = files.withColumn(
        "ordinary", json_values.read_list(json_text, RECORDS_KEY, with_text)
    )
    fallback_text = F.when(F.isnull("ordinary"), json_text)
    return (
        json_values.with_fallback_list(jvm_parsed, "part", fallback_text, RECORDS_KEY)
        .withColumns(
            {"unusual": F.col("part.elements"), "first_pos": F.col("part.position")}
        )
        .withColumns({"file_status": file_status, "elements": F.expr(elements_sql)})
        .select(
            "file_id",
            F.expr("file_name as source_filename"),
            F.expr("polled_at as ingested_at"),
            "file_status",
            "first_pos",
            F.posexplode_outer("elements").alias("record_pos", "element"),
        )
        .withColumns({"record_pos": F.expr("first_pos + record_pos"), **record_cols})
        .drop("first_pos", "element")
        .withColumn(
            "raw_segments", json_values.get_field("record", SEGMENTS_KEY, VARIANT_ARRAY)
        )
    )


def scan_records(files: DataFrame, *, with_text: bool = False) -> DataFrame:
    """Return one row per element of each readable file's ``data`` array, regardless of JSON type.

    A file is readable if its name ends in '.json' and it contains exactly one JSON object with
    a ``data`` array. Rows have ``file_id``, ``record_pos``, ``source_filename``, ``ingested_at``,
    the variant ``record`` and its ``raw_segments``; ``with_text`` adds ``record_json``.
    """
    return scan_files(files, with_text=with_text).filter("record_pos is not null")


def judge_files(files: DataFrame) -> DataFrame:
    """Return each file's status (``verdict``) and record count (``records``).

    For duplicate files, ``copy_of`` is the ID of the earliest file with identical content.
    """
    record_counts = (
        scan_files(files)
        .groupBy("file_id", F.expr("file_status as verdict"))
        .agg(F.count("record_pos").alias("records"))
    )
    hashed = files.filter(is_json()).withColumn("text", F.sha2("file_text", 256))
    first_id = F.min_by("file_id", F.struct("polled_at", "file_id")).alias("copy_of")
    duplicates = hashed.join(
        build_lookup_table(hashed, ["text"], first_id), "text"
    ).filter("file_id != copy_of")
    return record_counts.join(
        duplicates.select("file_id", "copy_of"), "file_id", "left"
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Summarize records as scalar columns. They must have been scanned with ``with_text=True``."""
    record_kind = F.when(F.isnull("raw_segments"), json_values.json_type("record"))
    return records.select(
        *RAW_RECORD_KEY,
        "source_filename",
        "ingested_at",
        record_kind.otherwise("object").alias("record_kind"),
        json_values.get_string_field("record", "reservation_id").alias(
            "reservation_id"
        ),
        F.array_size("raw_segments").alias("segment_count"),
        "record_json",
    )


def explode_segments(records: DataFrame) -> DataFrame:
    """Return one row per raw ``segment``, with its zero-based ``segment_pos``."""
    return records.select(
        *RAW_RECORD_KEY, F.posexplode("raw_segments").alias("segment_pos", "segment")
    )


def fingerprint_records(records: DataFrame) -> DataFrame:
    """Return each record's content ``fingerprint`` and how many records (``copies``) share it."""
    limit_python_batches(records.sparkSession)
    hashed = materialize(
        records.select(
            *RAW_RECORD_KEY,
            fingerprint(canonical_json("record_json")).alias("fingerprint"),
        )
    )
    duplicates = build_lookup_table(
        hashed, ["fingerprint"], F.count("*").alias("copies")
    ).filter("copies > 1")
    return hashed.join(duplicates, "fingerprint", "left").selectExpr(
        *RAW_RECORD_KEY, "fingerprint", "coalesce(copies, 1) as copies"
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile record and segment fields by JSON type, with frequency and first/last seen times."""
    levels = F.expr("stack(2, 'record', array(record), 'segment', raw_segments)")
    source_cols = ["file_id", "ingested_at", "object_level"]
    fields = (
        records.select("file_id", "ingested_at", levels.alias("object_level", "values"))
        .select(
            *source_cols,
            F.explode(F.transform("values", json_values.members)).alias("members"),
        )
        .filter("members is not null")
        .select(
            *source_cols,
            F.posexplode_outer("members").alias("key_no", "field_name", "value"),
        )
    )
    profile = materialize(
        fields.groupBy(
            "object_level",
            "field_name",
            json_values.json_type("value").alias("json_type"),
        ).agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_id").alias("files"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            # Count each object once: by its first key, or by its null-key row if it is empty.
            F.expr("count_if(coalesce(key_no, 0) = 0) as objects_begun"),
        )
    )
    object_counts = profile.groupBy("object_level").agg(
        F.sum("objects_begun").alias("objects")
    )
    return (
        profile.filter("field_name is not null")
        .join(object_counts, "object_level")
        .selectExpr(
            "object_level",
            "field_name",
            "json_type",
            "occurrences",
            "occurrences / objects as share",
            "files",
            "first_seen",
            "last_seen",
        )
    )
