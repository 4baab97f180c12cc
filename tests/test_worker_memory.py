"""Check that Python worker memory stays bounded as input grows. All documents are synthetic."""

from __future__ import annotations

import hashlib
import json
import os
import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightaudit import Store
from nightaudit.functions import fingerprints, json_values, unusual_json
from nightaudit.jobs import load
from nightaudit.operators import records, validation
from nightaudit.schemas import RESERVATION_FILES
from nightaudit.sources import documents, tables
from nightaudit.sources.folders import materialize
from tests.support.samples import (
    make_file_row,
    make_document,
    make_df,
    make_raw_record,
    make_raw_segment,
)

MB = 1 << 20


@pytest.fixture(autouse=True)
def large_default_batches(configure):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 64 * MB)


def test_udfs_receive_documents_and_records_in_small_batches(spark, monkeypatch):
    arrow_udf = F.arrow_udf

    def size_limited_udf(function, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            if texts.nbytes > 2 * MB:
                raise MemoryError(f"a batch of {texts.nbytes} bytes")
            return function(texts)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    # The non-object element also routes each whole document through the Python fallback parser.
    text = make_document(make_raw_record(notes="x" * 100_000), 7)
    files_df = make_df(
        spark, RESERVATION_FILES, [make_file_row(n, text) for n in range(60)]
    )
    headers_df = validation.header_rows(validation.prepare_records(files_df))
    assert [
        row["count"] for row in headers_df.groupBy("reservation_hash").count().collect()
    ] == [60]


def test_splitting_a_document_copies_it_once():
    text = make_document(*[make_raw_record(notes="x" * 2000)] * 1000)
    tracemalloc.start()
    try:
        elements = unusual_json.list_under(text, "data")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(elements) == 1000 and peak_bytes < 1.5 * len(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"data": [1], "data": [2], "more": [3]}', ["2"]),
        ('{"data": [1], "data": null}', None),
        ('{"data": [1]} {}', None),
        ("[[1]]", None),
    ],
)
def test_splitting_requires_single_object_and_uses_last_duplicate_key(text, expected):
    assert unusual_json.list_under(text, "data") == expected


def test_fallback_returns_normalized_copy_only_if_element_changes(spark):
    text = F.lit('{"data": [{"a": "é"}, 1234567890123456.78e0]}')
    (elements,) = (
        spark.range(1).select(json_values.read_list_fallback(text, "data")).first()
    )
    assert list(map(tuple, elements)) == [
        ('{"a": "é"}', None),
        ("1234567890123456.78e0", "1234567890123456.78"),
    ]


def test_files_are_read_in_small_batches(tmp_path, monkeypatch):
    class InProcessUdf:
        def __init__(self, function, return_type):
            self.asNondeterministic = lambda: lambda *columns: function(iter([columns]))

    texts = [json.dumps(f"{n}é" * 100_000, ensure_ascii=False) for n in range(20)]
    # The last file is truncated in the middle of a multibyte character.
    contents = [*(text.encode() for text in texts), b"", "é".encode()[:1]]
    for n, content in enumerate(contents):
        (tmp_path / str(n)).write_bytes(content)
    names = pa.array([*map(str, range(len(contents))), "gone", None])
    monkeypatch.setattr(F, "arrow_udf", InProcessUdf)
    monkeypatch.setattr(documents, "_BLOCK_BYTES", 1000)
    batches = list(
        documents.read_document(pa.repeat(f"file:{tmp_path}", len(names)), names)
    )
    assert max(batch.nbytes for batch in batches) < 2 * MB
    expected = [
        {"content_hash": hashlib.sha256(content).hexdigest(), "file_text": text}
        for content, text in zip(contents, [*texts, "", None])
    ]
    assert pa.concat_arrays(batches).to_pylist() == [*expected, None, None]


def test_files_are_written_from_small_batches(spark, tmp_path, monkeypatch):
    df = spark.range(60, numPartitions=1).selectExpr(
        "string(id) as entry_name", "repeat('x', 100000) as content"
    )
    map_in_arrow = type(df).mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 2 * MB:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def size_limited_map_in_arrow(self, function, schema):
        return map_in_arrow(
            self, lambda batches: function(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(df), "mapInArrow", size_limited_map_in_arrow)
    documents.write_documents(df, f"file:{tmp_path}")
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [100_000] * 60


@pytest.fixture
def frugal_workers(monkeypatch):
    """Fail any Arrow UDF that allocates over twice its input size for inputs of 2 MB or more."""
    arrow_udf = F.arrow_udf

    def memory_limited_udf(function, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            if texts.nbytes < 2 * MB:
                return function(texts)
            # Warm up before tracing, since Arrow imports more modules on first use.
            function(texts[:0])
            tracemalloc.start()
            try:
                result = function(texts)
                used_bytes = tracemalloc.get_traced_memory()[1] + result.nbytes
            finally:
                tracemalloc.stop()
            if used_bytes > 2 * texts.nbytes:
                raise MemoryError(f"{used_bytes} bytes for a text of {texts.nbytes}")
            return result

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", memory_limited_udf)


def make_redelivered_records() -> list[str]:
    """Return more JSON records than fit in a batch, with characters of every UTF-8 byte length."""
    raw_records = (make_raw_record(f"é€🛎{n}", notes="x" * 5000) for n in range(500))
    return [json.dumps(record, ensure_ascii=False) for record in raw_records]


def make_file_df(spark, *elements: str):
    text = f'{{"é": "🛎", "data": [ {" , ".join(elements)}\n]}}'
    return make_df(spark, RESERVATION_FILES, [make_file_row(1, text)])


def test_fallback_splits_large_document_without_copying_elements(spark, frugal_workers):
    elements = ["7", *make_redelivered_records(), '"\\u00e9é"']
    scanned_df = records.scan_records(make_file_df(spark, *elements), with_text=True)
    assert dict(scanned_df.select("record_pos", "record_json").collect()) == dict(
        enumerate(elements)
    )


def test_headers_parse_in_bounded_memory_from_large_document_with_non_object_element(
    spark, frugal_workers
):
    baseline_headers, fallback_headers = (
        validation.header_rows(
            validation.prepare_records(make_file_df(spark, *elements))
        ).collect()
        for elements in (make_redelivered_records(), [*make_redelivered_records(), "7"])
    )
    assert len(baseline_headers) == 500 and fallback_headers == baseline_headers


def test_document_table_streams_in_small_batches(tmp_path):
    table = pa.Table.from_pylist(
        [make_file_row(n, f"{n:05}" * 20_000) for n in range(60)]
    )
    pq.write_table(table, tmp_path / "rows.parquet")
    path_batch = pa.record_batch({"file": [f"file:{tmp_path}/rows.parquet"]})
    batches = list(tables._read_record_batches(iter([path_batch])))
    assert max(batch.nbytes for batch in batches) < 2 * MB
    assert pa.Table.from_batches(batches).to_pylist() == table.to_pylist()


def test_stream_reads_only_selected_columns(spark, tmp_path):
    archive = Store.create(spark, str(tmp_path / "store")).reservation_files
    file_row = make_file_row(7, make_document())
    streamed_rows = []
    null_row = dict.fromkeys(archive.schema.names())
    archive.append(spark.createDataFrame([null_row | file_row], archive.schema.ddl), 1)
    (
        archive.read_stream(columns=["polled_at", "file_id"])
        .writeStream.foreachBatch(
            lambda batch_df, _: streamed_rows.extend(batch_df.collect())
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "progress"))
        .awaitTermination()
    )
    assert streamed_rows == [(file_row["polled_at"], 7)]


def test_segments_load_in_bounded_memory_from_large_document_with_high_precision_amount(
    spark, frugal_workers, tmp_path
):
    amount = "1234567890123456.78e0"
    high_precision_json = json.dumps(
        make_raw_record("costly", make_raw_segment(net="@"))
    ).replace('"@"', amount)
    prepared_df = materialize(
        validation.prepare_records(
            make_file_df(spark, *make_redelivered_records(), high_precision_json)
        )
    )
    store = Store.create(spark, str(tmp_path))
    load.append_segments(store, prepared_df, 1)
    stored_rows = (
        store.segments.read_batches(1)
        .select("reservation_id", "revenue_net_amount")
        .collect()
    )
    assert len(stored_rows) == 501 and dict(stored_rows)["costly"] == Decimal(amount)


def test_records_from_any_source_are_fingerprinted_in_small_batches(
    spark, frugal_workers
):
    text = json.dumps({"notes": "x" * 100_000})
    records_df = spark.range(60, numPartitions=1).select(
        F.col("id").alias("file_id"),
        F.lit(0).alias("record_pos"),
        F.lit(text).alias("record_json"),
    )
    fingerprints_df = records.fingerprint_records(records_df).select(
        "fingerprint", "copies"
    )
    assert (
        fingerprints_df.collect()
        == [(hashlib.sha256(text.encode()).hexdigest(), 60)] * 60
    )


def test_large_directory_is_listed_lazily(tmp_path):
    class InProcessDataFrame:
        def __init__(self, **row):
            batches = [pa.RecordBatch.from_pylist([row])]
            self.mapInArrow = lambda function, schema: function(iter(batches))

    names = {f"{n}.json" for n in range(10_050)}
    for name in names:
        (tmp_path / name).touch()
    folders_df = InProcessDataFrame(
        file_kind="reservations", folder=f"file:{tmp_path}", sub_folder=""
    )
    listing = documents.list_files(folders_df)
    remaining_names = names - set(next(listing)["entry_name"].to_pylist())
    for name in remaining_names:
        (tmp_path / name).write_text("{}")
    (last_batch,) = (batch.to_pydict() for batch in listing)
    assert (
        set(last_batch["entry_name"]) == remaining_names
        and last_batch["size_bytes"] == [2] * 50
    )


def test_listing_follows_symlinks_and_tolerates_invalid_entries(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    (tmp_path / os.fsdecode(b"\xff.json")).touch()
    (tmp_path / "folder").mkdir()
    for name, target in {"link": "a.json", "broken": "gone", "loop": "loop"}.items():
        (tmp_path / name).symlink_to(target)
    folders_df = spark.createDataFrame(
        [("reservations", f"file:{tmp_path}", name) for name in ("", "gone")],
        "file_kind string, folder string, sub_folder string",
    )
    listed_files = (
        documents.list_files(folders_df).select("entry_name", "size_bytes").collect()
    )
    assert sorted(listed_files) == [("\\xff.json", 0), ("a.json", 2), ("link", 2)]


def test_large_files_are_returned_zero_copy_in_input_order(tmp_path, monkeypatch):
    class InProcessUdf:
        def __init__(self, function, return_type):
            self.asNondeterministic = lambda: lambda *columns: function(iter([columns]))

    texts = [
        "[]",
        json.dumps("é" * 2 * MB, ensure_ascii=False),
        json.dumps("x" * 2 * MB),
        "{}",
    ]
    for n, text in enumerate(texts):
        (tmp_path / str(n)).write_bytes(text.encode())
    names = pa.array(map(str, range(len(texts))))
    monkeypatch.setattr(F, "arrow_udf", InProcessUdf)
    baseline_bytes = pa.total_allocated_bytes()
    batches = list(
        documents.read_document(pa.repeat(f"file:{tmp_path}", len(names)), names)
    )
    assert pa.total_allocated_bytes() - baseline_bytes < MB
    assert pa.concat_arrays(batches).to_pylist() == [
        {"content_hash": hashlib.sha256(text.encode()).hexdigest(), "file_text": text}
        for text in texts
    ]


@pytest.fixture
def small_workers(monkeypatch):
    """Fail any Arrow UDF that receives a batch larger than 2 MB."""
    arrow_udf = F.arrow_udf

    def size_limited_udf(function, return_type):
        def wrapper(values: pa.Array) -> pa.Array:
            if values.nbytes > 2 * MB:
                raise MemoryError(f"a batch of {values.nbytes} bytes")
            return function(values)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)


def test_headers_parse_from_document_larger_than_batch_limit(spark, small_workers):
    json_records = make_redelivered_records()
    headers_df = validation.header_rows(
        validation.prepare_records(make_file_df(spark, "7", *json_records))
    )
    canonical_records = (
        json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)
        for text in json_records
    )
    expected_hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in canonical_records
    ]
    actual = headers_df.select("record_pos", "reservation_hash").collect()
    assert sorted(actual) == list(enumerate(expected_hashes, 1))


# All layouts except the first are intentionally invalid.
@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        ('{"data": [@]}', 4000),
        ('{"data": [@', 0),
        ('{"data": [{?}, @]}', 0),
        ('{"rows": [@]}', 0),
    ],
)
def test_chunked_parsing_uses_bounded_memory(layout, expected):
    content = layout.replace(
        "@", ",".join([json.dumps({"notes": "x" * 1000})] * 4000)
    ).encode()
    chunks = [
        content[offset : offset + 20_000] for offset in range(0, len(content), 20_000)
    ]
    parser = unusual_json.ChunkedListParser("data", len(chunks))
    tracemalloc.start()
    try:
        parts = filter(
            None,
            (parser.read(*indexed_chunk) for indexed_chunk in enumerate(chunks * 2)),
        )
        element_count = sum(len(texts or ()) for _, texts in parts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert element_count == expected and peak_bytes < len(content) / 10


def test_segments_load_from_large_document_with_many_high_precision_amounts(
    spark, small_workers, tmp_path
):
    amounts = {f"r{n}": f"1234567890123{n:03}.78e0" for n in range(500)}
    json_records = (
        json.dumps(
            make_raw_record(reservation_id, make_raw_segment(net="@"), notes="x" * 5000)
        ).replace('"@"', amount)
        for reservation_id, amount in amounts.items()
    )
    store = Store.create(spark, str(tmp_path))
    load.append_segments(
        store,
        materialize(validation.prepare_records(make_file_df(spark, *json_records))),
        1,
    )
    stored_rows = (
        store.segments.read_batches(1)
        .select("reservation_id", "revenue_net_amount")
        .collect()
    )
    assert sorted(stored_rows) == sorted(
        (reservation_id, Decimal(amount)) for reservation_id, amount in amounts.items()
    )


def test_record_with_many_segments_is_serialized_one_segment_at_a_time():
    segments = [make_raw_segment(net=f"{n}.50") for n in range(2000)]
    text = json.dumps(make_raw_record("block", *segments))
    tracemalloc.start()
    try:
        parts = fingerprints._split_canonical(text, "stay_dates", ())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert parts["entries"] == [
        json.dumps(segment, sort_keys=True) for segment in segments
    ]
    assert peak_bytes < 3 * len(text)


def test_record_with_many_segments_preserves_original_number_literals():
    text = json.dumps(
        make_raw_record("block", *[make_raw_segment(net="@")] * 500)
    ).replace('"@"', "1.50")
    parts = fingerprints._split_canonical(text, "stay_dates", ())
    assert '"room_revenue_net_amount": 1.5,' in parts["entries"][-1]
    assert '"room_revenue_net_amount": 1.50,' in parts["written"]["entries"][-1]
