"""Tests for valid JSON that stresses parser limits. All documents are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightaudit.functions import json_values, unusual_json
from nightaudit.operators import records, validation
from nightaudit.schemas import RESERVATION_FILES
from tests.support.compare import collect_tuples
from tests.support.samples import (
    make_file_row,
    make_document,
    make_df,
    make_raw_record,
    make_raw_segment,
)

SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text()
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner)
)


def make_files_df(spark, *documents: str):
    return make_df(
        spark,
        RESERVATION_FILES,
        [make_file_row(*file) for file in enumerate(documents)],
    )


@given(st.lists(VALUES, max_size=3))
def test_splitting_and_canonicalization_match_standard_library(values):
    elements = unusual_json.list_under(
        json.dumps({"a": 1, "data": values}, indent=1), "data"
    )
    expected = [
        json.dumps(value, sort_keys=True, ensure_ascii=False) for value in values
    ]
    assert list(map(unusual_json.respell, elements)) == expected


@pytest.mark.parametrize("depth", [0, 20_000])
@pytest.mark.parametrize(
    "value", ["1,", "NaN", "01", "{1: 2}", '"\n"', "[}", "1 2", "'a'", "tru"]
)
def test_invalid_json_is_rejected_at_any_depth(value, depth):
    nested = "[" * depth + value + "]" * depth
    assert unusual_json.list_under(f'{{"data": [{nested}]}}', "data") is None


def test_extreme_values_do_not_drop_any_records(spark):
    extremes = ["7" * 1001, f'{{"{"k" * 50_001}": 1}}', "[" * 1001 + "]" * 1001]
    extremes.append(f'"{"x" * 20_000_001}"')
    text = make_document(make_raw_record("A"), make_raw_record("B", extras="@"))
    prepared_df = validation.prepare_records(
        make_files_df(spark, *(text.replace('"@"', value) for value in extremes))
    )
    hashes = collect_tuples(
        validation.header_rows(prepared_df), "reservation_id", "reservation_hash"
    )
    assert [reservation_id for reservation_id, _ in hashes] == ["A"] * 4 + [
        "B"
    ] * 4 and len(set(hashes)) == 5


def test_numbers_preserve_precision(spark):
    amounts = [
        "1234567890123456.78e0",
        "9.99999999999999999e15",
        "12345678901234567.89",
        "1e400",
    ]
    text = make_document(make_raw_record("A", make_raw_segment(net="@")))
    files_df = make_files_df(
        spark, *(text.replace('"@"', net) for net in [*amounts, '"Infinity"'])
    )
    prepared_df = validation.prepare_records(files_df)
    assert collect_tuples(
        validation.segment_rows(prepared_df), "revenue_net_amount"
    ) == [
        (Decimal("1234567890123456.78"),),
        (Decimal("9999999999999999.99"),),
    ]
    payloads = dict(
        collect_tuples(
            validation.build_reject_rows(prepared_df), "file_id", "rejected_row"
        )
    )
    assert all(f'net_amount": {amounts[n]},' in payloads[n] for n in (2, 3))
    hashed_df = records.fingerprint_records(
        records.scan_records(files_df, with_text=True)
    )
    assert collect_tuples(hashed_df, "copies") == [(1,)] * 5


def test_double_encoded_record_is_rejected(spark):
    prepared_df = validation.prepare_records(
        make_files_df(spark, make_document(json.dumps(make_raw_record())))
    )
    assert collect_tuples(prepared_df, "outcome") == [("rejected",)]


def test_split_keeps_only_valid_segments_in_accepted_records(spark):
    valid = make_raw_segment()
    invalid = make_raw_segment(number_of_adults=0)
    raw_records = [
        make_raw_record("A"),
        make_raw_record("B", invalid, valid, notes=None),
        make_raw_record("C", status="?"),
        7,
    ]
    scanned_df = records.scan_records(make_files_df(spark, make_document(*raw_records)))
    accepted_df, quarantined_df = validation.split(validation.validate(scanned_df))

    def collect_payloads(df) -> list:
        rows = collect_tuples(df.selectExpr("record_pos", "to_json(record)"))
        return [json.loads(text) for _, text in rows]

    assert collect_payloads(accepted_df) == [
        raw_records[0],
        make_raw_record("B", valid, notes=None),
    ]
    assert collect_tuples(accepted_df.selectExpr("size(raw_segments)")) == [(1,), (1,)]
    assert collect_payloads(quarantined_df) == raw_records[1:]


def parse_list_in_chunks(text: str, chunk_size: int) -> list[str] | None:
    content = text.encode()
    chunks = [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]
    parser = unusual_json.ChunkedListParser("data", len(chunks))
    results = [
        result for chunk in enumerate(chunks * 2) if (result := parser.read(*chunk))
    ]
    return (
        None
        if results == [(0, None)]
        else [text for _, texts in results for text in texts]
    )


# All but the first three documents are intentionally invalid.
EDGE_CASE_DOCUMENTS = [
    r'{"é": {"data": [0]}, "data": [-12.5e+10, false, "é🛎🛎\\\" and so on", [{}]]} ',
    '{"data": [1, 2], "data": [{"a": [null, "a rather long \\" text"]}, 4], "more": [5]}',
    '{"data": [1234567890123456789], "data": []}',
    '{"data": [1], "data": {"data": [2]}}',
    '{"data": [1, 2]} {"data": [3, 4, 5]}',
    '{"data": [1, 2, NaN, 3, 4, 5, 6, 7]}',
    '{"data": [1, 2,], "more": [3, 4, 5]}',
    '{"data": [1, 2], "more": [3, 4, 5}}',
    '{"data": [1, 2], "more": [3, 4, 5]',
    '[{"data": [1, 2]}]',
    " " * 20,
]


@pytest.mark.parametrize("text", EDGE_CASE_DOCUMENTS)
def test_chunked_parsing_is_independent_of_chunk_size(text):
    for chunk_size in range(1, len(text.encode()) + 1):
        assert parse_list_in_chunks(text, chunk_size) == unusual_json.list_under(
            text, "data"
        )


@given(st.lists(VALUES, max_size=3), st.booleans(), st.integers(1, 50))
def test_chunked_parsing_returns_all_elements(values, ensure_ascii, chunk_size):
    text = json.dumps({"a": values, "data": values}, ensure_ascii=ensure_ascii)
    assert parse_list_in_chunks(text, chunk_size) == [
        json.dumps(value, ensure_ascii=ensure_ascii) for value in values
    ]


@pytest.mark.parametrize("with_text", [False, True])
def test_chunked_scan_matches_whole_file_scan(spark, configure, monkeypatch, with_text):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    files_df = make_files_df(
        spark, *EDGE_CASE_DOCUMENTS, make_document(make_raw_record()), "", None
    ).coalesce(2)

    def run_scan() -> list[str]:
        return sorted(
            records.scan_files(files_df, with_text=with_text).toJSON().collect()
        )

    whole_file_rows = run_scan()
    monkeypatch.setattr(json_values, "_PIECE_BYTES", 7)
    assert run_scan() == whole_file_rows and len(whole_file_rows) == 18
