from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightaudit.llm import capture_index, queries, sql, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, captured_at timestamp_ntz, html string"
NOON = datetime(2026, 3, 29, 12)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_archived_captures_matches_sql_on_duplicates_and_edge_cases(
    spark, either_join, tmp_path
):
    # The last payload is crafted to mimic a WARC record boundary.
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        generate_text(0, 60_000),
        "\r\n\r\nWARC/1.1\r\n" * 9,
    ] * 3
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: revisit",
        "https://b.example/ü",
    ]
    pages = [(7 - i, urls[i % 4], NOON, html) for i, html in enumerate(payloads)]
    pages_df = with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    pages_df.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_sql(sql.ARCHIVED_PAYLOADS, tmp_path)
    assert_same_rows(
        queries.archived_captures(spark, str(tmp_path)).select(*expected[0]), expected
    )


def test_capture_histories_are_sorted_across_partitions_and_resolve_to_payloads(
    spark, tmp_path
):
    rng = random.Random(3)
    hours = rng.sample(range(900), 300)
    hosts = rng.choices(["hot", "a", "b", "ab"], [6, 1, 1, 1], k=300)
    pages = [
        (
            i,
            f"https://{host}.example/",
            NOON + timedelta(hours=hour, microseconds=i % 2),
            generate_text(i),
        )
        for i, (host, hour) in enumerate(zip(hosts, hours))
    ]
    archives_df = warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path), archive_bytes=9_000
    )
    files = list(tmp_path.iterdir())
    assert len(files) == archives_df.count() > 16
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    index_df = capture_index.merge_index(warc.read_archives(archives_df), part_rows=20)
    histories_df = capture_index.capture_histories(index_df)
    sorted_ids = sorted(range(300), key=lambda i: (hosts[i], hours[i]))
    assert collect_tuples(
        histories_df, "position", "page_id", "captured_at", "capture_no"
    ) == [
        (
            position,
            i,
            pages[i][2],
            sum(hosts[j] == hosts[i] for j in sorted_ids[: position + 1]),
        )
        for position, i in enumerate(sorted_ids)
    ]
    fetched_df = warc.fetch_records(histories_df.filter("url_key = 'example,b)/'"))
    expected = [(i, generate_text(i).encode()) for i in range(300) if hosts[i] == "b"]
    assert collect_tuples(fetched_df, "page_id", "payload") == expected


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://www.Example.org:443/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org?": "org,example)/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", capture_index.url_key("url"))))
        == expected_keys
    )


def test_duplicate_rows_and_null_ids_each_produce_a_response_record(spark, tmp_path):
    pages = [(page_id, None, None, generate_text(0)) for page_id in (1, 1, None, 2)]
    archives_df = warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path)
    )
    index_df = capture_index.merge_index(warc.read_archives(archives_df))
    assert [
        row[1:] for row in collect_tuples(index_df, "position", "page_id", "refers_to")
    ] == [
        (None, None),
        (1, None),
        (1, None),
        (2, 1),
    ]


def test_truncated_archive_raises_error(spark, tmp_path):
    # Write a deliberately truncated file.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(generate_text(0).encode())[:-20]
    )
    archives_df = spark.createDataFrame(
        [(f"file:{tmp_path}/cut.warc.gz",)], "archive string"
    )
    with pytest.raises(Exception, match="ends within the record"):
        warc.read_archives(archives_df).count()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert capture_index.merge_index(warc.read_archives(archives_df)).count() == 0
    assert not list(tmp_path.iterdir())
