"""Loading files in bulk produces the same tables as loading them sequentially."""

from __future__ import annotations

from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from nightaudit import Store
from nightaudit.jobs.ingest import load_deliveries
from nightaudit.plans import audit, figures, loading, streams
from nightaudit.schemas import RESERVATION_FILES
from nightaudit.sources.drop_folders import INVENTORY, RESERVATIONS, open_deliveries
from nightaudit.sources.store import Deliveries
from tests.support import brute_force as plain
from tests.support import extracts, samples
from tests.support.compare import assert_same_rows, run, collect_tuples

CORE_TABLES = (
    "inventory",
    "reservation_imports",
    "reservation_stay_dates",
    "rejected_imports",
)


@pytest.fixture(scope="module")
def one_by_one(tables) -> plain.Loader:
    return plain.Loader(tables)


@pytest.fixture(scope="module")
def reservations_only(tables) -> plain.Loader:
    return plain.Loader(tables, inventory=False)


@pytest.fixture(scope="module")
def store(spark, extract) -> Store:
    store = Store.in_scratch(spark, history=extract)
    load_deliveries(store, open_deliveries(spark, extract, INVENTORY, RESERVATIONS))
    return store


def test_ledger_records_every_file(store, one_by_one):
    assert_same_rows(
        store.ledger.read().select(*plain.LEDGER_COLUMNS), one_by_one.ledger
    )


def test_inventory_retains_history_and_activates_latest_snapshot(store, one_by_one):
    assert_same_rows(
        store.inventory.read().drop("file_id"), one_by_one.tables["inventory"]
    )


def test_only_new_headers_and_segments_are_appended(store, one_by_one):
    assert_same_rows(
        store.headers.read_batches(1), one_by_one.added["reservation_imports"]
    )
    assert_same_rows(
        store.segments.read_batches(1), one_by_one.added["reservation_stay_dates"]
    )


def test_core_table_row_counts_match_sequential_load(store, one_by_one):
    counts = [table.read().count() for table in store.core_tables()]
    assert counts == [len(one_by_one.tables[name]) for name in CORE_TABLES]


def test_daily_kpi_from_persisted_store_matches_sequential_load(
    spark, store, one_by_one
):
    assert_same_rows(figures.daily_kpi(spark, store.folder.path), one_by_one.figures())


def test_initial_load_starts_from_empty_tables(spark, tables, extract):
    loaded = plain.Loader(tables | {name: [] for name in CORE_TABLES}).tables
    hotel_counts = defaultdict(Counter)
    for row in loaded["inventory"]:
        hotel_counts[row["hotel_id"]].update(
            inventory_rows=1, active_rooms=row["quantity"] * row["is_active"]
        )
    versions = Counter(
        (r["hotel_id"], r["reservation_id"]) for r in loaded["reservation_imports"]
    )
    for (hotel, _), count in versions.items():
        hotel_counts[hotel].update(versions=count, reservations=1)
    for row in loaded["reservation_stay_dates"]:
        hotel_counts[row["hotel_id"]].update(segments=1)
    expected = [
        Counter({**counts, "hotel_id": hotel}) for hotel, counts in hotel_counts.items()
    ]
    assert_same_rows(run(loading.ingest_first_load, spark, extract), expected)


def test_upsert_keeps_one_current_row_per_reservation(
    spark, tables, extract, reservations_only
):
    def merge_key(row: dict) -> tuple:
        return row["hotel_id"], row["reservation_id"]

    def recency_key(row: dict) -> tuple:
        return row["updated_at"], row["ingested_at"]

    existing = {
        merge_key(row): row for row in extracts.run_sql("latest_reservation", tables)
    }
    merged = {key: row | {"merge_action": "kept"} for key, row in existing.items()}
    appended = reservations_only.added["reservation_imports"]
    for row in sorted(appended, key=lambda row: (row["file_id"], row["record_pos"])):
        if merge_key(row) not in merged or recency_key(row) >= recency_key(
            merged[merge_key(row)]
        ):
            action = "updated" if merge_key(row) in existing else "inserted"
            merged[merge_key(row)] = row | {"merge_action": action}
    assert_same_rows(
        run(loading.current_reservations_upsert, spark, extract), merged.values()
    )


def test_incremental_refresh_reports_restated_totals(
    spark, tables, extract, reservations_only
):
    get_key = itemgetter("hotel_id", "night_of_stay")
    get_totals = itemgetter("occupied_rooms", "total_net_revenue")
    old = {
        get_key(row): get_totals(row)
        for row in extracts.run_sql("nightly_totals", tables)
    }
    new = {
        get_key(row): get_totals(row)
        for row in reservations_only.figures("nightly_totals")
    }
    result_df = run(loading.kpi_incremental_refresh, spark, extract)
    expected = []
    for key in old | new:
        if old.get(key) != new.get(key):
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            values = (
                *key,
                change_type,
                *old.get(key, (None, None)),
                *new.get(key, (None, None)),
            )
            expected.append(dict(zip(result_df.columns, values)))
    assert_same_rows(result_df, expected)


def test_streaming_kpis_match_full_recomputation(spark, extract, reservations_only):
    assert_same_rows(
        run(streams.stream_daily_kpi, spark, extract), reservations_only.figures()
    )


def test_streaming_feed_quality_counts_every_file_and_record(spark, tables, extract):
    daily_counts = defaultdict(Counter)
    for file in tables["reservation_files"]:
        counts, records = daily_counts[file["polled_at"].date()], plain.parse_records(
            file
        )
        counts.update(
            ["files", *(f"{record.outcome}_records" for record in records or [])]
        )
        counts["records"] += len(records or [])
        if records is None:
            is_json = file["file_name"].endswith(".json")
            counts["unreadable_files" if is_json else "ignored_files"] += 1
    for day, counts in daily_counts.items():
        rate = (
            counts["rejected_records"] / counts["records"]
            if counts["records"]
            else None
        )
        counts["poll_day"], counts["reject_rate"] = day, rate
    assert_same_rows(
        run(streams.stream_feed_quality, spark, extract), daily_counts.values()
    )


def test_dry_runs_match_full_load(spark, extract, one_by_one):
    for query, expected in [
        (loading.inventory_snapshot_load, one_by_one.tables["inventory"]),
        (loading.reservation_header_load, one_by_one.added["reservation_imports"]),
        (loading.stay_segment_load, one_by_one.added["reservation_stay_dates"]),
        (loading.files_to_kpi, one_by_one.figures()),
    ]:
        assert_same_rows(run(query, spark, extract), expected)


def test_pathological_json_does_not_fail_load(spark):
    # Synthetic values meant to break parsers: deep nesting, lone surrogate, huge numbers, padding.
    payloads = [
        "[" * 900 + "]" * 900,
        '{"a":' * 900 + "1" + "}" * 900,
        r'"\udc00"',
        "1e400",
    ]
    payloads += [
        "9" * 900,
        f'"{" " * 100_000}1{" " * 100_000}x"',
        "[" * 5000 + "]" * 5000,
    ]
    payloads += ["9" * 5000, f'{{"{"k" * 50_001}": 1}}', "[" * 30_000 + "]" * 30_000]
    segment = samples.make_raw_segment(net="@", number_of_adults="@", start_date="@")
    text = samples.make_document(
        samples.make_raw_record("A", segment, source_name="@"), "@"
    )
    files = [
        samples.make_file_row(n, text.replace('"@"', value))
        for n, value in enumerate(payloads)
    ]

    store = Store.in_scratch(spark)
    load_deliveries(
        store, Deliveries(None, None, samples.make_df(spark, RESERVATION_FILES, files))
    )
    ledger = collect_tuples(
        store.ledger.read(), "outcome", "headers_added", "rejects_added"
    )
    assert ledger == [("success", 1, 2)] * len(payloads)
    assert not audit.reject_reason_summary(spark, store.folder.path).isEmpty()
