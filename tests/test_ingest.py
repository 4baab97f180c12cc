"""End-to-end ingestion tests from real drop folders to tables and KPIs, using synthetic data."""

from __future__ import annotations

import os
import threading
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyarrow import fs

from nightaudit import IngestSettings, Store
from nightaudit.jobs import tallies
from nightaudit.jobs.ingest import load_deliveries, poll, run_once, collect_files
from nightaudit.plans import feed, figures, loading
from nightaudit.schemas import DELIVERY_MANIFEST
from nightaudit.settings import SettingsError
from nightaudit.sources.drop_folders import (
    INVENTORY,
    RESERVATIONS,
    DropFolders,
    open_deliveries,
)
from nightaudit.sources.tables import Table
from nightaudit.streaming.ingest import (
    await_poll,
    run_ingestion_with_restarts,
    start_ingestion,
)
from tests.support import extracts
from tests.support.brute_force import COUNT_COLUMNS
from tests.support.compare import collect_tuples
from tests.support.samples import (
    make_document,
    make_df,
    may,
    make_raw_record,
    make_raw_segment,
)

INVENTORY_CSV = "hotel_id,room_type_id,quantity\n1,SGL,2\n1,DBL,5\n1,STE,0\n2,DBL,3\n"

WORKED_EXAMPLE = make_document(
    make_raw_record("A", make_raw_segment("DBL", 1, 3, "100.00")),
    make_raw_record("B", make_raw_segment("SGL", 1, 2, "80.00")),
    make_raw_record(
        "B", make_raw_segment("SGL", 2, 2, "85.00"), status="checked_in", day=3
    ),
    make_raw_record("C", make_raw_segment("DBL", 1, 1, "500.00"), status="cancelled"),
    make_raw_record("D", make_raw_segment("STE", 3, 4, "142.50"), status="no_show"),
    make_raw_record(
        "E",
        make_raw_segment("DBL", 1, 2, "70.00"),
        make_raw_segment("SGL", 2, 3, "70.00"),
    ),
    make_raw_record(
        "F",
        make_raw_segment("DBL", 1, 1, "60.00"),
        make_raw_segment("DBL", 1, 1, "60.00"),
    ),
    make_raw_record(
        "G",
        make_raw_segment("XXX", 1, 1, "90.00"),
        make_raw_segment("DBL", 2, 2, "90.10"),
    ),
    make_raw_record(
        "H",
        make_raw_segment(number_of_adults=0),
        make_raw_segment("DBL", 3, 3, "55.00"),
    ),
    make_raw_record("I", make_raw_segment("DBL", 1, 1, "40.00"), status="unknown"),
)


@pytest.fixture
def settings(tmp_path: Path) -> IngestSettings:
    root = tmp_path / "front desk"
    for name in ("inventory", "reservations"):
        (root / name).mkdir(parents=True)
    return IngestSettings(
        *(str(root / name) for name in ("inventory", "reservations", "store"))
    )


def drop(settings: IngestSettings, name: str, content: str | bytes) -> Path:
    folder = (
        settings.inventory_folder if ".csv" in name else settings.reservations_folder
    )
    Path(folder, name).parent.mkdir(exist_ok=True)
    staging_path = Path(folder).with_name("upload")
    staging_path.write_bytes(content.encode() if isinstance(content, str) else content)
    return staging_path.rename(Path(folder, name))


def row_counts(spark, settings: IngestSettings) -> list[int]:
    return [
        table.read().count()
        for table in Store(spark, settings.store_folder).core_tables()
    ]


def test_ingestion_produces_kpis_and_records_file_outcomes(spark, settings):
    drop(settings, "rooms 10:30+[1].csv", INVENTORY_CSV)
    drop(settings, "rooms.csv.gz", "not what its name says")
    drop(settings, "old/rooms 10:30+[1].csv", INVENTORY_CSV)
    drop(settings, "feed 10:30.json", WORKED_EXAMPLE)
    drop(settings, "cut.json", WORKED_EXAMPLE[:99])
    drop(settings, "empty.json", "")
    drop(settings, "latin.json", '{"data": ["é"]}'.encode("latin-1"))
    drop(settings, "none.json", make_document())
    drop(settings, "_late.json", make_document(None))
    drop(settings, "uploading.json.part", WORKED_EXAMPLE)

    assert set(
        collect_tuples(
            run_once(spark, settings), "file_name", "outcome", "reason", *COUNT_COLUMNS
        )
    ) == {
        ("rooms 10:30+[1].csv", "success", None, 4, 0, 0, 0),
        ("rooms.csv.gz", "ignored", None, 0, 0, 0, 0),
        ("feed 10:30.json", "success", None, 0, 9, 11, 2),
        ("cut.json", "error", "unreadable", 0, 0, 0, 0),
        ("empty.json", "error", "unreadable", 0, 0, 0, 0),
        ("latin.json", "error", "unreadable", 0, 0, 0, 0),
        ("none.json", "success", None, 0, 0, 0, 0),
        ("_late.json", "success", None, 0, 0, 0, 1),
        ("uploading.json.part", "ignored", None, 0, 0, 0, 0),
    }
    assert [
        tuple(row) for row in figures.daily_kpi(spark, settings.store_folder).collect()
    ] == [
        (1, may(4), 25.0, Decimal("142.50"), 143.0),
        (1, may(3), 75.0, Decimal("297.50"), 99.0),
        (1, may(2), 75.0, Decimal("275.10"), 92.0),
        (1, may(1), 50.0, Decimal("160.00"), 80.0),
    ]
    assert run_once(spark, settings).isEmpty()
    assert row_counts(spark, settings) == [4, 9, 11, 3]
    assert len(os.listdir(settings.reservations_folder)) == 7


def test_load_recovers_from_failed_commits(spark, settings, monkeypatch):
    drop(settings, "rooms.csv", INVENTORY_CSV)
    feed_path = drop(settings, "feed.json", WORKED_EXAMPLE)
    original_commit = Table._commit

    for failing_table in ("reservation_imports", "file_ledger"):

        def commit_or_fail(table, write, failing_table=failing_table):
            if table.schema.name == failing_table and write.batch > 0:
                raise OSError("disk full")
            original_commit(table, write)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(Table, "_commit", commit_or_fail)
            run_once(spark, settings)
        store = Store(spark, settings.store_folder)
        assert store.segments.last_batch() == 1
        assert all(
            table.read().isEmpty() for table in (store.ledger, *store.core_tables())
        )

    feed_path.unlink()
    ledger_df = run_once(spark, settings)
    assert collect_tuples(ledger_df, *COUNT_COLUMNS) == [(0, 9, 11, 2), (4, 0, 0, 0)]
    assert row_counts(spark, settings) == [4, 9, 11, 2]
    assert collect_tuples(tallies.rows_per_poll(store).drop("polled_at")) == [
        (1, 9, 11, 2)
    ]


def test_streaming_ingestion_handles_invalid_files_reused_names_and_restart(
    spark, settings
):
    drop(settings, "rooms.csv", INVENTORY_CSV)
    drop(settings, "rooms (1).csv", "")
    drop(settings, "feed.json", WORKED_EXAMPLE)
    stream = start_ingestion(spark, settings, interval_minutes=0.005)
    try:
        await_poll(stream)
        assert row_counts(spark, settings) == [0, 9, 11, 2]
        drop(settings, "rooms.csv", INVENTORY_CSV + "2,SGL,1\n")
        await_poll(stream)
        stream.stop()

        reordered = dict(reversed(make_raw_record("A").items()))
        drop(
            settings, "feed.json", make_document(reordered, make_raw_record("J"), None)
        )
        stream = start_ingestion(spark, settings, interval_minutes=0.005)
        await_poll(stream)
    finally:
        stream.stop()

    store = Store(spark, settings.store_folder)
    assert collect_tuples(
        store.ledger.read(), "file_id", "file_name", "reason", *COUNT_COLUMNS
    ) == [
        (1, "rooms (1).csv", "several_files", 0, 0, 0, 0),
        (2, "rooms.csv", "several_files", 0, 0, 0, 0),
        (3, "feed.json", None, 0, 9, 11, 2),
        (4, "rooms.csv", None, 5, 0, 0, 0),
        (5, "feed.json", None, 0, 1, 1, 1),
    ]
    per_table = tallies.rows_per_load_day(store).groupBy("table_name")
    assert collect_tuples(per_table.sum("row_count", "active_rows")) == [
        ("inventory", 5, 5),
        ("rejected_imports", 3, None),
        ("reservation_imports", 10, None),
        ("reservation_stay_dates", 12, None),
    ]


def test_ingestion_restarts_automatically_after_outage(spark, settings, monkeypatch):
    drop(settings, "feed.json", WORKED_EXAMPLE)
    done, poll_calls = threading.Event(), []

    def poll_failing_once(*args):
        poll_calls.append(args)
        if len(poll_calls) == 1:
            raise OSError("storage is unreachable")
        poll(*args)
        done.set()

    monkeypatch.setattr("nightaudit.streaming.ingest.poll", poll_failing_once)
    run_ingestion_with_restarts(spark, settings, interval_minutes=0.005, until=done)
    assert row_counts(spark, settings) == [0, 9, 11, 2]


def test_mtime_change_does_not_reingest_files(spark, settings):
    old_paths = [
        drop(settings, ".jan.csv", INVENTORY_CSV),
        drop(settings, "feed.json", WORKED_EXAMPLE),
    ]
    run_once(spark, settings)
    drop(settings, "_feb.csv", INVENTORY_CSV + "3,DBL,1\n")
    for path in old_paths:
        os.utime(path, (0, 4_000_000_000))
    assert collect_tuples(run_once(spark, settings), "file_name", "outcome") == [
        ("_feb.csv", "success")
    ]
    assert run_once(spark, settings).isEmpty()
    store = Store(spark, settings.store_folder)
    assert store.inventory.read().filter("is_active").count() == 5
    assert row_counts(spark, settings) == [9, 9, 11, 2]
    assert collect_tuples(store.repeats.read(), "entry_name") == [
        (".jan.csv",),
        ("feed.json",),
    ]


def test_permission_error_defers_file_and_date_folder_completion(
    spark, settings, monkeypatch
):
    drop(settings, "2026-05-01/a.json", make_document())
    drop(settings, "2026-05-02/locked.json", make_document(make_raw_record()))
    for day in ("2026-05-01", "2026-05-02"):
        drop(settings, f"{day}/_SUCCESS", "")

    def open_restricted_folder(uri: str):
        class RestrictedFileSystem(fs.LocalFileSystem):
            def open_input_stream(self, path, **options):
                if "locked" in path:
                    raise PermissionError(path)
                return super().open_input_stream(path, **options)

        return RestrictedFileSystem(), uri.removeprefix("file:")

    with monkeypatch.context() as patch:
        patch.setattr(
            "nightaudit.sources.documents.open_folder", open_restricted_folder
        )
        first_run = collect_tuples(run_once(spark, settings), "entry_name")
    assert first_run == [("2026-05-01/_SUCCESS",), ("2026-05-01/a.json",)]

    drop(settings, "2026-05-01/never listed.json", make_document())
    second_run = collect_tuples(
        run_once(spark, settings), "entry_name", "headers_added"
    )
    assert second_run == [("2026-05-02/_SUCCESS", 0), ("2026-05-02/locked.json", 1)]


def test_loads_polled_and_collected_files_with_same_id(spark, settings, tmp_path):
    drop(settings, "feed.json", make_document(make_raw_record("A")))
    run_once(spark, settings)
    drop(settings, "feed.json", make_document(make_raw_record("B")))
    collector = Store.create(spark, str(tmp_path / "collector"))
    collect_files(collector, DropFolders.from_settings(spark, settings))
    assert collect_tuples(collector.ledger.read(), "file_id", "outcome") == [
        (1, "taken")
    ]

    store = Store(spark, settings.store_folder)
    load_deliveries(store, open_deliveries(spark, collector.folder.path, RESERVATIONS))
    assert collect_tuples(store.headers.read(), "file_id", "reservation_id") == [
        (1, "A"),
        (1, "B"),
    ]


def test_separators_and_manifest_are_configurable(spark, settings, tmp_path):
    deliveries = [
        {
            "entry_name": "x.csv",
            "file_id": 70,
            "polled_at": datetime(2026, 3, 29, 2, 30),
        },
        {"entry_name": "y.csv", "file_id": 60, "polled_at": datetime(2026, 1, 1)},
    ]
    entries = [
        entry | {"file_kind": "inventory", "file_name": "rooms.csv"}
        for entry in deliveries
    ]
    make_df(spark, DELIVERY_MANIFEST, entries).write.parquet(str(tmp_path / "manifest"))
    settings = replace(
        settings,
        column_separator="||",
        row_separator=";",
        manifest=str(tmp_path / "manifest"),
    )
    drop(settings, "x.csv", '\ufeffquantity||hotel_id||room_type_id;;3||1||"A||B";')
    drop(settings, "y.csv", "hotel_id||room_type_id||quantity;1||001||2")
    run_once(spark, settings)
    assert collect_tuples(Store(spark, settings.store_folder).inventory.read()) == [
        (1, "001", 2, "rooms.csv", False, datetime(2026, 1, 1), 60),
        (1, "A||B", 3, "rooms.csv", True, datetime(2026, 3, 29, 2, 30), 70),
    ]


def test_inventory_reader_preserves_lines_across_blocks(spark, settings, monkeypatch):
    monkeypatch.setattr("nightaudit.sources.documents._BLOCK_BYTES", 1000)
    drop(
        settings,
        "rooms.csv",
        "".join(f"line {line_no}\n" for line_no in range(1, 1001)),
    )
    lines_df = open_deliveries(
        spark, settings.inventory_folder, INVENTORY
    ).inventory_lines
    assert collect_tuples(lines_df, "line_no", "line_text") == [
        (n, f"line {n}") for n in range(1, 1001)
    ]


def test_validates_raw_files_without_store(spark, tmp_path):
    (tmp_path / "rooms.csv").write_text("quantity;hotel_id|2;7")
    (tmp_path / "feed.json").write_text(WORKED_EXAMPLE)
    errors_df = feed.header_rules(spark, str(tmp_path))
    assert collect_tuples(errors_df, "record_pos", "error_code") == [(9, "not_allowed")]
    lines_df = feed.inventory_csv_scan(
        spark, str(tmp_path), column_separator=";", row_separator="|"
    )
    assert collect_tuples(lines_df.drop("file_id")) == [(2, 2, "7", None, "2")]


def test_rejects_files_with_non_utf8_content_or_names(spark, tmp_path):
    (tmp_path / "rooms.csv").write_bytes(
        (INVENTORY_CSV + "1,ÉCO,1\n").encode("latin-1")
    )
    (tmp_path / os.fsdecode(b"\xe9.json")).write_text(WORKED_EXAMPLE)
    inventory_df = feed.inventory_file_verdict(spark, str(tmp_path))
    assert collect_tuples(inventory_df, "verdict", "first_bad_line") == [
        ("bad_row", 6),
        ("ignored", None),
    ]
    reservations_df = feed.reservation_file_verdict(spark, str(tmp_path))
    assert collect_tuples(reservations_df, "verdict") == [("ignored",), ("unreadable",)]


def test_dry_run_reads_inventory_and_reservations_from_same_folder(spark, tmp_path):
    (tmp_path / "rooms.csv").write_text(INVENTORY_CSV)
    (tmp_path / "feed.json").write_text(WORKED_EXAMPLE)
    result = loading.files_to_kpi(
        spark, extracts.write(tmp_path / "empty"), str(tmp_path)
    )
    assert collect_tuples(result, "adr") == [(80.0,), (92.0,), (99.0,), (143.0,)]


def test_empty_folders_produce_readable_empty_tables(spark, settings):
    assert run_once(spark, settings).isEmpty()
    assert row_counts(spark, settings) == [0, 0, 0, 0]
    assert figures.daily_kpi(spark, settings.store_folder).isEmpty()


def test_missing_drop_folder_raises_before_any_write(spark, settings):
    with pytest.raises(SettingsError, match="does not exist"):
        run_once(
            spark,
            replace(settings, inventory_folder=f"{settings.inventory_folder}-typo"),
        )
    assert not os.path.exists(settings.store_folder)
