"""Streaming results match batch results across micro-batch boundaries, restarts and retries."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightaudit import Store
from nightaudit.jobs import current_table, kpi_table, maintenance
from nightaudit.jobs.ingest import import_rows, load_deliveries
from nightaudit.schemas import HEADERS, RESERVATION_FILES, SEGMENTS, TableSchema
from nightaudit.sources.drop_folders import INVENTORY, RESERVATIONS, open_deliveries
from nightaudit.sources.tables import ExternalParquet
from nightaudit.streaming import ingest, monitors
from tests.support import awkward, extracts, samples
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_tuples

EDGE_CASE_TABLES = awkward.tables(seed=2)


class FileStreamHarness:
    """Write Parquet files to a source folder and resume the stream after each delivery."""

    def __init__(
        self, store: Store, folder: Path, schema: TableSchema, start, **options
    ) -> None:
        folder.mkdir()
        self._store = store
        self._folder = folder
        self._schema = schema
        self._start = lambda stream_df: start(stream_df, store, **options)

    def deliver(self, *parts: list[dict]) -> None:
        for rows in parts:
            table = pa.Table.from_pylist(rows, extracts.SCHEMAS[self._schema.name])
            pq.write_table(
                table, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
            )
        self._catch_up()

    def retry_last_batch(self) -> None:
        """Simulate a crash just before the last micro-batch's checkpoint commit, then restart."""
        last_commit = max(
            Path(self._store.folder.path).glob("checkpoints/*/commits/[0-9]")
        )
        for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
            commit_file.unlink()
        self._catch_up()

    def _catch_up(self) -> None:
        stream_df = self._store.spark.readStream.schema(self._schema.ddl).parquet(
            str(self._folder)
        )
        self._start(stream_df).awaitTermination()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.create(
        spark,
        str(tmp_path / "store"),
        extracts.write(tmp_path / "odd", **EDGE_CASE_TABLES),
    )


@pytest.mark.parametrize(
    ("start", "schema", "statement"),
    [
        (
            monitors.start_tracking_reservations,
            monitors.TRACKED_RESERVATIONS,
            "stream_current_reservations",
        ),
        (
            monitors.start_booking_pickup,
            monitors.BOOKING_PICKUP,
            "stream_booking_pickup",
        ),
        (monitors.start_edit_bursts, monitors.EDIT_BURSTS, "stream_edit_bursts"),
    ],
)
def test_handles_out_of_order_and_duplicate_headers(
    store, tmp_path, start, schema, statement
):
    headers = Random(0).sample(
        EDGE_CASE_TABLES["reservation_imports"],
        len(EDGE_CASE_TABLES["reservation_imports"]),
    )
    feed = FileStreamHarness(store, tmp_path / "feed", HEADERS, start)
    feed.deliver(headers[:150])
    feed.deliver(headers[100:])
    feed.retry_last_batch()
    expected = extracts.run_sql(statement, EDGE_CASE_TABLES)
    assert_same_rows(store.keyed_table(schema).read().select(*expected[0]), expected)


def test_late_arriving_edit_merges_two_bursts(store, tmp_path):
    options = {"gap": timedelta(hours=2), "min_versions": 2}
    feed = FileStreamHarness(
        store, tmp_path / "feed", HEADERS, monitors.start_edit_bursts, **options
    )
    bursts = store.keyed_table(monitors.EDIT_BURSTS)
    feed.deliver([samples.make_header("A", hour) for hour in (0, 1, 3, 4)])
    assert collect_tuples(bursts.read(), "versions") == [(2,), (2,)]
    feed.deliver([samples.make_header("A", 2)])
    assert collect_tuples(bursts.read(), "first_update", "versions") == [
        (samples.APRIL, 5)
    ]


def test_feed_quality_counts_each_file_exactly_once(store, tmp_path):
    text = samples.make_document(samples.make_raw_record(), None)
    feed = FileStreamHarness(
        store, tmp_path / "feed", RESERVATION_FILES, monitors.start_feed_quality
    )
    feed.deliver(
        [samples.make_file_row(1, text, hour=9), samples.make_file_row(2, "{", hour=9)]
    )
    feed.deliver(
        [
            samples.make_file_row(3, text, hour=1),
            samples.make_file_row(4, text, name="a.txt"),
        ]
    )
    feed.retry_last_batch()
    quality_df = store.keyed_table(monitors.FEED_QUALITY).read()
    assert collect_tuples(quality_df.drop("poll_day")) == [(4, 1, 1, 2, 0, 2, 0.5)]


def test_daily_kpi_is_independent_of_storage_order_batch_size_and_restarts(
    spark, store, tmp_path
):
    files = sorted(
        EDGE_CASE_TABLES["reservation_files"],
        key=lambda file: (file["polled_at"], file["file_id"]),
    )
    assert files[9]["polled_at"] == files[10]["polled_at"]
    table = ExternalParquet(spark, str(tmp_path / "feed"), RESERVATION_FILES)

    def start_query(_, store):
        return ingest.start_daily_kpi(
            table, store, files_per_step=batch_size, maxFilesPerTrigger="1"
        )

    feed, batch_size = (
        FileStreamHarness(store, tmp_path / "feed", RESERVATION_FILES, start_query),
        6,
    )
    feed.deliver(files[4:10][::-1], files[:4])
    assert [store.ledger.read_batches(batch_id).count() for batch_id in (1, 2)] == [
        6,
        4,
    ]
    first_batch_file_ids = sorted((file["file_id"],) for file in files[:6])
    assert (
        collect_tuples(store.ledger.read_batches(1), "file_id") == first_batch_file_ids
    )
    batch_size = 1_000
    feed.deliver(files[10:])
    feed.retry_last_batch()
    reference_loader = plain.Loader(EDGE_CASE_TABLES, inventory=False)
    kpi_df = store.keyed_table(kpi_table.DAILY_KPI).read().drop("occupied_rooms")
    assert_same_rows(kpi_df, reference_loader.figures())
    assert_same_rows(
        store.ledger.read().select(*plain.LEDGER_COLUMNS), reference_loader.ledger
    )


def test_derived_tables_reflect_new_inventory_and_match_header_stream(
    spark, store, tmp_path
):
    kpi_table.refresh(store)
    current_table.refresh(store)
    load_deliveries(
        store, open_deliveries(spark, str(tmp_path / "odd"), INVENTORY, RESERVATIONS)
    )

    assert not kpi_table.refresh(store).isEmpty()
    assert kpi_table.refresh(store).isEmpty()
    kpi_df = store.keyed_table(kpi_table.DAILY_KPI).read().drop("occupied_rooms")
    assert_same_rows(kpi_df, plain.Loader(EDGE_CASE_TABLES).figures())

    merged = collect_tuples(current_table.refresh(store), *HEADERS.names())
    assert collect_tuples(current_table.refresh(store), "merge_action") == [
        ("kept",)
    ] * len(merged)
    monitors.start_tracking_reservations(
        store.headers.read_stream(), store
    ).awaitTermination()
    assert (
        collect_tuples(store.keyed_table(monitors.TRACKED_RESERVATIONS).read())
        == merged
    )


def test_derived_tables_refresh_after_compacted_batches_are_deleted(spark, store):
    kpi_table.refresh(store)
    current_table.refresh(store)
    header = samples.make_header("A", 9999)
    rows = {HEADERS.name: [header], SEGMENTS.name: [samples.segment(header)]}
    for schema in (HEADERS, SEGMENTS):
        import_rows(
            store, **{schema.name: samples.make_df(spark, schema, rows[schema.name])}
        )
    maintenance.compact(store)
    for folder in store.headers.unused_folders() + store.segments.unused_folders():
        shutil.rmtree(folder)

    kpi_table.refresh(store)
    expected = extracts.run_sql(
        "daily_kpi",
        EDGE_CASE_TABLES | {name: EDGE_CASE_TABLES[name] + rows[name] for name in rows},
    )
    assert_same_rows(
        store.keyed_table(kpi_table.DAILY_KPI).read().drop("occupied_rooms"), expected
    )
    changed_df = current_table.refresh(store).filter("merge_action != 'kept'")
    assert collect_tuples(changed_df, "reservation_hash") == [
        (header["reservation_hash"],)
    ]


def test_header_streams_read_exactly_the_committed_rows(spark, tmp_path, configure):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure(provider_key, "")
    spark.conf.unset(provider_key)
    store = Store.create(spark, str(tmp_path / "store"))

    def make_headers_df(reservation_id: str):
        return samples.make_df(spark, HEADERS, [samples.make_header(reservation_id)])

    def run_tracking(target_store: Store) -> list[str]:
        query = monitors.start_tracking_reservations(
            store.headers.read_stream(), target_store
        )
        query.awaitTermination()
        assert "rocksdb" in str(query.lastProgress["stateOperators"])
        df = target_store.keyed_table(monitors.TRACKED_RESERVATIONS).read()
        return [
            reservation_id for (reservation_id,) in collect_tuples(df, "reservation_id")
        ]

    import_rows(store, reservation_imports=make_headers_df("first"))
    store.headers.append(make_headers_df("broken off"), store.begin_batch())
    assert run_tracking(store) == ["first"]

    import_rows(store, reservation_imports=make_headers_df("retried"))
    maintenance.compact(store)
    for folder in store.headers.unused_folders() + store.ledger.unused_folders():
        shutil.rmtree(folder)
    import_rows(store, reservation_imports=make_headers_df("third"))
    store.headers.append(make_headers_df("broken off"), store.begin_batch())
    assert (
        run_tracking(store)
        == run_tracking(Store.in_scratch(spark))
        == ["first", "retried", "third"]
    )
