"""Table writes are atomic, idempotent, and never modify existing data in place."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from nightaudit import Store
from nightaudit.jobs import maintenance
from nightaudit.jobs.ingest import import_rows
from nightaudit.schemas import HEADERS, INVENTORY, TableSchema
from nightaudit.sources.folders import create_scratch_folder, staging
from tests.support import extracts, samples
from tests.support.compare import collect_tuples

PAIRS = TableSchema("pairs", {"key": "int", "value": "string"}, key=("key",))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    history = extracts.write(
        tmp_path / "earlier",
        inventory=[samples.make_inventory_row(room="OLD")],
        reservation_imports=[samples.make_header("A")],
    )
    return Store.create(spark, str(tmp_path / "store"), history)


@pytest.fixture
def pairs(spark):
    return lambda values: spark.sql(f"select * from values {values} as t(key, value)")


def test_retried_batch_replaces_previous_attempt(store, pairs):
    table = store.table(PAIRS)
    table.append(pairs("(1, 'a')"), 1)
    table.append(pairs("(2, 'first try')"), 2)
    table.append(pairs("(2, 'b')"), 2)
    assert collect_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert collect_tuples(table.read(through=1)) == [(1, "a")]
    assert collect_tuples(table.read_batches(2)) == [(2, "b")]
    assert [os.path.basename(path) for path in table.unused_folders()] == [
        "00000002-added-1"
    ]


def test_failed_write_leaves_table_unchanged(spark, store, pairs):
    table = store.table(PAIRS)
    table.append(pairs("(1, 'a')"), 1)
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id as key", "if(id < 3, 'x', raise_error('lost')) as value"
    )
    for write in (
        lambda: table.append(failing_df, 2),
        lambda: table.replace(failing_df),
    ):
        with pytest.raises(SparkRuntimeException, match="lost"):
            write()
        assert collect_tuples(table.read()) == [(1, "a")]


def test_replace_preserves_schema_and_snapshot_isolation(store, pairs):
    table = store.table(PAIRS)
    table.append(pairs("(1, 'a'), (2, 'b')"), 1)
    old_df = table.read()
    table.replace(
        old_df.selectExpr("upper(value) as value", "bigint(key) as key", "0 as extra")
    )
    table.replace(old_df.filter("key < 0"))
    table.append(pairs("(3, 'c')"), 2)
    assert table.read().dtypes == list(PAIRS.columns.items())
    assert collect_tuples(table.read()) == [(1, "A"), (2, "B"), (3, "c")]
    assert collect_tuples(old_df) == [(1, "a"), (2, "b")]


def test_merges_insert_update_and_delete_across_rewrites(store, pairs):
    table = store.keyed_table(PAIRS)
    table.merges_per_rewrite = 2
    table.create(pairs("(1, 'a'), (2, 'b'), (9, 'z')"))
    merges = ["(1, 'A'), (3, 'c')", "(2, ''), (3, '')", "(3, 'C')", "(1, ''), (7, '')"]
    for batch_id, values in [*enumerate(merges[:3], 1), (3, merges[2]), (4, merges[3])]:
        table.merge(pairs(values).selectExpr("*", "value = '' as is_deleted"), batch_id)
    assert collect_tuples(table.read()) == [(3, "C"), (9, "z")]
    assert collect_tuples(table.read(through=1)) == [
        (1, "A"),
        (2, "b"),
        (3, "c"),
        (9, "z"),
    ]
    assert "00000001-added-1" in map(os.path.basename, table.unused_folders())


def test_snapshot_deactivates_previous_rows_unless_empty(spark, store):
    for room_types in (["A"], ["B", "C"], []):
        rows = [samples.make_inventory_row(room=room_type) for room_type in room_types]
        import_rows(
            store, inventory=samples.make_df(spark, INVENTORY, rows).drop("file_id")
        )
    assert collect_tuples(store.inventory.read(), "room_type_id", "is_active") == [
        ("A", False),
        ("B", True),
        ("C", True),
        ("OLD", False),
    ]


def test_reopening_and_compacting_store_preserves_all_rows(spark, store, tmp_path):
    import_rows(
        store,
        reservation_imports=samples.make_df(spark, HEADERS, [samples.make_header("B")]),
    )
    reopened = Store.create(spark, store.folder.path)
    maintenance.compact(reopened)
    assert collect_tuples(reopened.headers.read(), "reservation_id") == [("A",), ("B",)]
    assert extracts.read(tmp_path / "earlier")["reservation_imports"] == [
        samples.make_header("A")
    ]


def test_uncommitted_rows_are_never_visible(spark, store):
    uncommitted_df = samples.make_df(spark, HEADERS, [samples.make_header("B")])
    store.headers.append(uncommitted_df, store.begin_batch())
    assert collect_tuples(store.headers.read(), "reservation_id") == [("A",)]
    import_rows(store)
    assert collect_tuples(store.headers.read(), "reservation_id") == [("A",)]


def test_invalid_paths_raise_instead_of_returning_empty_tables(spark, store, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Store(spark, str(tmp_path / "typo")).headers.read()
    with pytest.raises(ValueError, match="neither a store nor"):
        Store.create(spark, str(tmp_path / "new"), history=str(tmp_path / "typo"))
    with pytest.raises(ValueError, match="holds an extract"):
        Store.create(spark, str(tmp_path / "earlier"))
    with pytest.raises(ValueError, match="not set up to continue"):
        Store.create(
            spark, store.folder.path, history=extracts.write(tmp_path / "other")
        )


def test_scratch_folder_is_under_checkpoint_dir_and_staging_cleans_up(spark):
    folder = urlparse(create_scratch_folder(spark, "test")).path
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(urlparse(root).path)
    with staging(spark) as stage:
        (path,) = (
            urlparse(uri).path for uri in stage(spark.range(3).coalesce(1)).inputFiles()
        )
        assert os.path.exists(path)
    assert not os.path.exists(path)
