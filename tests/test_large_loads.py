"""Tests for loads and refreshes with key sets too large to broadcast."""

from __future__ import annotations

import pytest

from nightaudit import Store
from nightaudit.jobs import kpi_table
from nightaudit.jobs.ingest import import_rows
from nightaudit.operators import groups
from nightaudit.operators.versions import filter_new_rows
from nightaudit.schemas import HEADERS, INVENTORY, SEGMENTS
from tests.support import extracts
from tests.support.compare import collect_tuples
from tests.support.samples import make_df, make_header, may, make_inventory_row, segment


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_filter_new_rows_uses_one_shuffle_regardless_of_filter_saturation(
    spark, monkeypatch, capsys, words
):
    monkeypatch.setattr(groups, "_FILTER_WORDS", words, raising=False)
    candidates_df = spark.range(2000).selectExpr(
        "string(nullif(id % 1000, 999)) as hash",
        "id div 1000 as ingested_at",
        "id as file_id",
        "0 as record_pos",
    )
    stored_df = spark.range(500, 5000).selectExpr("string(nullif(id, 999)) as hash")
    new_df = filter_new_rows(candidates_df, stored_df, ["hash"])
    new_df.explain()
    plan = capsys.readouterr().out.splitlines()
    assert (
        sum("Exchange hashpartitioning" in line and "hash#" in line for line in plan)
        == 1
    )
    assert new_df.columns == candidates_df.columns
    assert sorted(row.file_id for row in new_df.collect()) == [*range(500), 999]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    apply_filter = groups.rough_key_filter(spark.range(10_000), ["id"])
    matched_ids = {row.id for row in apply_filter(spark.range(200_000)).collect()}
    assert matched_ids >= set(range(10_000)) and len(matched_ids) < 10_100


def test_filter_false_positives_do_not_restate_kpis(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        kpi_table, "rough_key_filter", lambda keys_df, keys: lambda df: df
    )
    original = make_header("A")
    unchanged = make_header("B")
    updated = make_header("A", 1)
    history = {
        HEADERS.name: [original, unchanged],
        SEGMENTS.name: [segment(original), segment(unchanged)],
        INVENTORY.name: [make_inventory_row()],
    }
    store = Store.in_scratch(spark, history=extracts.write(tmp_path, **history))
    kpi_table.refresh(store)
    import_rows(
        store,
        reservation_imports=make_df(spark, HEADERS, [updated]),
        reservation_stay_dates=make_df(spark, SEGMENTS, [segment(updated, last=2)]),
    )
    restated = collect_tuples(
        kpi_table.refresh(store), "night_of_stay", "old_rooms", "new_rooms"
    )
    assert restated == [(may(3), 2, 1)]
