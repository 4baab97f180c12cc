"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from nightaudit import Store
from nightaudit.jobs import maintenance, views
from nightaudit.jobs.ingest import load_deliveries
from nightaudit.operators import (
    amendments,
    groups,
    kpi,
    nights,
    records,
    validation,
    versions,
)
from nightaudit.plans import feed, figures, reporting
from nightaudit.schemas import RESERVATION_FILES
from nightaudit.sources.store import Deliveries
from nightaudit.sources.tables import Table
from tests.support import extracts, samples
from tests.support.compare import collect_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [section for section in plan.split("\n\n") if f"/{table}.parquet" in section]


def collect_executed_nodes(df: DataFrame) -> list:
    """Execute the query and return the nodes of its final adaptive (AQE) plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def test_large_scans_push_down_hotel_filter_and_prune_columns(spark, extract, plan_of):
    plan = plan_of(
        kpi.daily_kpi(*Store(spark, extract).bookings()).filter("hotel_id = 1")
    )
    for table in ("reservation_imports", "reservation_stay_dates"):
        assert {
            "EqualTo(hotel_id,1)" in scan for scan in find_table_scans(plan, table)
        } == {True}
    assert not re.search("source_name|room_type_name|fnb_|number_of_", plan)


def test_building_plans_and_publishing_views_triggers_no_jobs(spark, extract):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    views.publish_views(Store(spark, extract))
    reporting.kpi_report(spark, extract)
    for operator in (versions.version_history, amendments.delivery_lateness):
        operator(Store(spark, extract).headers.read())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))


def test_skewed_reservation_adds_no_shuffles_for_other_keys(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    configure(groups.MAX_WINDOW_ROWS, 100)
    headers = [samples.make_header(str(number)) for number in range(500)]
    segments = [*map(samples.segment, headers), *[samples.segment(headers[0])] * 1000]
    extract = extracts.write(
        tmp_path, reservation_imports=headers, reservation_stay_dates=segments
    )
    shuffle_record_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in collect_executed_nodes(
            nights.active_stays(*Store(spark, extract).bookings()[:2])
        )
        if node.nodeName() == "Exchange" and "start_date" in node.output().toString()
    ]
    assert sorted(shuffle_record_counts) == [1, 1, 500]


def test_deduplicating_old_record_skips_intervening_months(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    days = [date(2026, 5, 1) + timedelta(offset) for offset in range(365)]
    daily_records = [
        samples.make_raw_record(updated_at=f"{day} 09:00:00.0") for day in days
    ]
    store = Store.create(spark, str(tmp_path))
    captured_dfs = []

    def load_records(file_id: int, *raw_records: dict) -> None:
        file = samples.make_file_row(file_id, samples.make_document(*raw_records))
        files_df = samples.make_df(spark, RESERVATION_FILES, [file])
        load_deliveries(store, Deliveries(reservation_files=files_df))

    def capture_read(*args) -> DataFrame:
        captured_dfs.append(Table.read(store.headers, *args))
        return captured_dfs[-1]

    load_records(1, *daily_records[:-1])
    maintenance.compact(store)
    store.headers.read = capture_read
    load_records(2, daily_records[0], *daily_records[-2:])
    assert store.headers.read_batches(2).count() == 1
    (scan,) = (
        node
        for node in collect_executed_nodes(*captured_dfs)
        if "Scan parquet" in node.nodeName()
    )
    assert scan.metrics().apply("numOutputRows").value() < 365 / 3


def test_large_groups_apply_window_group_limit_before_shuffle(
    spark, configure, extract, plan_of
):
    configure(groups.MAX_WINDOW_ROWS, 3)
    plan = plan_of(figures.reservation_nights(spark, extract))
    assert len(re.findall(r"row_number\(\), \d, Partial", plan)) == 3


@pytest.mark.parametrize("query", [reporting.kpi_report, feed.inventory_file_verdict])
def test_reports_and_inventory_checks_avoid_udfs_and_cross_joins(
    spark, extract, plan_of, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(query(spark, extract))
    )


def test_validation_avoids_shuffles_and_parses_each_document_once(
    spark, extract, plan_of
):
    plan = plan_of(
        validation.prepare_records(Store(spark, extract).reservation_files.read())
    )
    assert not re.search("Exchange|Cartesian|NestedLoop", plan)
    assert plan.count("from_json") == 1


def test_typical_documents_are_validated_without_python_fallback(spark, monkeypatch):
    monkeypatch.setattr("nightaudit.functions.json_values.list_under", None)
    file = samples.make_file_row(
        1, samples.make_document(samples.make_raw_record(), None)
    )
    scanned_df = records.scan_records(samples.make_df(spark, RESERVATION_FILES, [file]))
    assert collect_tuples(validation.validate(scanned_df), "outcome") == [
        ("accepted",),
        ("rejected",),
    ]


def test_outcome_filters_do_not_repeat_parsing_or_validation(spark, extract, plan_of):
    plan = plan_of(feed.stay_segments(spark, extract).filter("hotel_id > 0"))
    assert plan.count("parseJson") == 1
    assert plan.count("as struct<hotel_id:variant") == 1
    assert plan.count("as struct<start_date:variant") == 1


def test_skew_join_is_used_when_lookup_table_cannot_be_broadcast(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, id, 1) as key"
    )
    joined_df = df.join(groups.build_lookup_table(df, ["key"]), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)

    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    aggregated_df = groups.build_key_filter(df, ["key"])(df).groupBy("key").sum("id")
    assert len(aggregated_df.collect()) == 501
    assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_key_filters_work_with_and_without_broadcast(
    spark, configure, plan_of, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure(groups.MAX_BROADCAST_ROWS, 1)
    filtered_df = groups.build_key_filter(spark.range(8, 12), ["id"])(spark.range(10))
    assert ("BroadcastExchange" in plan_of(filtered_df)) == (threshold == "10m")
    assert collect_tuples(filtered_df) == [(8,), (9,)]
    new_keys_df = groups.exclude_existing_keys(
        spark.range(8, 12), spark.range(10), ["id"]
    )
    assert collect_tuples(new_keys_df) == [(10,), (11,)]
