"""Check every query that has a SQL equivalent against it, including on edge-case rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from nightaudit.operators.groups import MAX_WINDOW_ROWS
from nightaudit.plans import catalog, figures, performance, sql
from tests.support import extracts
from tests.support.compare import assert_same_rows, run

QUERIES = catalog.queries()


@pytest.mark.parametrize("name", [name for name in sql.names() if name in QUERIES])
def test_query_matches_sql(spark, tables, extract, name):
    expected = extracts.run_sql(name, tables)
    result_df = run(QUERIES[name], spark, extract)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "reservation_nights",
        "current_segments",
        "version_history",
        "version_changes",
        "status_transitions",
        "delivery_lateness",
        "inventory_changes",
        "rate_outliers",
    ],
)
def test_splitting_large_groups_preserves_results(
    spark, configure, tables, extract, name
):
    configure(MAX_WINDOW_ROWS, 3)
    assert_same_rows(run(QUERIES[name], spark, extract), extracts.run_sql(name, tables))


@pytest.mark.parametrize("moment", [datetime(2025, 12, 15), datetime(2024, 1, 1)])
def test_kpi_as_of_uses_only_rows_ingested_before_cutoff(
    spark, tables, extract, moment
):
    as_of_tables = {
        name: [row for row in tables[name] if row["ingested_at"] < moment]
        for name in ("inventory", "reservation_imports", "reservation_stay_dates")
    }
    latest_ingested_at = max(
        (row["ingested_at"] for row in as_of_tables["inventory"]), default=None
    )
    as_of_tables["inventory"] = [
        row | {"is_active": row["ingested_at"] == latest_ingested_at}
        for row in as_of_tables["inventory"]
    ]
    expected = extracts.run_sql("daily_kpi", as_of_tables)
    assert_same_rows(run(figures.kpi_as_of, spark, extract, moment), expected)


def test_pickup_equals_current_totals_minus_totals_at_cutoff(spark, tables, extract):
    cutoff = datetime(2026, 2, 1)
    as_of_tables = tables | {
        name: [row for row in tables[name] if row["ingested_at"] < cutoff]
        for name in ("reservation_imports", "reservation_stay_dates")
    }
    deltas = defaultdict(Counter)
    for sign, snapshot in ((-1, as_of_tables), (1, tables)):
        for row in extracts.run_sql("nightly_totals", snapshot):
            night_delta = deltas[row["hotel_id"], row["night_of_stay"]]
            night_delta["rooms_gained"] += sign * row["occupied_rooms"]
            night_delta["revenue_gained"] += sign * row["total_net_revenue"]
    expected = [
        {"hotel_id": hotel, "night_of_stay": night, **delta}
        for (hotel, night), delta in deltas.items()
        if any(delta.values())
    ]
    assert_same_rows(run(performance.pickup_report, spark, extract, cutoff), expected)
