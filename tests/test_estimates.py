"""Tests for estimates against exact values, held-out outcomes and insufficient training data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from nightaudit.plans import estimates, history, performance
from nightaudit.schemas import HOTEL_NIGHT_KEY, RESERVATION_KEY
from tests.support import extracts
from tests.support.compare import assert_same_rows, collect_rows, run, collect_tuples
from tests.support.samples import make_header, may, make_inventory_row, segment

ORIGIN = datetime(2026, 2, 1)


def table(rows) -> pd.DataFrame:
    return pd.DataFrame(rows if isinstance(rows, list) else collect_rows(rows))


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def one_stay(tmp_path_factory) -> str:
    header = make_header("A")
    return extracts.write(
        tmp_path_factory.mktemp("tiny"),
        inventory=[make_inventory_row()],
        reservation_imports=[header],
        reservation_stay_dates=[segment(header)],
    )


def test_approx_distinct_reservations_are_within_five_percent(spark, tables, extract):
    headers = table(tables["reservation_imports"])
    days = headers.ingested_at.dt.strftime("%Y-%m-%d")
    periods = pd.concat(
        headers.assign(period=period) for period in (days, days.str[:7], "all")
    )
    exact = periods.drop_duplicates(
        ["period", "hotel_id", "reservation_id"]
    ).period.value_counts()
    approx_df = run(history.approx_distinct_reservations, spark, extract)
    result = table(approx_df).set_index("load_period")
    assert result.header_rows.to_dict() == periods.period.value_counts().to_dict()
    assert ((result.reservations - exact).abs().le(np.maximum(0.05 * exact, 2))).all()


def test_rate_quantile_rank_error_is_within_half_a_percentile(spark, tables, extract):
    nights = table(extracts.run_sql("counted_nights", tables))
    rates_by_month = nights.revenue_net_amount.astype(float).groupby(nights.stay_month)
    result = collect_tuples(run(performance.approx_rate_quantiles, spark, extract))
    assert len(result) == 6 * len(rates_by_month)
    for month, percentile, room_nights, rate in result:
        amounts = rates_by_month.get_group(month)
        assert room_nights == len(amounts)
        assert (amounts < rate).sum() <= (percentile + 0.5) / 100 * room_nights
        assert (amounts <= rate).sum() >= (percentile - 0.5) / 100 * room_nights


def test_rate_decomposition_matches_alternating_least_squares(spark, tables, extract):
    totals = table(extracts.run_sql("nightly_totals", tables)).query(
        "total_net_revenue > 0"
    )
    log_rate = np.log(totals.total_net_revenue.astype(float) / totals.occupied_rooms)
    night_effect = 0
    for _ in range(10):
        hotel_effect = (
            (log_rate - night_effect).groupby(totals.hotel_id).transform("mean")
        )
        night_effect = (
            (log_rate - hotel_effect).groupby(totals.night_of_stay).transform("mean")
        )
    expected = totals.assign(
        hotel_level=np.exp(hotel_effect),
        night_factor=np.exp(night_effect),
        residual_factor=np.exp(log_rate - hotel_effect - night_effect),
    )
    assert_same_rows(
        run(estimates.rate_decomposition, spark, extract), expected.to_dict("records")
    )


def test_clusters_are_compact_and_deterministic(spark, configure, data_root, large):
    totals = table(
        extracts.run_sql("nightly_totals", extracts.read(data_root / "sf0.1"))
    )
    weekday = pd.to_datetime(totals.night_of_stay).dt.weekday
    counts = totals.pivot_table(
        "occupied_rooms", "hotel_id", weekday, "sum", fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        table(estimates.hotel_demand_clusters(spark, large))
        .set_index("hotel_id")
        .sort_index()
    )
    assert result.room_nights.equals(counts.sum(axis=1))
    assert np.allclose(result.weekend_share, profiles[4] + profiles[5])
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.square(profiles.values[:, None] - centroids.values).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        distances.min(axis=1).sum()
        <= 0.5 * np.square(profiles - profiles.mean()).values.sum()
    )

    configure("spark.sql.shuffle.partitions", 3)
    rerun = (
        table(estimates.hotel_demand_clusters(spark, large))
        .set_index("hotel_id")
        .sort_index()
    )
    assert rerun.cluster.equals(result.cluster)


def test_cancellation_risk_meets_holdout_auc_and_calibration_thresholds(spark, large):
    scored = table(estimates.cancellation_risk(spark, large))
    holdout = scored[scored.arrival_date < date(2026, 3, 1)]
    positives = holdout.is_cancelled.sum()
    negatives = (~holdout.is_cancelled).sum()
    rank_sum = holdout.risk.rank()[holdout.is_cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.72
    assert abs(holdout.risk.mean() - holdout.is_cancelled.mean()) <= 0.03


def test_later_versions_do_not_leak_into_cancellation_risk(
    spark, tables, extract, tmp_path
):
    bookings = [
        version
        for version in extracts.run_sql("version_history", tables)
        if version["version_no"] == 1 and version["arrival_date"] >= date(2026, 1, 1)
    ]
    cancellations = [
        make_header(
            version["reservation_id"], 9999, version["hotel_id"], status="cancelled"
        )
        for version in bookings
    ]
    updated_tables = tables | {
        "reservation_imports": tables["reservation_imports"] + cancellations
    }
    before, after = (
        table(run(estimates.cancellation_risk, spark, folder)).sort_values(
            RESERVATION_KEY
        )
        for folder in (extract, extracts.write(tmp_path, **updated_tables))
    )
    assert len(before) == len(bookings)
    assert before.risk.between(0, 1).all() and after.is_cancelled.all()
    assert np.allclose(before.risk, after.risk, rtol=0, atol=1e-9)


def test_forecast_outperforms_booked_rooms_baseline(spark, large):
    result = table(estimates.occupancy_forecast(spark, large))
    errors = result[["forecast_rooms", "booked_rooms"]].sub(result.actual_rooms, axis=0)
    rmse = np.sqrt(np.square(errors).mean())
    assert rmse.forecast_rooms <= 0.8 * rmse.booked_rooms
    assert (result.forecast_rooms >= 0).all()


def test_forecast_ignores_rows_ingested_at_or_after_origin(
    spark, tables, extract, tmp_path
):
    snapshot = tables | {
        name: [row for row in tables[name] if row["ingested_at"] < ORIGIN]
        for name in ("reservation_imports", "reservation_stay_dates")
    }
    forecast, snapshot_forecast = (
        table(run(estimates.occupancy_forecast, spark, folder))
        .set_index(HOTEL_NIGHT_KEY)
        .sort_index()
        for folder in (extract, extracts.write(tmp_path, **snapshot))
    )
    assert np.allclose(
        forecast.forecast_rooms, snapshot_forecast.forecast_rooms, rtol=0, atol=1e-9
    )

    booked, actual = (
        table(extracts.run_sql("nightly_totals", data)) for data in (snapshot, tables)
    )
    assert (
        len(forecast)
        == 28 * booked[booked.night_of_stay < ORIGIN.date()].hotel_id.nunique()
    )
    for column, totals in (("booked_rooms", booked), ("actual_rooms", actual)):
        expected = totals.set_index(HOTEL_NIGHT_KEY).occupied_rooms.reindex(
            forecast.index, fill_value=0
        )
        assert forecast[column].equals(expected)


def test_unconstrained_demand_outperforms_sales_baseline(spark, tmp_path):
    """Simulate bookings with uniform lead times, censoring demand at hotel capacity."""
    rng = Random(3)
    capacity = 20
    demand = {}
    headers = []
    segments = []
    for day in range(1, 121):
        demand[may(day)] = round(rng.gauss(20, 6))
        lead_times = sorted(
            (rng.uniform(0, 60) for _ in range(demand[may(day)])), reverse=True
        )
        for lead_days in lead_times[:capacity]:
            booked_at = datetime.combine(may(day), datetime.min.time()) - timedelta(
                days=lead_days
            )
            headers.append(make_header(str(len(headers)), updated_at=booked_at))
            segments.append(segment(headers[-1], first=day, last=day))
    folder = extracts.write(
        tmp_path,
        inventory=[make_inventory_row(quantity=capacity)],
        reservation_imports=headers,
        reservation_stay_dates=segments,
    )
    result = table(estimates.unconstrained_demand(spark, folder))
    true_demand = result.night_of_stay.map(demand)
    assert len(result) == sum(
        nightly_demand >= capacity for nightly_demand in demand.values()
    )
    assert np.allclose(result.turned_away, result.estimated_demand - capacity)
    assert (result.estimated_demand - true_demand).abs().mean() <= 0.5 * (
        true_demand - capacity
    ).mean()


def test_estimates_fall_back_on_insufficient_training_data(spark, one_stay):
    assert collect_tuples(estimates.hotel_demand_clusters(spark, one_stay)) == [
        (1, 3, 2 / 3, 0)
    ]
    assert collect_tuples(estimates.cancellation_risk(spark, one_stay), "risk") == [
        (0.5,)
    ]
    forecast_df = estimates.occupancy_forecast(spark, one_stay, origin=may(3), days=2)
    assert collect_tuples(forecast_df) == [
        (1, may(3), 1, 1, 1.0),
        (1, may(4), 0, 0, 0.0),
    ]
