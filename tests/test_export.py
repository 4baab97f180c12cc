"""Tests for the file names and contents of exported reports."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from nightaudit import Store
from nightaudit.jobs.export import InvalidReportRequestError, export_report
from nightaudit.plans import reporting
from tests.support import extracts
from tests.support.compare import collect_rows, run
from tests.support.samples import make_header, may, make_inventory_row, segment


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    """Store with eight inventory rows, a normal night, an ADR rounding tie and an overbooking."""
    prices = {
        31: ["130.00"] * 6 + ["132.02"],
        18: ["142.50"],
        15: ["-0.01"] * 16,
        2: ["1"],
    }
    stays = [
        (make_header(f"{day}/{index}", hotel=12), day, price)
        for day in prices
        for index, price in enumerate(prices[day])
    ]
    folder = extracts.write(
        tmp_path_factory.mktemp("sample"),
        inventory=[
            make_inventory_row(12),
            *(make_inventory_row(hotel) for hotel in range(7)),
        ],
        reservation_imports=[header for header, _, _ in stays],
        reservation_stay_dates=[
            segment(h, "DBL", day, day, price) for h, day, price in stays
        ],
    )
    return Store(spark, folder)


def test_csv_export_overwrites_expected_file_with_sorted_rows(store, tmp_path):
    folder = str(tmp_path / "new" / "reports")
    export_report(store, 12, may(1), may(31), export_folder=folder)
    path = export_report(
        store,
        "12",
        "2026-5-1",
        may(31),
        exclude_dates=[may(2), "2020-01-01"],
        export_folder=folder,
    )
    assert list(Path(folder).iterdir()) == [
        Path(folder, "kpi_12_2026_05_01_to_2026_05_31.csv")
    ]
    assert Path(path).read_text() == (
        "HOTEL_ID,NIGHT_OF_STAY,OCCUPANCY_PERCENTAGE,TOTAL_NET_REVENUE,ADR\n"
        "12,2026-05-31,87.5,912.02,130.0\n"
        "12,2026-05-18,12.5,142.5,143.0\n"
        "12,2026-05-15,200.0,-0.16,0.0\n"
    )


def test_empty_report_still_writes_html_file(store, tmp_path):
    path = export_report(
        store,
        12,
        may(31),
        may(1),
        export_type="html",
        export_folder=str(tmp_path),
        report_time=datetime(2026, 6, 1, 8),
    )
    assert path.endswith("kpi_12_2026_05_31_to_2026_05_01.html")
    html = Path(path).read_text(encoding="utf-8")
    expected = [
        "2026-06-01 08:00:00",
        "12",
        "2026-05-31",
        "2026-05-01",
        "No dates excluded!",
    ]
    assert re.findall("<(?:dd|td)>(.*?)<", html) == expected


@pytest.mark.parametrize(
    "bad",
    [
        {"hotel_id": "twelve"},
        {"from_date": "01.05.2026"},
        {"to_date": None},
        {"exclude_dates": ["2026-05-02", ""]},
        {"export_type": "PDF"},
    ],
)
def test_rejects_invalid_arguments(store, tmp_path, bad):
    kwargs = {"hotel_id": 12, "from_date": may(1), "to_date": may(31)} | bad
    with pytest.raises(InvalidReportRequestError, match=next(iter(bad))):
        export_report(store, **kwargs, export_folder=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_html_export_writes_one_file_per_request(spark, tables, extract, tmp_path):
    rows_by_request = defaultdict(list)
    for line in sorted(
        extracts.run_sql("kpi_report", tables), key=lambda line: line["line_no"]
    ):
        rows_by_request[line["request_id"]].append(
            [
                str(line["night_of_stay"]),
                f"{line['occupancy_percentage']:.2f}%",
                f"{line['total_net_revenue']:.2f} €",
                f"{line['adr']:.2f} €",
            ]
        )
    requests = {
        request["request_id"]: request
        for request in extracts.run_sql("typed_requests", tables)
        if request["export_type"] == "HTML" and not request["bad_argument"]
    }
    documents = collect_rows(
        run(reporting.kpi_html_export, spark, extract, str(tmp_path))
    )
    assert sorted(row["request_id"] for row in documents) == sorted(requests)
    for row in documents:
        request, table_rows = (
            requests[row["request_id"]],
            rows_by_request[row["request_id"]],
        )
        excluded = ", ".join(map(str, request["excluded"])) or "No dates excluded!"
        assert (row["excluded_text"], row["line_count"]) == (excluded, len(table_rows))
        assert row["table_text"] == "\n".join(map("|".join, table_rows))
        expected = [str(request[name]) for name in ("hotel_id", "from_date", "to_date")]
        expected += [excluded, *(cell for line in table_rows for cell in line)]
        assert re.findall("<(?:dd|td)>(.*?)<", row["html"])[1:] == expected
        path = tmp_path / f"request_{row['request_id']}" / row["file_name"]
        assert path.read_text(encoding="utf-8") == row["html"]
