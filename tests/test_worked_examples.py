"""Check each query's columns and rows against hand-computed results for a small synthetic store."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from nightaudit import Store
from nightaudit.jobs import archival, tallies
from nightaudit.plans import audit, catalog, reporting
from tests.support import extracts
from tests.support.compare import assert_same_rows, run, collect_tuples
from tests.support.samples import (
    APRIL,
    make_file_row,
    digest,
    make_document,
    make_header,
    may,
    make_raw_record,
    make_raw_segment,
    make_inventory_row,
    segment,
)

DECEMBER = datetime(2025, 12, 1)
JANUARY = datetime(2026, 1, 1)
MAY = may(1)

# A's first version was loaded two days late, after its second. C is cancelled, D has overlapping
# segments, E is in a retired room type, F has no segments, and G has no header.
A0 = make_header(
    "A", 0, status="provisional", arrival_date=may(2), ingested_at=APRIL + timedelta(2)
)
A1 = make_header("A", 3, source_name=" Web ")
B = make_header("B", status="no_show")
C = make_header("C", status="Cancelled")
D = make_header("D")
E = make_header("E")
F = make_header("F")
G = make_header("G")
H = make_header("H", hotel=2)
MEALS = {
    "fnb_gross_amount": Decimal(12),
    "fnb_net_amount": Decimal(10),
    "number_of_children": 1,
}
TABLES = {
    "reservation_imports": [A0, A1, B, B, C, D, E, F, H],
    "reservation_stay_dates": [
        segment(A0, "DBL", 2, 3, 90),
        *[segment(A1, "DBL", 1, 3, 100, **MEALS)] * 2,
        segment(B, "DBL", 2, 2, 21),
        segment(C, "DBL", 1, 2, 50),
        segment(D, "DBL", 1, 2, 70),
        segment(D, "DBL", 2, 3, 80),
        segment(E, "STE", 1, 3, 0),
        segment(G, "DBL", 1, 1, 5),
        segment(H, "DBL", 1, 1, 50),
    ],
    "inventory": [
        make_inventory_row(1, "DBL", 2, is_active=False, ingested_at=DECEMBER),
        make_inventory_row(1, "STE", 1, is_active=False, ingested_at=DECEMBER),
        make_inventory_row(1, "DBL", 1),
        make_inventory_row(1, "SGL", 4),
        make_inventory_row(1, None, 3),
        make_inventory_row(2, "DBL", 0),
    ],
}

EXPECTED = {
    "daily_kpi": (
        [(1, may(1), 25, 100, 100), (1, may(2), 50, 121, 61), (1, may(3), 25, 100, 100)]
        + [(2, may(1), 25, 50, 50)]
    ),
    "daily_kpi_all_snapshots": (
        [(1, may(day), 16.67, 0, 0) for day in (1, 2, 3)] + [(2, may(1), 16.67, 50, 50)]
    ),
    "daily_kpi_by_rooms": (
        [(1, may(day), 1, 8, 12.5, 100, 100, 12.5) for day in (1, 3)]
        + [
            (1, may(2), 2, 8, 25, 121, 61, 15.125),
            (2, may(1), 1, 0, None, 50, 50, None),
        ]
    ),
    "kpi_by_historic_capacity": (
        [(1, may(day), JANUARY, 1, 8, 12.5, 100) for day in (1, 3)]
        + [(1, may(2), JANUARY, 2, 8, 25, 121), (2, may(1), JANUARY, 1, 0, None, 50)]
    ),
    "booking_pace": (
        [(1, may(1), days_before, 1, 100) for days_before in (0, 7, 14)]
        + [(1, may(2), days_before, 2, 121) for days_before in (0, 7, 14, 30)]
        + [(1, may(3), days_before, 1, 100) for days_before in (0, 7, 14, 30)]
        + [(2, may(1), days_before, 1, 50) for days_before in (0, 7, 14)]
    ),
    "booking_window_profile": [
        (1, MAY, 5, 30, 30, 30, 3, 3, 3),
        (2, MAY, 1, 30, 30, 30, 3, 3, 3),
    ],
    "cancellation_report": [
        (1, MAY, 6, 1, 1, 1 / 6, 1 / 6, 2, 100),
        (2, MAY, 1, 0, 0, 0, 0, 0, 0),
    ],
    "channel_mix": (
        [(1, MAY, "web", 3, 1, 300, 100, 0.75), (1, MAY, "unknown", 1, 1, 21, 21, 0.25)]
        + [(2, MAY, "unknown", 1, 1, 50, 50, 1)]
    ),
    "delivery_lateness": [(1, 7, 1, 1, 0, 172_800), (2, 1, 0, 0, 0, 0)],
    "guest_movements": (
        [
            (1, may(1), 4, 0, 0),
            (1, may(2), 0, 0, 4),
            (1, may(3), 0, 0, 4),
            (1, may(4), 0, 4, 0),
        ]
        + [
            (2, may(1), 1, 0, 0),
            (2, may(2), 0, 0, 1),
            (2, may(3), 0, 0, 1),
            (2, may(4), 0, 1, 0),
        ]
    ),
    "inventory_changes": (
        [(JANUARY, 1, "DBL", "resized", 2, 1), (JANUARY, 1, "STE", "removed", 1, None)]
        + [(JANUARY, 1, "SGL", "added", None, 4), (JANUARY, 2, "DBL", "added", None, 0)]
    ),
    "inventory_mismatches": [(1, "STE", "retired", 3, 1, 0, may(1), may(3))],
    "kpi_calendar_trend": [
        (1, may(1), 1, 100, 1, 100, 1, 100, 100, None),
        (1, may(2), 2, 121, 3, 221, 3, 221, 221 / 3, None),
        (1, may(3), 1, 100, 4, 321, 4, 321, 80.25, None),
        (2, may(1), 1, 50, 1, 50, 1, 50, 50, None),
    ],
    "kpi_period_rollup": (
        [("hotel_month", 1, MAY, 4, 2, 321, 80), ("hotel_month", 2, MAY, 1, 1, 50, 50)]
        + [("hotel", 1, None, 4, 2, 321, 80), ("hotel", 2, None, 1, 1, 50, 50)]
        + [("month", None, MAY, 5, 3, 371, 74), ("total", None, None, 5, 3, 371, 74)]
    ),
    "overlapping_reservations": [(1, "D", 3, 1, may(2), 300)],
    "portfolio_rate_index": (
        [(1, may(1), 100, 1, 50, 200), (2, may(1), 50, 1, 100, 50)]
        + [(1, may(2), 60.5, 0, None, None), (1, may(3), 100, 0, None, None)]
    ),
    "rate_outliers": [
        (1, "B", digest("DBL", 2, 2, 21), "DBL", may(2), 21, 75, "low"),
        (1, "E", digest("STE", 1, 3, 0), "STE", may(1), 0, None, "not_positive"),
    ],
    "revenue_breakdown": (
        [
            (1, MAY, 440, 321, 36, 30, 125, 8, 3, 351 / 11),
            (2, MAY, 110, 50, 0, 0, 60, 2, 0, 25),
        ]
    ),
    "revenue_reconciliation": (
        [
            (1, "no_header", 1, 1, 5),
            (1, "superseded", 1, 2, 180),
            (1, "copy", 1, 3, 300),
        ]
        + [
            (1, "overlap", 2, 4, 300),
            (1, "cancelled", 1, 2, 100),
            (1, "mismatched", 1, 3, 0),
        ]
        + [(1, "counted", 2, 4, 321), (2, "counted", 1, 1, 50)]
    ),
    "room_capacity": [(1, 3, 8, 2, 4), (2, 1, 0, 1, 4)],
    "room_type_occupancy": (
        [(1, "DBL", may(day), 1, 1, 0, 100, 100) for day in (1, 3)]
        + [
            (1, "DBL", may(2), 2, 1, -1, 200, 121),
            (2, "DBL", may(1), 1, 0, -1, None, 50),
        ]
    ),
    "sold_out_streaks": (
        [(1, "DBL", may(1), may(3), 3, 1, 321), (2, "DBL", may(1), may(1), 1, 1, 50)]
    ),
    "status_transitions": [(1, "provisional", "confirmed", 1, 1, 3)],
    "stay_coverage_gaps": (
        [(1, "B", may(1), may(1), 1), (1, "B", may(3), may(3), 1)]
        + [(1, "F", may(1), may(3), 3), (2, "H", may(2), may(3), 2)]
    ),
    "store_archival": [(1, "live", 7, 8, 9, 321), (2, "live", 1, 1, 1, 50)],
    "store_integrity_audit": [
        (1, "A", A1["reservation_hash"], "segment_copies", 1, True),
        (1, "B", B["reservation_hash"], "header_copies", 1, True),
        (1, "F", F["reservation_hash"], "no_segments", 1, True),
        (1, "G", G["reservation_hash"], "no_header", 1, False),
    ],
    "top_revenue_nights": (
        [(1, 1, may(2), 121, 61), (1, 2, may(3), 100, 100), (1, 3, may(1), 100, 100)]
        + [(2, 1, may(1), 50, 50)]
    ),
    "version_changes": [(1, "A", 2, "provisional", "confirmed", -1, 1, 120)],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return extracts.write(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_schema_and_rows(spark, example, name):
    result = run(catalog.queries()[name], spark, example)
    expected = [dict(zip(result.columns, row, strict=True)) for row in EXPECTED[name]]
    assert_same_rows(result, expected)


def test_feed_outage_requires_at_least_ten_expected_reservations(spark, tmp_path):
    daily_counts = {(1, 0): 20, (1, 2): 20, (1, 9): 20, (2, 0): 1, (3, 4): 2}
    headers = [
        make_header(f"{day} {n}", 24 * day, hotel)
        for (hotel, day), count in daily_counts.items()
        for n in range(count)
    ]
    outages_df = audit.feed_silences(
        spark, extracts.write(tmp_path, reservation_imports=headers)
    )
    assert collect_tuples(outages_df) == [
        (1, date(2026, 4, 4), date(2026, 4, 9), 36.0, False),
        (3, date(2026, 4, 6), date(2026, 4, 10), 10.0, True),
    ]


def test_only_changed_reports_are_reissued(spark, tmp_path):
    # A drops May 1 and adds May 4, and B's rate for May 2 increases by 10.
    text = make_document(
        make_raw_record("A", make_raw_segment("DBL", 2, 4)),
        make_raw_record("B", make_raw_segment("DBL", 2, 2, "31")),
    )
    request_params = [
        (1, 1, 4, None, "CSV"),
        (1, 1, 1, None, "html"),
        (1, 2, 3, "2026-05-02", "CSV"),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": APRIL,
            "hotel_id": hotel,
            "export_type": export_type,
        }
        | {
            "from_date": str(may(from_day)),
            "to_date": str(may(to_day)),
            "exclude_dates": exclude_dates,
        }
        for request_id, (
            hotel,
            from_day,
            to_day,
            exclude_dates,
            export_type,
        ) in enumerate([*request_params, (2, *request_params[0][1:])])
    ]
    extra_tables = {
        "reservation_files": [make_file_row(1, text)],
        "report_requests": requests,
    }
    data_dir = extracts.write(tmp_path / "data", **TABLES, **extra_tables)
    export_dir = tmp_path / "exports"
    reissued_df = run(reporting.report_reissue, spark, data_dir, str(export_dir))
    assert collect_tuples(reissued_df) == [
        (0, "kpi_1_2026_05_01_to_2026_05_04.csv", 1, 1, 1, 321, 331),
        (1, "kpi_1_2026_05_01_to_2026_05_01.html", 0, 1, 0, 100, 0),
    ]
    csv_path, _ = sorted(export_dir.glob("*/*"))
    assert csv_path.read_text().splitlines()[-1] == "1,2026-05-02,50.0,131.0,66.0"


def test_archival_moves_whole_reservations_idempotently_after_failure(spark, example):
    def failing_append(df, batch):
        raise OSError("disk full")

    failing_store = Store.in_scratch(spark, history=example)
    failing_store.ledger.append = failing_append
    with pytest.raises(OSError, match="disk full"):
        archival.archive_closed(failing_store, datetime(2026, 6, 1))
    store = Store(spark, failing_store.folder.path)
    archival.archive_closed(store, datetime(2026, 5, 4))
    assert (store.headers.read().count(), store.archived_headers.read().count()) == (
        9,
        0,
    )

    for _ in range(2):
        archival.archive_closed(store, datetime(2026, 5, 4, 0, 1))
    assert collect_tuples(tallies.rows_per_tier(store)) == [
        (1, "archive", 6, 8, 8, 321),
        (1, "live", 1, 0, 1, 0),
        (2, "archive", 1, 1, 1, 50),
    ]
