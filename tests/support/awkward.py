"""Synthetic edge-case rows for every table: ties, duplicates, nulls, extremes and malformed text.

Values are sampled from small sets so that rare cases frequently occur together.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import samples
from tests.support.extracts import Tables
from tests.support.samples import ABSENT, may, make_raw_record, make_raw_segment

HOTEL_IDS = [1, 2, 3, -4, 2**63 - 1]
RESERVATION_IDS = ["A", "a", "A ", "é", "", "7", *(f"R{i}" for i in range(14))]
ROOM_TYPE_IDS = ["DBL", "DBL", "DBL", "SGL", "dbl", "DBL ", "001", "OLD"]
WHITESPACE = "\N{NO-BREAK SPACE}\N{EM SPACE}\N{LINE SEPARATOR}\x85\t\n"

# In these lists, a placeholder such as "<1e2>" is serialized verbatim as the JSON number 1e2.
_GENERIC_EDGE_CASES = [
    ABSENT,
    None,
    True,
    0,
    "",
    WHITESPACE,
    [],
    ["x"],
    {},
    {"b": 1.0, "a": "ü\n"},
]
_DATES = [
    "2026-5-1",
    "2026-05-04",
    "2026-04-30",
    "2026-05-09",
    "2026-02-30",
    "2024-02-29",
]
_DATES += [
    "0000-01-01",
    "1582-10-10",
    "2026",
    "01.05.2026",
    "2026-05-01\n",
    " 2026-05-01",
]
_DATES += [
    "2026-05-01 00:00:00",
    "２０２６-05-01",
    "2026-005-01",
    "+2026-05-01",
    20260501,
]
_TIMES = [
    "2026-03-29 02:30:00.1",
    "2026-4-2 9:0:0.5",
    "2026-04-02 09:00:00",
    "0001-01-01 0:0:0.0",
]
_TIMES += [
    "2026-04-02 24:00:00.0",
    "2026-04-02 09:00:60.0",
    "2026-04-02 09:00:00.1234567",
]
_TIMES += ["2026-04-02T09:00:00Z", "2026-04-02T09:00:00.25Z", "2026-04-02T09:00:00.25"]
_TIMES += [
    "2026-04-02 09:00:00.25Z",
    "2026-04-02  09:00:00.0",
    "2026-04-02 09:00:00.0\n",
]
_COUNTS = [
    " 2 ",
    "+3",
    "-0",
    "007",
    f"{WHITESPACE}2",
    "2.7",
    "1_0",
    "٢",
    "2147483648",
    "9" * 30,
    2.7,
]
_COUNTS += [
    -0.5,
    -1,
    2**31 - 1,
    2**31,
    10**30,
    "<2e0>",
    "<0.99999999999999999999>",
    "<1e30>",
]
_COUNTS += ["<2147483647.9>", "\x1c2"]
_AMOUNTS = [
    "1e2",
    ".5",
    "5.",
    "+.5e+1",
    f"{WHITESPACE}-1.005 ",
    "NaN",
    "inf",
    "1d",
    "1,5",
    ".",
]
_AMOUNTS += [
    "9999999999999999.994",
    "9999999999999999.995",
    "1e16",
    "1e-999999999",
    "0e999999",
]
_AMOUNTS += [
    "1e99999999999",
    "-0.004",
    "5e-3",
    1.005,
    -2.675,
    100,
    2.0,
    "<1.50>",
    "<1E2>",
]
_AMOUNTS += ["1e", "0x10", "1\x1c"]
_AMOUNTS += [
    "<1.00499999999999999999>",
    "<123456789012345.675>",
    10**16,
    1e-7,
    "<-0>",
    "<-0.0>",
]

_HEADER_EDGE_CASES = {
    "hotel_id": [" 002 ", "+3", "-4", str(2**63 - 1), str(2**63), "H-1", "1.0", "١", 1],
    "reservation_id": [" A", "\u200b", "\x1f", 7, '"\\/\b\f\r\x01\x7f😀 '],
    "status": ["cancelled", "Confirmed", " confirmed", "provisioned", "no_show"],
    "arrival_date": _DATES,
    "departure_date": _DATES,
    "created_at": _TIMES,
    "updated_at": _TIMES,
    "source_name": [" Phone ", 11, 11.0, "<1e2>", "null", [1, {"z": None, "y": "é"}]],
    "source_id": ["11", 11, False],
    "is_refundable": [False, " TRUE ", f"False{WHITESPACE}", "yes", "0", 1, "t"],
    "stay_dates": [
        "[]",
        [None],
        [7, make_raw_segment()],
        [[make_raw_segment()]],
        make_raw_segment(),
    ],
    "notes": [
        '"stay_dates": NaN',
        "x" * 5000,
        {"stay_dates": [1], "\uffff": 1, "😀": 2, "Z": 3},
    ],
}
_SEGMENT_EDGE_CASES = {
    "start_date": _DATES,
    "end_date": _DATES,
    "room_type_id": ["001", 1, "NA"],
    "room_type_name": ['Suite "A", top', "\u3000"],
    "number_of_adults": _COUNTS,
    "number_of_children": _COUNTS,
    "room_revenue_gross_amount": _AMOUNTS,
    "room_revenue_net_amount": ["-5", 0, "12.345", "n/a"],
    "fnb_gross_amount": _AMOUNTS,
    "fnb_net_amount": ["1", "n/a"],
    "Start_Date": ["2026-05-01"],
}


def tables(seed: int) -> Tables:
    rng = Random(seed)
    headers, segments = _stored_reservations(rng)
    return {
        "reservation_files": _reservation_files(rng),
        **_inventory_deliveries(rng),
        "report_requests": _report_requests(rng),
        "inventory": _stored_inventory(rng),
        "reservation_imports": headers,
        "reservation_stay_dates": segments,
        "rejected_imports": _stored_rejects(rng),
    }


def _serialize_json(value: object, **json_options) -> str:
    return re.sub(r'"<([-+.eE0-9]+)>"', r"\1", json.dumps(value, **json_options))


def _edge_case_records(rng: Random) -> list[object]:
    records = [
        None,
        7,
        2.0,
        True,
        "text",
        json.dumps(make_raw_record()),
        [],
        [make_raw_record()],
        {},
    ]
    for key, values in _HEADER_EDGE_CASES.items():
        records += [
            make_raw_record(rng.choice(RESERVATION_IDS), **{key: v})
            for v in values + _GENERIC_EDGE_CASES
        ]
    for key, values in _SEGMENT_EDGE_CASES.items():
        for value in values + _GENERIC_EDGE_CASES:
            extra_segments = rng.choice([[], [make_raw_segment("SGL", 4, 4)]])
            records.append(
                make_raw_record(
                    f"S{len(records)}",
                    make_raw_segment(**{key: value}),
                    *extra_segments,
                )
            )
    for _ in range(120):
        segments = [
            make_raw_segment(
                rng.choice(ROOM_TYPE_IDS), rng.randint(1, 3), rng.randint(2, 5)
            )
            for _ in range(rng.randint(1, 3))
        ]
        keys = rng.sample(list(_HEADER_EDGE_CASES), rng.choice([0, 0, 1, 3]))
        overrides = {key: rng.choice(_HEADER_EDGE_CASES[key]) for key in keys}
        day = rng.randint(1, 3)
        records.append(
            make_raw_record(
                rng.choice(RESERVATION_IDS), *segments, day=day, **overrides
            )
        )
    records.append(
        make_raw_record(departure_date="2026-05-01", updated_at="2026-03-01 0:0:0.0")
    )
    records += rng.choices(records, k=60)
    rng.shuffle(records)
    return records


def _reservation_files(rng: Random) -> list[dict]:
    records = _edge_case_records(rng)
    json_options = [{}, {"indent": 1}, {"sort_keys": True}, {"ensure_ascii": False}]
    texts = [
        _serialize_json({"data": records[part::12]}, **rng.choice(json_options))
        for part in range(12)
    ]
    doc = samples.make_document(make_raw_record("W"))
    texts += [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '{"data": []}',
        '{"data": {}}',
        '{"Data": [1]}',
    ]
    texts += [
        doc[:-1],
        doc + doc,
        doc + "]",
        doc + ",1",
        doc + ',"0"] x',
        f"\n\t{doc}\r\n",
    ]
    texts += [
        "\ufeff" + doc,
        doc.replace('"', "'"),
        '{"data": [NaN]}',
        '{"data": [1,]}',
    ]
    texts += [
        '{"data": [01]}',
        '{"data": ["\t"]}',
        '{"data": "[1]"}',
        '{"data": [1]} // note',
    ]
    texts += [
        '{"data": [1], ' + doc[1:],
        '{"data": 1, ' + doc[1:],
        doc[:-1] + ', "data": null}',
    ]
    texts += [doc.replace('"status": ', '"status": 1, "status": ')]
    texts += [doc.replace("data", "d\\u0061ta")]
    file_names = ["feed.json"] * len(texts) + [
        "a.JSON",
        "a.json.tmp",
        ".json",
        "_a: b/ü%41.json",
    ]
    texts += [doc] * 4
    file_ids = rng.sample(range(900_000, 900_100), len(texts))
    return [
        samples.make_file_row(file_id, text, rng.choice([0, 0, 1, 30]), name)
        for file_id, text, name in zip(file_ids, texts, file_names)
    ]


def _inventory_deliveries(rng: Random) -> Tables:
    header = "hotel_id,room_type_id,quantity"
    invalid_lines = [
        "1,DBL",
        "1,,2",
        "1,\N{EM SPACE},2",
        "x,DBL,2",
        "1,DBL,-1",
        "1,DBL,2147483648",
    ]
    invalid_lines += ["1,DBL,2.0", f"{2**63},DBL,1", ",,"]
    contents = [[header, "1,DBL,1", line, "1,SGL,1", line] for line in invalid_lines]
    contents += [[], ["", "\N{NO-BREAK SPACE}"], [header.upper()]]
    contents += [["hotel_id, room_type_id,quantity", "1,A,1"]]
    contents += [["\ufeff" + header, "1,A,1"], [header + ",note", "1,A,1"]]
    valid_lines = [
        f"{hotel},{room},{rng.randint(0, 3)}"
        for hotel in HOTEL_IDS
        for room in ROOM_TYPE_IDS[2:]
    ]
    contents += [
        [
            "",
            " \r",
            '"quantity","a,""b",room_type_id,hotel_id,quantity\r',
            '2,,"A,""B""",3,x\r',
        ],
        [
            header,
            " +1 , DBL ,-0",
            "1,001,007,extra",
            "1,NA,2147483647",
            "1,NA,1",
            "2,a\rb,1\r",
        ],
        [header, *valid_lines],
        [header],
    ]
    poll_minutes = list(range(len(contents))) + [50, 50, 51]
    file_names = ["rooms.csv"] * (len(contents) + 2) + ["rooms.CSV"]
    contents += [[header, "9,Z,9"]] * 3
    files, lines = [], []
    for file_id, (minute, name, texts) in enumerate(
        zip(poll_minutes, file_names, contents), 800
    ):
        polled_at = datetime(2026, 4, 10, 0, minute, 1)
        files.append({"file_id": file_id, "file_name": name, "polled_at": polled_at})
        for position, text in enumerate(texts):
            lines.append(
                {"file_id": file_id, "line_no": 10 * position - 15, "line_text": text}
            )
    lines.append({"file_id": 799, "line_no": 1, "line_text": header})
    rng.shuffle(lines)
    return {"inventory_files": files, "inventory_lines": lines}


def _report_requests(rng: Random) -> list[dict]:
    start_dates = [
        "2026-5-1",
        "2026-05-03",
        "0001-01-01",
        "2026-06-01",
        "2025-12-30",
    ] * 3
    end_dates = ["2026-05-03", "2026-05-31", "9999-12-31"] * 4
    invalid_dates = [None, "", "2026-02-30", "0000-01-01", "2026-05-01 "]
    exclusions = [None] * 4 + [
        "2026-5-2",
        "2026-05-04,2026-05-02,2026-5-4,1999-01-01",
    ] * 2
    return [
        {
            "request_id": 700_000 + i,
            "requested_at": samples.APRIL,
            "hotel_id": rng.choice([*HOTEL_IDS, *HOTEL_IDS, 99, None]),
            "from_date": rng.choice(start_dates + invalid_dates),
            "to_date": rng.choice(end_dates + invalid_dates[:2]),
            "exclude_dates": rng.choice(
                exclusions * 2 + ["", "2026-05-02,", "2026-05-02, 2026-5-3"]
            ),
            "export_type": rng.choice(
                [None, "csv", "Html", "HTML"] * 3 + ["pdf", " CSV", ""]
            ),
        }
        for i in range(120)
    ]


def _stored_inventory(rng: Random) -> list[dict]:
    inactive_times = [
        datetime(2025, 11, 1),
        datetime(2026, 5, 3, 1),
        datetime(2026, 5, 3, 23),
    ]
    rows = [
        samples.make_inventory_row(
            1, "OLD", is_active=False, ingested_at=inactive_times[0]
        )
    ]
    for ingested_at in [*inactive_times, datetime(2026, 5, 6)]:
        for hotel in rng.sample(HOTEL_IDS, 4):
            rows += [
                samples.make_inventory_row(
                    hotel, room, rng.choice([0, 0, 1, 3]) * (hotel != 3)
                )
                | {
                    "is_active": ingested_at not in inactive_times,
                    "ingested_at": ingested_at,
                }
                for room in rng.sample(
                    [*ROOM_TYPE_IDS[:-1], None],
                    2 if ingested_at in inactive_times else 5,
                )
            ]
    return rows


def _stored_reservations(rng: Random) -> tuple[list[dict], list[dict]]:
    timestamps = [
        datetime(2025, 12, 14, 23, 30),
        datetime(2026, 3, 29, 2),
        datetime(2026, 4, 24, 23),
    ]
    offsets = [
        timedelta(minutes=minutes) for minutes in (0, 0, 10, 29.99, 30, 60, 2880, 12000)
    ]
    prices = [
        "100",
        "100",
        "142.50",
        "-142.50",
        "0",
        "33.33",
        "300",
        "300.01",
        "-0.20",
        "9999999",
    ]
    headers, segments = [], []
    for version in range(260):
        updated_at = rng.choice(timestamps) + rng.choice(offsets)
        reservation_id, hotel = (
            ("A", 1)
            if version % 6 == 0
            else (rng.choice(RESERVATION_IDS), rng.choice(HOTEL_IDS))
        )
        header = samples.make_header(reservation_id, version, hotel) | {
            "status": rng.choice(
                ["confirmed"] * 4 + ["cancelled", "CANCELLED", "No_Show"]
            ),
            "arrival_date": may(rng.randint(-1, 3)),
            "departure_date": may(rng.randint(2, 9)),
            "source_name": rng.choice(
                [None, "", WHITESPACE, f"{WHITESPACE}ÉCO", f"éco{WHITESPACE}"]
            ),
            "created_at": rng.choice([*timestamps, datetime(2026, 5, 2)]),
            "updated_at": updated_at,
            "ingested_at": rng.choice([updated_at, *timestamps]) + rng.choice(offsets),
        }
        headers += [header] * rng.choice([0, 1, 1, 1, 1, 1, 2])
        if rng.random() < 0.1:
            reingested_at = header["ingested_at"] + timedelta(seconds=1)
            new_updated_at = updated_at + rng.choice([-1, 0, 1]) * timedelta(days=1)
            overrides = {
                "ingested_at": reingested_at,
                "updated_at": new_updated_at,
                "source_id": "2",
            }
            headers.append(header | overrides)
        for position in range(rng.choice([0, 1, 1, 1, 2, 2, 4])):
            start_day = rng.randint(-1, 8)
            end_day = start_day + rng.choice([-2, 0, 0, 0, 1, 1, 2, 40])
            segment = samples.segment(
                header, rng.choice(ROOM_TYPE_IDS), start_day, end_day
            ) | {
                "revenue_net_amount": Decimal(rng.choice(prices)),
                "fnb_net_amount": rng.choice([None, Decimal("7.25")]),
                "number_of_adults": rng.choice([0, 2, 2**31 - 1]),
                "stay_date_hash": samples.digest(position),
            }
            segments += [segment] * rng.choice([1, 1, 1, 3])
            if rng.random() < 0.15:
                reingested_at = segment["ingested_at"] + rng.choice(
                    [-1, 1]
                ) * timedelta(seconds=1)
                overrides = {"start_date": may(start_day + 1), "room_type_id": "SGL"}
                segments.append(
                    segment
                    | overrides
                    | {"ingested_at": reingested_at, "fnb_net_amount": None}
                )
    return headers, segments


def _stored_rejects(rng: Random) -> list[dict]:
    errors = [
        {"message": "bad", "field_name": "status"},
        {"message": 1, "field_name": None},
        {},
        7,
    ]
    serialized_errors = [
        "[]",
        "{}",
        "[",
        "[1][2]",
        "null",
        *(json.dumps(errors[:n]) for n in (1, 1, 1, 2, 4)),
    ]
    entries = [{"row": make_raw_segment(net=90.0), "validation_errors": None}] * 3
    entries += [None, 7, make_raw_segment(), {"stay_date": "{}"}]
    entries += [{"stay_date": make_raw_segment(last=9), "validation_errors": errors}]
    entries += [
        {"stay_date": None, "row": make_raw_segment(), "validation_errors": errors[0]}
    ]
    payloads = [
        "",
        "7",
        "{",
        json.dumps(make_raw_record()) * 2,
        json.dumps([make_raw_record()]),
    ]
    for _ in range(80):
        record = make_raw_record(
            rng.choice([*RESERVATION_IDS, "unseen"]),
            *rng.choices(entries, k=2),
            hotel_id=rng.choice(["1", "1", " 02 ", "3", "x", 1]),
            updated_at=rng.choice(_TIMES[6:10]),
        )
        payloads.append(json.dumps(record, sort_keys=rng.random() < 0.5))
    return [
        {
            "rejected_row": payload,
            "validation_errors": rng.choice(serialized_errors),
            "source_filename": rng.choice(["a.json", "b.json"]),
            "ingested_at": rng.choice(
                [datetime(2026, 3, 29, 2, 30), datetime(2026, 4, 24, 23)]
            ),
        }
        for payload in payloads + rng.choices(payloads, k=40)
    ]
