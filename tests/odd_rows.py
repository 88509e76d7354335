"""Small warehouse tables full of edge-case values. All data, including the malformed text, is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import (
    make_history_row,
    element,
    make_catalog_entry,
    payload,
    make_plan_row,
    product,
    make_staging_row,
    make_catalog_request,
)

CODES = [
    "0200001",
    "0200002",
    "0200003",
    "0300004",
    "1800005",
    "1800006",
    "0400007",
    "0400008",
]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "0200001  ",
    " 0200001",
    "200001",
    "9999999",
    "ก18",
    "18",
]
NAMES = [
    None,
    "",
    " ",
    "ร้านค้า  ",
    'a "b", c\\',
    "two\nlines",
    "dos\r\nline\r",
    "\ttab",
]
NAMES += ["😀", "ｚ", "Tea ", '"', "null"]
STORES = ["42", "7", "315"]
EDGE_CASE_STORES = [
    None,
    "",
    "42  ",
    " 42",
    "0000042",
    "123456",
    "T1",
    "-7",
    "+7",
    "4.0",
    "2147483648",
    "๔๒",
    "42\n",
]


class _EdgeCaseRandom(Random):
    def mostly(self, typical: list, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases if self.random() < edge_case_rate else typical)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = _EdgeCaseRandom(7)
    history = _make_history_rows(rng, 900)
    pending = rng.sample(history, 60) + _make_history_rows(
        rng, 150, ["20/12/2025", "21/12/2025", "22/12/2025"]
    )
    case_sizes = [
        *zip(CODES, [0, 1, 2, 6, None, -3]),
        *zip(EDGE_CASE_CODES, [4] * 4),
        (CODES[2], 9),
    ]
    return dict(
        order_staging=_make_staging_rows(rng),
        products=_make_product_rows(rng),
        store_routes=[
            dict(store_id=store, store_type=store_type, channel=channel)
            for store, store_type, channel in [
                ("42", "Regular", "direct dawn  "),
                ("42 ", None, "DIRECT DUSK"),
                ("7", "ON SHELF  ", "cdc kk"),
                ("7", "Regular", None),
                ("315", " On Shelf", "Grand Total"),
                ("123456", "Regular", "รถด่วน"),
                ("", "On Shelf", ""),
                (None, "On Shelf", "CDC NR"),
            ]
        ],
        pick_locations=[
            dict(
                product_code=rng.mostly(CODES[:6], EDGE_CASE_CODES),
                pick_loc=rng.choice(["1", "2", "10", "2  ", "", None]),
                pick_zone=rng.choice([1, 2, 1000, -1, None]),
            )
            for _ in range(14)
        ],
        shelf_zones=[
            dict(shelf_location=location, sku=rng.mostly(CODES, EDGE_CASE_CODES, 0.5))
            for location in [
                "A01-01",
                "A01-01",
                "A01-01  ",
                "a01-01",
                "A01-02",
                "B01-01",
                "Z09-09",
                "",
                None,
            ]
        ],
        product_cases=[
            dict(case_row=n, product_code=c, units_per_case=size)
            for n, (c, size) in enumerate(case_sizes)
        ],
        tote_history=history + history[:25],
        pending_manifest=pending + pending[-20:],
        pick_plan=_make_plan_rows(rng),
        stock_payloads=_make_payload_rows(rng),
        catalog_entries=[
            make_catalog_entry(-3, "-4.50", image_url=""),
            make_catalog_entry(
                5, "0.05", image_url=" ", created_at=datetime(2025, 9, 28, 3, 0, 0, 1)
            ),
            make_catalog_entry(
                2**40,
                "12345678.90",
                entry_name='ก "x"\n',
                image_url="https://img.example/a.jpg",
            ),
        ],
        catalog_requests=_make_request_rows(),
    )


def _make_staging_rows(rng: _EdgeCaseRandom) -> list[dict]:
    edge_numbers = [
        None,
        "",
        "0",
        "-1",
        "+2",
        " 3 ",
        "0.004",
        "0.005",
        "0.5",
        "2.995",
        ".5",
        "5.",
        "1e1",
        "1,000",
        "\t1",
    ]
    edge_numbers += ["1\n", "๓", "2147483648", "9" * 17, "tba"]
    edge_dates = [
        None,
        "",
        "delivery_date",
        "[DELIVERY_DATE]",
        "31/02/68",
        "29/02/67",
        "29/02/68",
        "01/01/43",
        "01/01/42",
    ]
    edge_dates += [
        "23-12-68 10:00",
        "23/12/2025",
        "23\n12ก25",
        "1/1/68",
        " 23/12/68",
        "00/12/68",
        "20/12/68",
        "04/10/68",
    ]
    rows = [
        make_staging_row(
            3 * i - 40,
            file_name=rng.mostly(
                ["a.txt", "b.txt"], ["", "_c/d e%.txt", "ไฟล์", "A.txt"]
            ),
            loaded_at=rng.mostly(
                [datetime(2025, 12, 22, 23, 59, 59)], [datetime(2025, 12, 23)], 0.03
            ),
            shift=rng.mostly(["1", "2"], [None, "1 "]),
            route=rng.mostly(["101"], ["701", None]),
            store=rng.mostly(STORES, EDGE_CASE_STORES),
            store_name=rng.mostly(["Shop"], NAMES, 0.3),
            day=rng.mostly(["23/12/68", "09/01/26"], edge_dates),
            line_no=rng.mostly(["1", "2"], [None, "", "1 "]),
            shelf=rng.mostly(["A01-01", "A01-02 "], [None, "", "a01-01", "C01-01"]),
            code=rng.mostly(
                CODES, EDGE_CASE_CODES + [f"05000{n:02}" for n in range(12)], 0.3
            ),
            name=rng.mostly(["Tea"], NAMES, 0.3),
            size=rng.choice(["1x6", "1x2", "EACH", None, "1x0"]),
            note=rng.choice([" ", None, " big "]),
            grams=rng.mostly(["100", "110", "2500"], edge_numbers, 0.3),
            width=rng.mostly(["1"], edge_numbers, 0.3),
            qty=rng.mostly(["1", "2", "7", "20", "45"], edge_numbers),
        )
        for i in range(700)
    ]
    header_only_row = make_staging_row(
        2**40, file_name="headers.txt", day="DELIVERY_DATE"
    )
    over_100_boxes_row = make_staging_row(2**41, code="0400008", qty="130")
    return [*rows, header_only_row, over_100_boxes_row]


def _make_product_rows(rng: _EdgeCaseRandom) -> list[dict]:
    weights = ["100", "100", "5000", "1100", "0", "99.5", "7333.5", "22000"]
    typical = zip(CODES, weights, [20, 3, 50, 32, 10, 7, 100, None])
    rows = [
        (code, grams, units, "2" if i < 6 else "M1")
        for i, (code, grams, units) in enumerate(typical)
    ]
    edge_cases = [
        (None, 5, "2"),
        ("22000.5", 5, "2"),
        ("22000.499", 5, "2 "),
        ("-0.001", 5, "2"),
    ]
    edge_cases += [
        ("1", 0, "2"),
        ("1", -1, "2"),
        ("1", 700_000, "2"),
        ("1", 700_001, "2"),
    ]
    edge_cases += [("1", 5, None), ("1", 5, ""), ("90000", 1, "2"), (None, 2, "3")]
    rows += [(f"05000{i:02}", *values) for i, values in enumerate(edge_cases)]
    rows += [("0200001 ", "9", 9, "9"), (None, "1", 1, "2"), ("", "1", 4, "2")]
    return [
        product(
            10 + i,
            *row,
            product_name=rng.choice(NAMES),
            units_per_large=rng.mostly([6, 31, 64], [None, 0], 0.3),
            width_cm=rng.choice([None, Decimal("4.25"), Decimal(0)]),
            length_cm=rng.choice([None, Decimal("9")]),
            barcode=rng.choice([None, "885"]),
            bin_seq=rng.choice([None, "77"]),
        )
        for i, row in enumerate(rows)
    ]


def _make_history_rows(
    rng: _EdgeCaseRandom, count: int, dates: list[str] | None = None
) -> list[dict]:
    dates = dates or [
        "30/09/2025",
        "01/11/2025",
        "30/11/2025",
        "13/12/2025",
        "14/12/2025",
        "19/12/2025",
        "20/12/2025",
    ]
    edge_dates = [
        None,
        "",
        "20/12/2025 ",
        "31/11/2025",
        "1/12/2025",
        "20-12-2025",
        "20/12/2025\n",
    ]
    edge_dates += ["01/01/0000", "23/12/2025"]
    edge_labels = [None, "", "0/1", "3/2", "1/1 ", " 1/1", "1/2/3", "4/9", "01/002"]
    edge_labels += ["100/100", "2/999999999", "1/1234567890"]
    rows = []
    for _ in range(count):
        work_date = rng.choice(dates)
        store = rng.choice(STORES)
        box = rng.choice([1, 2])
        category = rng.choice("2221")
        month_code = {"09": "09", "11": "B", "12": "C"}[work_date[3:5]]
        tote_id = f"D{month_code}{work_date[:2]}{int(store):05}{box:02}{category}"
        rows.append(
            make_history_row(
                work_date=rng.mostly([work_date], edge_dates, 0.1),
                shift_no=rng.mostly(["1"], [None, "1 ", "2"]),
                route_no=rng.mostly(
                    ["101", "101", "205"],
                    [None, "", "7", "905 ", "1701", "017", "12345"],
                ),
                tote_id=rng.mostly(
                    [tote_id],
                    [None, "", tote_id + " ", tote_id.lower(), "DC2300042012"],
                    0.1,
                ),
                box_label=rng.mostly([f"{box}/2"], edge_labels, 0.1),
                store_id=rng.mostly([store], EDGE_CASE_STORES, 0.1),
                store_name=rng.mostly(["Shop"], NAMES, 0.05),
                category=rng.mostly([category], [None, "", "2 "], 0.05),
                product_code=rng.mostly(CODES, EDGE_CASE_CODES),
                product_name=rng.mostly(["Tea"], NAMES),
                pick_qty=rng.mostly([1, 2, 3, 14], [None, 0, -1, 2**31 - 1], 0.08),
                kg=rng.mostly(
                    ["0.125", "1.005"],
                    [None, "0", "-0.001", "-5", "22", "400", "746.9", "1250"],
                ),
                m3=rng.mostly(
                    ["0.0005", "0.0011667"],
                    [None, "0.035", "0.0350001", "0.031", "-0.0000001"],
                ),
            )
        )
    return rows


def _make_plan_rows(rng: _EdgeCaseRandom) -> list[dict]:
    return [
        make_plan_row(
            i**5 - 99,
            qty=rng.mostly([1, 4, 10], [None, 0, -2]),
            work_date=rng.mostly(
                [date(2025, 12, 19), date(2025, 12, 20)], [None, date(2025, 12, 1)], 0.1
            ),
            batch_no=rng.mostly(["04", "23"], [None, "4", "04 ", "", "00"]),
            store_id=rng.mostly(STORES[:2], EDGE_CASE_STORES, 0.1),
            tote_id=rng.mostly(["T1", "T2", "T10"], [None, "T1 ", ""]),
            product_code=rng.mostly(CODES, EDGE_CASE_CODES, 0.1),
            product_size_od=rng.mostly(
                [""], [None, "  ", "big", "QtyOld 3", "\t"], 0.4
            ),
        )
        for i in range(320)
    ]


def _make_payload_rows(rng: _EdgeCaseRandom) -> list[dict]:
    edge_quantities = [
        None,
        "",
        " 7 ",
        "+7",
        "-2",
        "2.5",
        2.5,
        3.0,
        2**31,
        True,
        [1],
        {"a": 1},
    ]

    def make_random_element():
        item = element(
            rng.mostly([0, 3, "3", 12, "40"], edge_quantities),
            BatchNo=rng.mostly([4, "4", 123], [None, "", "4 ", "ก"]),
            ProductCode=rng.mostly(CODES[:7], EDGE_CASE_CODES, 0.1),
            StoreID=rng.mostly(["42", 7], [None, "42 ", "042"]),
            OrderQty=rng.mostly([3, "12"], [None, 0, "x", -1]),
            SupplierCode=rng.choice(["V1", "V1 ", "V2", None]),
            SupNotShip=rng.choice([0, "1", None, "1.0"]),
            ProductName=rng.choice(NAMES),
            PickQTY=99,
        )
        return rng.mostly(
            [item],
            [None, 5, "text", json.dumps(item), [], [item], {}, {"receiveqty": 1}],
            0.03,
        )

    valid = json.dumps({"detail": [element(1)]})
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        "{}",
        '{"detail":null}',
        '{"detail":{}}',
        '{"detail":"[]"}',
        "<html>",
    ]
    edge_cases += [
        valid[:-1],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    edge_cases += [valid.replace("detail", "Detail"), '{"detail":[]}', f" {valid}\n"]
    contents = edge_cases + [
        [make_random_element() for _ in range(rng.randint(1, 14))] for _ in range(70)
    ]
    rng.shuffle(contents)
    timestamps = [
        datetime(2025, 12, 19, 12) + timedelta(minutes=15 * step) for step in range(90)
    ]
    offsets = [timedelta(), timedelta(microseconds=1), timedelta(seconds=-1)]
    other_sites = ["FC06", "fc01", "FC01 "]
    return [
        payload(
            i,
            content,
            rng.choice(timestamps) + rng.choice(offsets),
            rng.mostly(["FC01"], other_sites),
        )
        for i, content in enumerate(contents)
    ]


def _make_request_rows() -> list[dict]:
    prices = [
        0,
        0.0,
        "0",
        -1,
        1.005,
        " 2.675 ",
        "1e2",
        1e2,
        "free",
        "",
        None,
        False,
        True,
        [],
        {},
        0.001,
    ]
    prices += [99999999.994, 99999999.995, "-99999999.995", 10**12, " "]
    overrides = [{"price": price} for price in prices]
    overrides += [
        {"name": name}
        for name in [
            "",
            " ",
            None,
            5,
            ["x"],
            "ก" * 100,
            "😀" * 100,
            "x" * 101,
            'a "b"\n',
        ]
    ]
    overrides += [{"origin": origin} for origin in ["", None, True, "y" * 101]]
    overrides += [
        {"imageUrl": url} for url in ["", " ", None, 7, "u" * 255, "u" * 256]
    ] + [{}, {}]
    rows = [
        make_catalog_request(2 * i, **override) for i, override in enumerate(overrides)
    ]
    valid = rows[-1]["request_body"]
    malformed = [
        None,
        "",
        "null",
        "[]",
        '"text"',
        f"[{valid}]",
        valid[:-1],
        valid + " x",
    ]
    malformed += [valid.replace("name", "Name"), "{}"]
    return rows + [
        {**make_catalog_request(2 * i + 1), "request_body": body}
        for i, body in enumerate(malformed)
    ]
