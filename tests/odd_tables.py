"""Small tables of edge-case rows for tests. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import BooleanType

from faretide import schemas
from faretide.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from tests.helpers import make_arrow_table, day, make_fare

SCHEMAS = {
    "fares_fact": schemas.FACT,
    "fares_raw": schemas.RAW_FARES,
    "snapshot_files": schemas.LANDED_FILES,
    "price_responses": schemas.PRICE_RESPONSES,
    "fare_checks": schemas.FARE_CHECKS,
    "advice_requests": schemas.ADVICE_REQUESTS,
    "local_fares": build_schema(
        quote_id=LONG, search_date=DATE, price=DOUBLE, currency=TEXT
    ),
    "fx_rates": build_schema(
        currency=TEXT, rate_date=DATE, usd_per_unit=DOUBLE, published_at=TIMESTAMP
    ),
    "cities": build_schema(code=TEXT, watched=BooleanType()),
    "holidays": build_schema(holiday_date=DATE, holiday_name=TEXT),
}

_CODES = ["QVA"] * 6 + [
    "qva",
    "\tQVA",
    "QVA\N{NO-BREAK SPACE}",
    "ÄÖÜ",
    "#A,",
    " ",
    "",
    None,
]
_PRICES = [
    "400",
    "404",
    "400.000",
    " 4e2 ",
    "+.5",
    "0",
    "-0",
    "-1",
    "NaN",
    "inf",
    "1e999",
    "4d",
    "4,5",
]
_PRICES += ['no "fare", sorry', "", None]
_BAD_DATES = [
    "2025-02-30",
    "0000-01-01",
    "2025-1-7",
    "2025",
    "07/01/2025",
    " ",
    "",
    None,
]


def make_timestamp(minutes: int) -> datetime:
    return datetime(2025, 1, 6, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def _random_fares(rng: random.Random) -> list[tuple]:
    def random_price() -> float | None:
        if rng.random() < 0.06:
            return rng.choice([None, 0.0, -1.0])
        return rng.randrange(1200, 2000) / 4

    snapshot_days = [d for d in range(112) if d not in (40, 70, 71, 72)]
    fares = [
        make_fare(d, random_price(), "QVA-ZUM", rng.choice([150, 151, 160]))
        for d in snapshot_days * 3
    ]
    fares += [
        make_fare(d, random_price(), "ZUM-QVA", rng.choice([10, 20, 35]))
        for d in range(30)
        for _ in range(4)
    ]
    fares += [
        make_fare(d, 250.0, "CON-STA", depart_day)
        for d in range(28)
        for depart_day in (20, 35)
    ]
    fares += [make_fare(d, random_price(), "SPA-RSE", 150) for d in range(0, 100, 11)]
    fares += [
        make_fare(3, 99.0, "ONE-DAY"),
        make_fare(3, None, "NOP-RIC"),
        make_fare(4, None, "NOP-RIC"),
    ]
    fares += [make_fare(d, random_price(), None) for d in range(5)] + [
        make_fare(1, 400.0, "QVA-ZUM", 150)
    ]
    fares += [
        make_fare(None, 300.0, "QVA-ZUM", 150),
        make_fare(5, 300.0, "QVA-ZUM", None),
    ]
    return list(dict.fromkeys([*fares, make_fare(None, None, None, None)]))


def _random_date_string(rng: random.Random, offsets) -> str | None:
    valid_date = str(day(rng.choice(offsets)))
    return rng.choice([valid_date] * 20 + [f" {valid_date}\t"] * 2 + _BAD_DATES)


def _random_raw_row(rng: random.Random) -> tuple:
    dates = _random_date_string(rng, [1, 113]), _random_date_string(rng, [150, 170])
    return (
        rng.choice(_CODES),
        rng.choice(["ZUM"] * 5 + [None]),
        *dates,
        rng.choice(_PRICES),
    )


def _random_file_name(rng: random.Random) -> str:
    valid_names = [
        f"flight_prices_{day(d)}{suffix}"
        for d in (1, 113)
        for suffix in (".csv", ".csv", " (1).csv")
    ]
    invalid_names = [
        "flight_prices_2025-13-01.csv",
        "flight_prices_.csv",
        "Flight_prices_1.csv",
        "x.csv.bak",
    ]
    return rng.choice(valid_names * 2 + invalid_names)


def _random_file_content(rng: random.Random) -> str:
    columns = rng.sample([*schemas.SNAPSHOT.names, "remark"], rng.choice([6, 6, 6, 5]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
    )
    writer.writerow(columns)
    for _ in range(rng.choice([0, 6, 6])):
        values = dict(
            zip(schemas.SNAPSHOT.names, _random_raw_row(rng)), remark='a, "b"'
        )
        writer.writerow(
            [values[name] for name in columns] + rng.choice([[], [], ["surplus"]])
        )
    text = buffer.getvalue()
    return rng.choice(
        [text, text, text[:-9], "\N{BYTE ORDER MARK}" + text, "\n" + text, ""]
    )


def _random_response_body(rng: random.Random) -> str | None:
    def random_item() -> object:
        depart_date = str(day(rng.choice([-3, 150, 151, 152])))
        raw_date = rng.choice(
            [depart_date] * 5
            + [depart_date + suffix for suffix in ("T23:40:00-08:00", " 06:30", "x")]
        )
        value = rng.choice([400, 404.25, 380, 0, None, "400", True, [1]])
        complete_item = {"depart_date": raw_date, "value": value, "stops": 1}
        return rng.choice(
            [complete_item] * 8
            + [{"depart_date": depart_date}, {"value": 1}, None, 7, "text"]
        )

    data = [random_item() for _ in range(6)]
    valid = json.dumps({"success": True, "data": data}, indent=rng.choice([None, 1]))
    no_data = [{"success": s, "data": data} for s in (False, "true", 1, None)]
    no_data += [{"success": True, "data": d} for d in ([], None, {"value": 1})] + [{}]
    malformed = [
        None,
        "",
        "null",
        "<html>503</html>",
        valid[:-1],
        valid + " x",
        valid + "}",
        f"[{valid}]",
    ]
    return rng.choice([valid] * 24 + [json.dumps(body) for body in no_data] + malformed)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    routes = ["QVA-ZUM", "QVA-ZUM", " qva-zum\t", "ZUM-QVA", "SPA-RSE", "NEV-ERR", None]
    cities = ["QVA", "ZUM", "qva", "ABC", ""]
    currencies = ["EUX", "EUX", " eux ", "GBX", "USD", "usd", "NIL"]
    responses = [
        (
            i,
            choice(cities),
            choice(cities),
            day(choice([1, 2, 113])),
            make_timestamp(choice([0, 1])),
            _random_response_body(rng),
        )
        for i in range(160)
    ]
    requests = [
        (
            i,
            choice(routes),
            day(choice([150, 150, 20, None])),
            day(rng.randrange(-3, 120)),
        )
        for i in range(80)
    ]
    checks = [
        (
            choice(routes),
            _random_date_string(rng, range(9)),
            _random_date_string(rng, [30]),
            price,
        )
        for price in [300.0, 310.5, 280.0, 350.0, 0.0, -1.0, float("nan"), None] * 25
    ]
    return {
        "fares_fact": _random_fares(rng),
        "fares_raw": [
            (*_random_raw_row(rng), _random_file_name(rng)) for _ in range(600)
        ],
        "snapshot_files": [
            (
                i,
                choice(range(6)),
                _random_file_name(rng),
                make_timestamp(choice([0, 1])),
                _random_file_content(rng),
            )
            for i in range(70)
        ],
        "price_responses": responses + responses[::9],
        "fare_checks": checks,
        "advice_requests": requests + requests[::7],
        "local_fares": [
            (
                i,
                day(choice([*range(9), None])),
                choice([80.0, 0.0, None]),
                choice([*currencies, None]),
            )
            for i in range(80)
        ],
        "fx_rates": [
            (
                choice(currencies[:5]),
                day(choice([2, 3, 6])),
                choice([1.5, 1.25, 0.0, None]),
                make_timestamp(choice([0, 1])),
            )
            for _ in range(40)
        ],
        "cities": [
            ("QVA", True),
            ("QVA", None),
            ("ZUM", False),
            ("ZUM", True),
            ("qva", True),
        ]
        + [("XYZ", True), ("XYZ", True), ("ABC", None)],
        "holidays": [
            (day(20), "Spring"),
            (day(20), None),
            (day(150), "Summer"),
            (day(150), "Summer"),
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet; tables missing from `rows_by_table` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
