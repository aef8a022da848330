"""Synthetic source tables with many edge cases: nulls, ties, duplicates, boundary values and malformed text."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import end_of_month

MONTH_ENDS = [
    end_of_month(2023 + month // 12, month % 12 + 1) for month in range(3, 26)
]
CUSTOMER_IDS = [None, *range(-1, 24), 100, 2**40]
SEGMENTS = [
    None,
    "",
    " ",
    "Champions",
    " loyal\t",
    "LOYAL",
    "At Risk",
    "\xa0Lost",
    "Hibernating",
    "Promising",
    "Gold",
]
COUNTRIES = [None, "", "Norland", "Norland", "norland ", "Åsk", "Zed"]
TEXTS = [
    None,
    "",
    "Mug",
    " Mug ",
    "NA",
    'A "big", red\\ one',
    "two\nlines",
    "ends\r\nhere\r",
    "茶器",
    "#1",
]
NUMERIC_STRINGS = [
    None,
    "",
    "NaN",
    "6",
    " 6.0\t",
    "2.5",
    "+3",
    "1e2",
    ".85",
    "5.",
    "0",
    "-1",
    "2d",
    "1,200",
    "1e999",
    "0x1F",
]
TIMESTAMP_STRINGS = [
    *(None, "", "NULL", "pending", "2023-02-30", "2023-04-09 24:00", "2023-4-9"),
    *(
        "2023-04-09",
        " 2023-04-09 14:05\t",
        "2023-04-09T14:05:09Z",
        "2023-03-12 02:30:00-05:00",
        "4/9/2023 4:05",
    ),
    *(
        "12/31/2023 23:59",
        "13/1/2023 1:00",
        "2023-04-09Z",
        "2023-04-09 14:05:00.5",
        "4/9/23 1:05",
    ),
]
ID_STRINGS = [
    None,
    "",
    " ",
    "nan",
    ".0",
    "7",
    "7.0",
    "\xa07.0 ",
    "10.05",
    "7.0.0",
    "07",
    "8",
    "9.0",
    "10",
]


def write_tables(output_dir: Path, seed: int = 1) -> None:
    chance = random.Random(seed)
    for name, generate_columns in _TABLE_GENERATORS.items():
        columns = generate_columns(chance)
        arrays = {
            column: pa.array(values, dtype)
            for column, (dtype, values) in columns.items()
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")


def _generate_boundary_timestamp(chance: random.Random) -> datetime:
    """Return a timestamp at or near midnight, usually on a snapshot date or window boundary."""
    midnight = datetime.combine(chance.choice(MONTH_ENDS), datetime.min.time())
    days = chance.choice([0, 0, 1, 90, 91, -1, -30, -90, -365, chance.randint(-30, 30)])
    jitter = chance.choice(
        [
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(microseconds=-1),
            timedelta(hours=2.5),
        ]
    )
    return midnight + timedelta(days=days) + jitter


def _generate_amounts(
    chance: random.Random, count: int, *amounts: str | None
) -> list[Decimal | None]:
    return [amount and Decimal(amount) for amount in chance.choices(amounts, k=count)]


def _generate_invoice_lines(chance: random.Random, count: int = 900) -> dict:
    timestamps = [None, *(_generate_boundary_timestamp(chance) for _ in range(150))]
    return {
        "invoice_no": (
            pa.string(),
            chance.choices([None, "", "a", "A", "a ", *map(str, range(12))], k=count),
        ),
        "stock_code": (
            pa.string(),
            chance.choices([None, "", "007", "7", "x", "X"], k=count - 2)
            + ["one", "two"],
        ),
        "description": (pa.string(), chance.choices(TEXTS, k=count)),
        "quantity": (
            pa.int32(),
            chance.choices([None, -2, 0, 2**31 - 1, *[1, 1, 2, 3] * 9], k=count),
        ),
        "invoice_date": (pa.timestamp("us"), chance.choices(timestamps, k=count)),
        "unit_price": (
            pa.decimal128(10, 2),
            _generate_amounts(
                chance, count, None, "-1", "0", *["0.1", "0.2", "0.3", "250"] * 5
            ),
        ),
        "customer_id": (
            pa.int64(),
            chance.choices(CUSTOMER_IDS[:-3] + [5] * 14, k=count - 9)
            + [23, 100, 500] * 3,
        ),
        "country": (pa.string(), chance.choices(COUNTRIES, k=count)),
        "loaded_at": (pa.timestamp("us"), chance.choices(timestamps[1:], k=count)),
    }


def _generate_raw_lines(chance: random.Random, count: int = 3000) -> dict:
    values = {
        "invoice": [None, "", "None", " NA", "C1", "2", "3", "4"],
        "stockcode": TEXTS,
        "description": TEXTS,
        "quantity": NUMERIC_STRINGS,
        "invoicedate": TIMESTAMP_STRINGS,
        "price": NUMERIC_STRINGS,
        "customer_id": ID_STRINGS,
        "country": COUNTRIES,
    }
    return {
        name: (pa.string(), chance.choices(options, k=count))
        for name, options in values.items()
    }


def _generate_score_history(chance: random.Random) -> dict:
    keys = [
        (customer_id, day)
        for day in MONTH_ENDS[2:9] + MONTH_ENDS[10:]
        for customer_id in CUSTOMER_IDS[1:]
        if chance.random() < 0.7
    ]
    keys.append((5, MONTH_ENDS[0]))
    count = len(keys)
    count_columns = {
        name: (pa.int32(), chance.choices([None, 0, 1, 2, 179, 180], k=count))
        for name in ("total_orders", "recency_days", "tenure_days")
    }
    revenues = _generate_amounts(
        chance,
        count,
        None,
        "0",
        "-25",
        "-0.4",
        "25",
        "400",
        "400",
        "1000.05",
        "5000",
        "2500000",
    )
    return {
        "customer_id": (pa.int64(), [customer_id for customer_id, _ in keys]),
        "snapshot_date": (pa.date32(), [day for _, day in keys]),
        "churn_probability": (
            pa.float64(),
            chance.choices([0, 0.3, 0.4, 0.5, 0.6, 0.6125, 0.7, 0.8, 1], k=count),
        ),
        "total_revenue": (pa.decimal128(14, 2), revenues),
        **count_columns,
        "segment": (pa.string(), chance.choices(SEGMENTS, k=count)),
    }


def _generate_score_uploads(chance: random.Random, count: int = 600) -> dict:
    values = {
        "customer_id": ID_STRINGS,
        "snapshot_date": [
            None,
            "latest",
            "2024-02-30",
            "2024-06-30",
            " 2024-06-30T23:00:00Z",
            "2024-07-15 x",
        ],
        "churn_probability": [
            None,
            "",
            "NaN",
            "64%",
            "-1",
            "-0.5",
            "0",
            "0.4",
            " .5",
            "6e-1",
            "0.8",
            "1",
            "2",
            "2.1",
        ],
        "value_tier": [
            None,
            "",
            " ",
            " HIGH value",
            "Very High",
            "midmarket",
            "Low Value",
            "Below plan",
            "Gold",
        ],
        "segment": SEGMENTS,
        "recencydays": [None, "unknown", "179.9", "180"],
        "frequency": [None, "many", "1", "1.5", "2d"],
    }
    return {
        "upload_id": (pa.int64(), chance.sample(range(count), count)),
        "received_at": (
            pa.timestamp("us"),
            [datetime(2024, chance.randint(5, 8), 1) for _ in range(count)],
        ),
        **{
            name: (pa.string(), chance.choices(options, k=count))
            for name, options in values.items()
        },
    }


def _generate_dates(chance: random.Random, count: int) -> tuple:
    options = [None] * 9 + [date(1999, 1, 1), date(2999, 12, 31), *MONTH_ENDS]
    return pa.date32(), chance.choices(
        options + [_generate_boundary_timestamp(chance).date() for _ in range(20)],
        k=count,
    )


def _generate_customer_lookups(chance: random.Random, count: int = 200) -> dict:
    return {
        "lookup_id": (pa.int64(), range(count)),
        "customer_id": (
            pa.int64(),
            chance.choices(CUSTOMER_IDS + [5] * 12 + [500, 999], k=count),
        ),
        "selected_date": _generate_dates(chance, count),
    }


def _generate_report_views(chance: random.Random, count: int = 60) -> dict:
    dtype, start_dates = _generate_dates(chance, count)
    return {
        "view_id": (pa.int64(), range(count)),
        "period_start": (dtype, start_dates),
        "period_end": (
            dtype,
            start_dates[:15] + _generate_dates(chance, count - 15)[1],
        ),
        "snapshot_date": _generate_dates(chance, count),
        "top_n": (pa.int32(), chance.choices([None, -1, 0, 1, 2, 2**31 - 1], k=count)),
    }


def _generate_orders(chance: random.Random, count: int = 90) -> dict:
    amounts = [None, float("nan"), float("inf"), -3.125, 0.125, 0.1, 0.2, 0.3]
    return {
        "o_orderkey": (pa.int64(), range(count)),
        "o_custkey": (pa.int64(), chance.choices(CUSTOMER_IDS, k=count)),
        "o_totalprice": (pa.float64(), chance.choices(amounts, k=count)),
        "o_orderdate": (
            pa.timestamp("us"),
            [None] + [_generate_boundary_timestamp(chance) for _ in range(count - 1)],
        ),
    }


_TABLE_GENERATORS = {
    "invoice_lines": _generate_invoice_lines,
    "raw_lines": _generate_raw_lines,
    "score_history": _generate_score_history,
    "score_uploads": _generate_score_uploads,
    "customer_lookups": _generate_customer_lookups,
    "report_views": _generate_report_views,
    "orders": _generate_orders,
}
