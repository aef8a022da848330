"""A pure-Python reference parser for branch CSV files, and a generator of intentionally malformed files."""

from __future__ import annotations

import csv
import io
import random

from holdfast.functions.parsing import NULL_MARKERS
from holdfast.sources.schema import (
    LINE_ALIASES,
    OPTIONAL_LINE_COLUMNS,
    REQUIRED_LINE_COLUMNS,
)

_HEADERS = [
    b"Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    b'"Invoice No","Note, long\nand broken", Customer ID_\t,UNIT PRICE,Price,Quan\xfftity,invoice_date,,',
    b"country,description,invoicedate,quantity,customerid,unitprice,invoiceno",
    b"Invoice,Qty,InvoiceDate,Amount,Customer ID",
]
_FIELDS = [
    *(
        b"",
        b'""',
        b"NA",
        b'"null"',
        b" NA",
        b"7",
        b" padded\t",
        b"back\\slash\\",
        b'12" plate',
        b"\xef\xbf\xbd",
    ),
    *(
        b'"a,b"',
        b'"say ""hi"""',
        b'""""',
        b'"one\ntwo"',
        b'"gap\r\n\r\n\nend"',
        b'"\n"',
        b'",\n"",\n"',
        b'"x"y',
    ),
    *(
        "Åsk 茶 😀".encode(),
        b"caf\xe9",
        b"\xe2\x82",
        b'\xff"late,quote"',
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ),
]


def generate_messy_csv(rng: random.Random, num_records: int) -> bytes:
    lines = [b""] * rng.randrange(3) + [rng.choice(_HEADERS)]
    lines += [
        b",".join(rng.choices(_FIELDS, k=rng.choice([0, 1, 5, 8, 8, 8, 11])))
        for _ in range(num_records)
    ]
    body = b"".join(line + rng.choice([b"\n", b"\r\n"]) for line in lines)
    return (
        rng.choice([b"", b"\xef\xbb\xbf"])
        + body
        + rng.choice([b"", b"last,line", b'open,"never\nclosed'])
    )


def _records(content: bytes) -> list[list[str]]:
    text = content.decode("utf-8-sig", errors="ignore")
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def _get_column_positions(header: list[str]) -> dict[str, int]:
    names = [name.strip().lower().replace(" ", "_") for name in header]
    matches = {
        column: [i for i, name in enumerate(names) if name in aliases]
        for column, aliases in LINE_ALIASES.items()
    }
    return {column: indexes[0] for column, indexes in matches.items() if indexes}


def expected_header_report(content: bytes) -> tuple[int, str, str, bool]:
    header = next(iter(_records(content)), [])
    missing_required, missing_optional = (
        ",".join(name for name in names if name not in _get_column_positions(header))
        for names in (REQUIRED_LINE_COLUMNS, OPTIONAL_LINE_COLUMNS)
    )
    return len(header), missing_required, missing_optional, not missing_required


def status(content: bytes) -> str:
    if _records(content + b"\nend")[-1] != ["end"]:
        return "unclosed_quote"
    return (
        "loaded"
        if expected_header_report(content)[-1]
        else "missing_columns" if _records(content) else "empty"
    )


def expected_landing_report(content: bytes) -> tuple[int, str, str, bool, str]:
    return (
        *expected_header_report(content)[:-1],
        status(content) == "loaded",
        status(content),
    )


def record_count(content: bytes) -> int:
    return len(_records(content)[1:])


def expected_raw_lines(content: bytes) -> list[tuple]:
    if status(content) != "loaded":
        return []
    header, *records = _records(content)
    positions = _get_column_positions(header)
    lines = [
        [dict(enumerate(record)).get(positions.get(name)) for name in LINE_ALIASES]
        for record in records
    ]
    return [
        tuple(None if value in NULL_MARKERS else value for value in line)
        for line in lines
    ]
