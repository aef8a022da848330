"""Builders for small test datasets. All customers, products and amounts are synthetic."""

from __future__ import annotations

import calendar
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.workspace import create_local_df

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat

# The last five rows are intentionally invalid.
SAMPLE_EXPORT_CSV = """\
Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A,Mug,2,2011-01-10 09:00:00,5.00,10.0,UK
1001,B,Bowl,1,2011-01-10 09:00:00,20.00,10.0,UK
1002,A,Mug,4,2011-01-30 10:00:00,5.00,10.0,UK
1003,A,Mug,1,2011-01-31 12:00:00,5.00,10.0,UK
1004,C,Lamp,1,2011-01-01 00:00:00,50.00,2.0,France
1005,C,Lamp,1,2011-05-01 18:00:00,50.00,2.0,France
1006,B,Bowl,3,2011-03-15 08:00:00,20.00,3.0,UK
1006,B,Bowl,3,2011-03-15 08:00:00,20.00,3.0,UK
C1007,A,Mug,-1,2011-02-02 10:00:00,5.00,10.0,UK
1008,A,Mug,1,2011-02-03 10:00:00,0,10.0,UK
1009,A,Mug,1,2011-02-04 10:00:00,5.00,,UK
1010,A,Mug,1,not a date,5.00,3.0,UK
1011,A,Mug,NaN,2011-02-05 10:00:00,5.00,3.0,UK
"""


def end_of_month(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_local_df(spark, rows, schema)


def sales(
    spark: SparkSession, *lines: tuple[int, str, str, str | None, float]
) -> DataFrame:
    """Build single-unit transactions from (customer, invoice, timestamp, stock code, price) tuples."""
    return create_df(
        spark,
        "customer_id long, invoice_no string, invoice_date timestamp_ntz, stock_code string, unit_price double, "
        "quantity int",
        *(
            (customer, invoice, parse_timestamp(ts), code, float(price), 1)
            for customer, invoice, ts, code, price in lines
        ),
    )


def generate_churn_export(num_customers: int = 120) -> str:
    """Generate a 14-month CSV export in which each customer purchases at their own rate until they churn."""
    rng = random.Random(7)
    lines = ["Invoice,StockCode,Quantity,InvoiceDate,Price,Customer ID"]
    for customer in range(num_customers):
        offset = rng.uniform(0, 120)
        mean_gap_days = rng.uniform(10, 60)
        end_offset = min(420, offset + rng.expovariate(1 / 300))
        while offset < end_offset:
            ts = datetime(2023, 1, 1) + timedelta(days=offset)
            lines.append(
                f"{len(lines)},P{rng.randrange(9)},{rng.randint(1, 9)},{ts:%Y-%m-%d %H:%M},"
                f"{rng.uniform(1, 30):.2f},{customer}.0"
            )
            offset += rng.expovariate(1 / mean_gap_days)
    return "\n".join(lines)
