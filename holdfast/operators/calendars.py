"""The date range of the sales history, and the calendar days and month-ends derived from it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, date_add, lit

from holdfast.functions.dates import DateLike, as_date, month_number_of


@dataclass(frozen=True)
class SalesDateRange:
    """First and last sale date of a transactions table, both ``None`` if it is empty."""

    first: date | None
    last: date | None
    line_count: int

    @classmethod
    def of(cls, transactions: DataFrame) -> SalesDateRange:
        return cls.between(transactions, "invoice_date", "invoice_date")

    @classmethod
    def between(cls, sales: DataFrame, start_col: str, end_col: str) -> SalesDateRange:
        """Compute the date range of rows that each summarize the sales from ``start_col`` to ``end_col``."""
        return cls(*sales.agg(*_date_range_aggregates(start_col, end_col)).first())

    @classmethod
    def with_customer_estimate(
        cls, transactions: DataFrame
    ) -> tuple[SalesDateRange, int]:
        """Compute the date range and an approximate distinct customer count (within a few percent) in one pass."""
        stats = transactions.agg(
            *_date_range_aggregates("invoice_date", "invoice_date"),
            approx_count_distinct("customer_id"),
        )
        *range_fields, customer_count = stats.first()
        return cls(*range_fields), customer_count

    @property
    def first_day(self) -> Column:
        return lit(self.first).cast("date")

    @property
    def last_day(self) -> Column:
        return lit(self.last).cast("date")

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1 if self.line_count else 0

    def months(
        self,
        start: DateLike | None = None,
        end: DateLike | None = None,
        clamp: bool = False,
    ) -> range:
        """Return the month numbers from ``start`` through ``end``.

        The bounds default to the date range and may exceed it unless ``clamp`` is set.
        """
        start_date = as_date(start, "start") if start else self.first
        end_date = as_date(end, "end") if end else self.last
        if not self.line_count:
            return range(0)
        if clamp:
            start_date = max(start_date, self.first)
            end_date = min(end_date, self.last)
        return range(month_number_of(start_date), month_number_of(end_date) + 1)

    def days(self, spark: SparkSession, output_col: str) -> DataFrame:
        """Build a date spine with one row per day in the range, including days without sales."""
        offsets = spark.range(0, self.day_count, numPartitions=1)
        return offsets.select(
            date_add(self.first_day, col("id").cast("int")).alias(output_col)
        )

    def covers_days_after(self, day: Column, num_days: Column | int) -> Column:
        """Check whether the data extends at least ``num_days`` days past ``day``, so that period is fully observed."""
        return date_add(day, num_days) <= self.last_day

    def completes_month(self, day: Column) -> Column:
        """Return 1 if the data extends to the end of the month containing ``day``, else 0."""
        return (F.last_day(day) <= self.last_day).cast("int")


def _date_range_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).cast("date"),
        F.max(end_col).cast("date"),
        count(start_col),
    ]
