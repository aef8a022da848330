"""Dimension tables for reporting on sales, scores and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    last_day,
    lit,
    sequence,
    struct,
    when,
)

from holdfast.functions.arithmetic import zero_if_null
from holdfast.functions.dates import (
    first_seen_on,
    month_end,
    month_number,
    month_start,
    year_month,
)
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.labels import DEFAULT_WINDOW_DAYS
from holdfast.sources.schema import first_existing_column


def get_first_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase")
    )


def build_customer_dimension(transactions: DataFrame) -> DataFrame:
    """Return each customer's first purchase date, cohort month and latest country (ties go to the last by name)."""
    # Pre-aggregate by country so that the pass over the lines stays a hash aggregate, with no sort.
    customer_countries = transactions.groupBy(
        "customer_id", first_existing_column(transactions, "country").alias("country")
    ).agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
    return customer_countries.groupBy("customer_id").agg(
        F.min("first").cast("date").alias("first_purchase_date"),
        month_start(F.min("first")).alias("cohort_month"),
        F.max(struct("last", "country"))["country"].alias("country"),
    )


def build_product_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per stock code, with a description only if all its non-null descriptions match."""
    descriptions = transactions.select(
        "stock_code", first_existing_column(transactions, "description").alias("text")
    ).distinct()
    return (
        descriptions.where(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            when(count("text") == 1, F.max("text")).alias("description"),
            count("text").alias("description_count"),
        )
    )


def build_date_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per day from the first sale to the last, with its month and whether the data reaches month-end."""
    date_range = SalesDateRange.of(transactions)
    day = col("calendar_date")
    return date_range.days(transactions.sparkSession, "calendar_date").withColumns(
        {
            "year_month": year_month(day),
            "month_start": month_start(day),
            "month_end": last_day(day),
            "is_completed_month": date_range.completes_month(day),
        }
    )


def build_snapshot_dimension(
    transactions: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Return one row per month-end, with the cumulative customer count and whether churn labels are observable."""
    date_range = SalesDateRange.of(transactions)
    months = date_range.months()
    first_seen_month = month_number(first_seen_on(col("first_purchase")))
    customer_counts = (
        get_first_purchases(transactions)
        .groupBy(first_seen_month.alias("joined"))
        .count()
        .where(col("joined") < months.stop)
        .select(
            "count", explode(sequence("joined", lit(months.stop - 1))).alias("month")
        )
        .groupBy("month")
        .agg(F.sum("count").alias("customers"))
    )
    month = col("month")
    calendar = transactions.sparkSession.range(
        months.start, months.stop, numPartitions=1
    )
    return (
        calendar.select(col("id").cast("int").alias("month"))
        .join(customer_counts, "month", "left")
        .select(
            month_end(month).alias("snapshot_date"),
            year_month(month_end(month)).alias("year_month"),
            when(month > months.start, month_end(month - 1)).alias("previous_snapshot"),
            zero_if_null("customers").alias("customer_count"),
            date_range.covers_days_after(month_end(month), window_days).alias(
                "observable"
            ),
        )
    )
