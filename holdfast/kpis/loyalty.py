"""Acquisition and loyalty over time: new customers, repeat buyers and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from holdfast.functions.arithmetic import zero_if_null, ratio
from holdfast.functions.dates import month_number, month_start
from holdfast.kpis.selection import ALL_TIME, Period
from holdfast.kpis.views import DateIntervals
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.cleaning import ledger, sum_revenue
from holdfast.operators.dimensions import get_first_purchases
from holdfast.sources.workspace import materialize

_MAX_DAYS_PER_YEAR = 366


def new_customers(transactions: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """For each day, count the customers acquired in the trailing twelve months and on the day itself."""
    date_range = SalesDateRange.of(transactions)
    first_day = col("first_day")
    anchor_date = col("anchor_date")
    window_start = date_add(add_months(anchor_date, -12), 1)
    counts = (
        get_first_purchases(transactions)
        .groupBy(col("first_purchase").cast("date").alias("first_day"))
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(_MAX_DAYS_PER_YEAR))))
        .withColumn("anchor_date", date_add(first_day, "age"))
        .where(first_day >= window_start)
        .groupBy(anchor_date)
        .agg(
            F.sum("count").alias("in_year"),
            F.sum(when(first_day == anchor_date, col("count"))).alias("on_day"),
        )
    )
    return _join_date_spine(counts, date_range, period).select(
        anchor_date,
        window_start.alias("window_start"),
        zero_if_null("in_year").alias("new_customers"),
        zero_if_null("on_day").alias("first_time_buyers"),
    )


def repeat_rate(
    transactions: DataFrame, window_days: int = 90, period: Period = ALL_TIME
) -> DataFrame:
    """For each day, return the buyer count in the trailing window and the share with two or more distinct invoices.

    Each purchase day starts an interval in which the customer is active, and possibly a repeat buyer, until the
    window expires or their next purchase day. Counting open intervals per day avoids exploding sales into 90 windows.
    """
    date_range = SalesDateRange.of(transactions)
    day = col("day")
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    # The latest date from which the customer's purchases, up to this day, include two distinct invoices.
    repeat_since = when(col("least") != col("greatest"), day).when(
        lag("least").over(customer_window) != col("least"),
        lag(day).over(customer_window),
    )

    def build_interval(status: str, since: Column) -> Column:
        until = least(date_add(since, window_days), "next_day")
        return struct(
            lit(status).alias("status"), when(since.isNotNull(), until).alias("until")
        )

    def build_delta(from_day: Column, change: int) -> Column:
        return struct(from_day.alias("from_day"), lit(change).alias("change"))

    deltas = (
        transactions.groupBy(
            "customer_id", col("invoice_date").cast("date").alias("day")
        )
        .agg(F.min("invoice_no").alias("least"), F.max("invoice_no").alias("greatest"))
        .withColumns(
            {"two_since": repeat_since, "next_day": lead(day).over(customer_window)}
        )
        .withColumn("two_since", F.max("two_since").over(customer_window))
        .select(
            day,
            inline(
                array(
                    build_interval("active", day),
                    build_interval("repeat", col("two_since")),
                )
            ),
        )
        .where(col("until") > day)
        .select(
            "status", inline(array(build_delta(day, 1), build_delta(col("until"), -1)))
        )
        .groupBy("status", "from_day")
        .agg(F.sum("change").alias("change"))
    )
    counts = (
        _daily_running_totals(deltas)
        .groupBy("anchor_date")
        .pivot("status", ["active", "repeat"])
        .sum("level")
    )
    return _join_date_spine(counts, date_range, period).select(
        "anchor_date",
        zero_if_null("active").alias("active_customers"),
        zero_if_null("repeat").alias("repeat_customers"),
        ratio(zero_if_null("repeat"), "active").alias("repeat_rate"),
    )


def cohort_retention(transactions: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return active customers, revenue and retention per acquisition month and activity month.

    ``period`` filters the activity but does not affect cohort assignment or cohort size.
    """
    invoice_date = col("invoice_date")
    amount_in_period = when(
        period.covers(invoice_date.cast("date")), col("total_price")
    )
    customer_months = (
        ledger(transactions)
        .groupBy("customer_id", month_start(invoice_date).alias("activity_month"))
        .agg(sum_revenue(transactions, amount_in_period).alias("amount"))
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
    )
    cohort_activity = customer_months.groupBy("cohort_month", "activity_month").agg(
        count("*").alias("buyers"),
        count("amount").alias("active_customers"),
        sum_revenue(transactions, "amount").alias("revenue"),
    )
    # Every member buys in the acquisition month, so the maximum buyer count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.select(*_retention_columns()).where(
        col("active_customers") > 0
    )


def cohort_retention_by_view(transactions: DataFrame, views: DataFrame) -> DataFrame:
    """Compute ``cohort_retention`` for every saved view's period in a single pass over the invoice lines.

    A customer who buys in several date intervals of a month is counted once, in the first that the view covers.
    """
    intervals = DateIntervals(views)
    cohort_keys = ("cohort_month", "activity_month")
    customer_month_window = Window.partitionBy("customer_id", "activity_month").orderBy(
        "stretch"
    )
    interval_totals = (
        intervals.assign(ledger(transactions))
        .groupBy(
            "customer_id",
            month_start(col("invoice_date")).alias("activity_month"),
            "stretch",
        )
        .agg(sum_revenue(transactions).alias("amount"))
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
        .withColumn("seen_in", lag("stretch", 1, -1).over(customer_month_window))
        .groupBy(*cohort_keys, "stretch", "seen_in")
        .agg(
            count("*").alias("buyers"),
            sum_revenue(transactions, "amount").alias("amount"),
        )
    )
    interval_totals = materialize(interval_totals, "cohort_parts")
    acquisitions = interval_totals.where(
        (col("cohort_month") == col("activity_month")) & (col("seen_in") < 0)
    )
    deduplicated_buyers = when(col("seen_in") < col("first_stretch"), col("buyers"))
    return (
        intervals.to_views(interval_totals)
        .groupBy("view_id", *cohort_keys)
        .agg(
            F.sum(deduplicated_buyers).alias("active_customers"),
            sum_revenue(transactions, "amount").alias("revenue"),
        )
        .join(
            acquisitions.groupBy("cohort_month").agg(
                F.sum("buyers").alias("cohort_size")
            ),
            "cohort_month",
        )
        .select("view_id", *_retention_columns())
    )


def revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change by customer ``movement``.

    Customers are new, returning, silent (bought last month but not this month), growing, shrinking or steady.
    A month's changes sum to its revenue minus the previous month's revenue.
    """
    customer_months = ledger(transactions).groupBy(
        "customer_id", month_start(col("invoice_date")).alias("month_start")
    )
    customer_months = materialize(
        customer_months.agg(sum_revenue(transactions).alias("revenue")),
        "customer_months",
    )
    month = col("month_start")
    revenue = col("revenue")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    last_active_month = lag(month).over(customer_window)
    next_month = add_months(month, 1)
    previous_revenue = when(
        add_months(last_active_month, 1) == month, lag(revenue).over(customer_window)
    )
    movement = (
        when(last_active_month.isNull(), "new")
        .when(isnull("previous"), "returning")
        .when(revenue > col("previous"), "growing")
        .when(revenue < col("previous"), "shrinking")
        .otherwise("steady")
    )

    def build_row(*values: Column) -> Column:
        names = ("month_start", "movement", "revenue", "previous")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    is_inactive_next_month = ~lead(month).over(customer_window).eqNullSafe(next_month)
    inactive_row = build_row(
        next_month, when(col("falls_silent"), "silent"), lit(0), revenue
    )
    return (
        customer_months.withColumns(
            {"previous": previous_revenue, "falls_silent": is_inactive_next_month}
        )
        .withColumn("movement", movement)
        .select(
            inline(
                array(
                    build_row(
                        month, col("movement"), revenue, zero_if_null("previous")
                    ),
                    inactive_row,
                )
            )
        )
        .where(
            col("movement").isNotNull()
            & (month <= lit(customer_months.agg(F.max(month)).first()[0]))
        )
        .groupBy("month_start", "movement")
        .agg(
            count("*").alias("customer_count"),
            sum_revenue(transactions, revenue).alias("revenue"),
            sum_revenue(transactions, "previous").alias("previous_revenue"),
            sum_revenue(transactions, revenue - col("previous")).alias(
                "revenue_change"
            ),
        )
    )


def _retention_columns() -> list[Column | str]:
    months_since = (
        month_number(col("activity_month")) - month_number(col("cohort_month"))
    ).alias("months_since")
    rate = ratio("active_customers", "cohort_size").alias("retention_rate")
    return [
        "cohort_month",
        "activity_month",
        months_since,
        "cohort_size",
        "active_customers",
        "revenue",
        rate,
    ]


def _daily_running_totals(deltas: DataFrame) -> DataFrame:
    """Compute running totals per status, forward-filled daily. Expects at most one delta per status and day."""
    status_window = Window.partitionBy("status").orderBy("from_day")
    days_to_fill = coalesce(
        datediff(lead("from_day").over(status_window), "from_day"), lit(1)
    )
    return (
        deltas.withColumns(
            {"level": F.sum("change").over(status_window), "days_held": days_to_fill}
        )
        .withColumn("offset", explode(sequence(lit(0), col("days_held") - 1)))
        .select("status", date_add("from_day", "offset").alias("anchor_date"), "level")
    )


def _join_date_spine(
    counts: DataFrame, date_range: SalesDateRange, period: Period
) -> DataFrame:
    date_spine = date_range.days(counts.sparkSession, "anchor_date").where(
        period.covers(col("anchor_date"))
    )
    return date_spine.join(counts, "anchor_date", "left")
