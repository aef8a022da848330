"""Sales totals with month-over-month and year-over-year growth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    sequence,
    when,
    xxhash64,
)

from holdfast.functions.arithmetic import growth, zero_if_null, ratio
from holdfast.functions.dates import month_start
from holdfast.kpis.selection import ALL_TIME, Period, null_safe_join
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.cleaning import ledger, sum_revenue
from holdfast.sources.workspace import materialize

MONTH_AND_COUNTRY_GRAINS = {
    "month_country": ("month_start", "country"),
    "month": ("month_start",),
    "country": ("country",),
    "all": (),
}

# Comparison periods: (months back, prior value suffix, growth rate suffix).
_COMPARISONS = ((1, "pm", "mom"), (12, "ly", "yoy"))
_MEASURES = {"revenue": "revenue", "orders": "order_count"}
_PRIOR_PERIOD_COLUMNS = [
    f"{measure}_{prior_suffix}"
    for measure in _MEASURES
    for _, prior_suffix, _ in _COMPARISONS
]
_GROWTH_COLUMNS = [
    f"{measure}_{growth_suffix}"
    for measure in _MEASURES
    for _, _, growth_suffix in _COMPARISONS
]

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def sales_kpis(
    transactions: DataFrame, by: Sequence[str] = (), period: Period = ALL_TIME
) -> DataFrame:
    """Return revenue, order and customer counts, AOV and ARPU. ``by`` may include ``sale_date`` and ``month_start``."""
    return (
        _aggregate_orders(period.sales(transactions), by)
        .groupBy(*by)
        .agg(*_sales_measures(transactions))
    )


def sales_kpis_by_grain(
    transactions: DataFrame,
    grains: Mapping[str, Sequence[str]] = MONTH_AND_COUNTRY_GRAINS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute ``sales_kpis`` at several named grains in one pass.

    Uses grouping sets because distinct counts cannot be rolled up from a finer grain.
    """
    columns = list(dict.fromkeys(name for by in grains.values() for name in by))

    def get_grouping_id(by: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in by
        )

    grain = coalesce(
        *(
            when(grouping_id() == get_grouping_id(by), name)
            for name, by in grains.items()
        )
    )
    grouped = _aggregate_orders(period.sales(transactions), columns).groupingSets(
        [list(by) for by in grains.values()], *columns
    )
    totals = grouped.agg(*_sales_measures(transactions), grain.alias("grain"))
    return totals.select("grain", *totals.columns[:-1])


def approximate_reach(
    transactions: DataFrame, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Return exact revenue and approximate customer, order and cumulative customer counts per month and group.

    HyperLogLog sketches merge on the map side and across months, so customer and invoice IDs are never shuffled.
    """
    monthly = (
        _with_date_columns(transactions)
        .groupBy("month_start", *by)
        .agg(
            sum_revenue(transactions).alias("revenue"),
            hll_sketch_agg(_hash_for_sketch("customer_id"), _SKETCH_BITS).alias(
                "customers"
            ),
            hll_sketch_agg(_hash_for_sketch("invoice_no"), _SKETCH_BITS).alias(
                "orders"
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.withColumn(
        "customers_to_date", hll_union_agg("customers").over(cumulative_window)
    ).select(
        "month_start",
        *by,
        "revenue",
        _estimate_cardinality(col("customers")).alias("approx_customers"),
        _estimate_cardinality(col("orders")).alias("approx_orders"),
        _estimate_cardinality(col("customers_to_date")).alias(
            "approx_customers_to_date"
        ),
    )


def monthly_growth(
    transactions: DataFrame, by: Sequence[str] = (), period: Period = ALL_TIME
) -> DataFrame:
    """Compare monthly revenue and orders with one and twelve months earlier, which may fall before ``period``.

    The ``_complete`` growth columns are null for a partial month, which would otherwise look like a decline.
    """
    date_range = SalesDateRange.of(transactions)
    months = _date_sequence(
        month_start(date_range.first_day), date_range.last_day, "MONTH"
    )
    is_complete = col("is_completed_month") == 1
    return (
        _compare_periods(transactions, "month_start", months, by)
        .where(period.touches_month(col("month_start")))
        .withColumn(
            "is_completed_month", date_range.completes_month(col("month_start"))
        )
        .withColumns(
            {
                f"{name}_complete": when(is_complete, col(name))
                for name in _GROWTH_COLUMNS
            }
        )
    )


def daily_growth(
    transactions: DataFrame, by: Sequence[str] = (), period: Period = ALL_TIME
) -> DataFrame:
    """Compare daily revenue and orders with the same day a month and a year earlier, clamped to month-end."""
    date_range = SalesDateRange.of(transactions)
    days = _date_sequence(date_range.first_day, date_range.last_day, "DAY")
    return _compare_periods(transactions, "sale_date", days, by).where(
        period.covers(col("sale_date"))
    )


def _with_date_columns(transactions: DataFrame) -> DataFrame:
    invoice_date = col("invoice_date")
    return ledger(transactions).withColumns(
        {
            "sale_date": invoice_date.cast("date"),
            "month_start": month_start(invoice_date),
        }
    )


def _aggregate_orders(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate invoice lines to orders, before distinct counts and grouping sets multiply the rows."""
    keys = dict.fromkeys([*by, "customer_id", "invoice_no"])
    return (
        _with_date_columns(transactions)
        .groupBy(*keys)
        .agg(sum_revenue(transactions).alias("amount"))
    )


def _sales_measures(transactions: DataFrame) -> list[Column]:
    revenue = sum_revenue(transactions, "amount")
    order_count = count_distinct("invoice_no")
    customer_count = count_distinct("customer_id")
    return [
        revenue.alias("revenue"),
        order_count.alias("order_count"),
        customer_count.alias("customer_count"),
        ratio(revenue, order_count).alias("aov"),
        ratio(revenue, customer_count).alias("arpu"),
    ]


def _hash_for_sketch(col_name: str) -> Column:
    """Hash a column so that any value can be counted; sketches support only some types and skip empty strings."""
    return xxhash64(col_name)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate a sketch's distinct count.

    The self-union makes the result independent of row order, as a merged sketch is estimated from its registers alone.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _date_sequence(start: Column, end: Column, unit: str) -> Column:
    """Build an array of dates, using ``timestamp_ntz`` so that a DST transition at midnight cannot drop a date."""
    timestamps = sequence(
        start.cast("timestamp_ntz"),
        end.cast("timestamp_ntz"),
        expr(f"INTERVAL 1 {unit}"),
    )
    return timestamps.cast("array<date>")


def _compare_periods(
    transactions: DataFrame, grain: str, dates: Column, by: Sequence[str]
) -> DataFrame:
    """Return totals, prior-period totals and growth rates per group for each date in ``dates``."""
    keys = [grain, *by]
    grouped = _with_date_columns(transactions).groupBy(*keys)
    totals = materialize(
        grouped.agg(
            sum_revenue(transactions).alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
        ),
        "totals",
    )
    date_spine = totals.select(*by).distinct().select(explode(dates).alias(grain), *by)
    result = null_safe_join(date_spine, totals, keys).withColumn(
        "order_count", zero_if_null("orders")
    )
    for months_back, prior_suffix, growth_suffix in _COMPARISONS:
        prior_totals = totals.withColumnsRenamed(
            {grain: "then", **{name: f"{name}_{prior_suffix}" for name in _MEASURES}}
        )
        result = (
            null_safe_join(
                result.withColumn("then", add_months(grain, -months_back)),
                prior_totals,
                ["then", *by],
            )
            .withColumn(
                f"orders_{prior_suffix}",
                when(col("then") >= dates[0], zero_if_null(f"orders_{prior_suffix}")),
            )
            .withColumns(
                {
                    f"{name}_{growth_suffix}": growth(
                        current_col, f"{name}_{prior_suffix}"
                    )
                    for name, current_col in _MEASURES.items()
                }
            )
        )
    return result.select(
        *keys, *_MEASURES.values(), *_PRIOR_PERIOD_COLUMNS, *_GROWTH_COLUMNS
    )
