"""Per-customer running totals, computed from dated deltas.

A table of *deltas* has ``customer_id``, the effective date ``day``, and one column per total. Deltas are aggregated
per period before any window function runs, so even the largest customer is reduced to one row per month or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lead, lit, sequence

from holdfast.functions.arithmetic import get_sum_function
from holdfast.functions.dates import month_end, month_number

# Columns aggregated with min or max instead of sum.
_MIN_MAX_AGGREGATES = {"first_purchase": F.min, "last_purchase": F.max}


def compute_final_totals(deltas: DataFrame) -> DataFrame:
    """Compute each customer's totals across all deltas."""
    return _aggregate_deltas(deltas.drop("day"), "customer_id")


def compute_daily_totals(deltas: DataFrame) -> DataFrame:
    """Compute each customer's running totals for every ``day`` that has a delta."""
    return _accumulate_deltas(deltas, "day")


def compute_monthly_totals(deltas: DataFrame, months: range) -> DataFrame:
    """Compute running totals per ``snapshot_date`` over a range of month numbers, from each customer's first delta."""
    month = greatest(month_number(col("day")), lit(months.start))
    in_range = (
        deltas.withColumn("month", month).where(col("month") < months.stop).drop("day")
    )
    next_change = lead("month", 1, months.stop).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    return (
        _accumulate_deltas(in_range, "month")
        .withColumn("next_change", next_change)
        .withColumn("month", explode(sequence("month", col("next_change") - 1)))
        .withColumn("snapshot_date", month_end(col("month")))
        .drop("month", "next_change")
    )


def _total(deltas: DataFrame, name: str, window: WindowSpec | None = None) -> Column:
    if name not in _MIN_MAX_AGGREGATES:
        return get_sum_function(deltas, name)(name, window)
    return (
        _MIN_MAX_AGGREGATES[name](name)
        if window is None
        else _MIN_MAX_AGGREGATES[name](name).over(window)
    )


def _aggregate_deltas(deltas: DataFrame, *group_cols: str) -> DataFrame:
    value_cols = [name for name in deltas.columns if name not in group_cols]
    return deltas.groupBy(*group_cols).agg(
        *(_total(deltas, name).alias(name) for name in value_cols)
    )


def _accumulate_deltas(deltas: DataFrame, period_col: str) -> DataFrame:
    aggregated = _aggregate_deltas(deltas, "customer_id", period_col)
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return aggregated.withColumns(
        {
            name: _total(aggregated, name, running_window)
            for name in aggregated.columns[2:]
        }
    )
