"""Purchase cadence: the mean and exact median number of whole days between a customer's consecutive orders.

Orders on the same day are less than a day apart, so each day's first and last order determine all non-zero gaps. The
remaining gaps are zero and only need to be counted. Even a customer with a billion orders therefore needs only a few
thousand timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    date_part,
    get,
    greatest,
    least,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions.arithmetic import zero_if_null
from holdfast.functions.dates import midnight_tick, interval_since_epoch

CADENCE_COLUMNS = ("avg_days_between_orders", "median_days_between_orders")


def with_cadence(
    snapshots: DataFrame, activity: DataFrame, window_ticks: int, order_count: Column
) -> DataFrame:
    """Add the cadence of the ``order_count`` orders in each snapshot's lookback window; null if fewer than two."""
    snapshot_tick = midnight_tick(col("snapshot_date"))
    gap_count = order_count - 1
    order_times = col("order_times")
    positive_gaps = col("positive_gaps")
    days_in_window = F.filter(
        "order_days",
        lambda day: (day["enters"] <= snapshot_tick) & (snapshot_tick < day["leaves"]),
    )
    gaps = transform(
        order_times,
        lambda time, index: date_part(lit("DAY"), time - get(order_times, index - 1)),
    )

    def nth_largest_gap(rank: Column) -> Column:
        return zero_if_null(
            get(positive_gaps, least(rank, size(positive_gaps)).cast("int"))
        )

    middle_gap_sum = nth_largest_gap(shiftright(gap_count - 1, 1)) + nth_largest_gap(
        shiftright(gap_count, 1)
    )
    gap_sum = aggregate(positive_gaps, lit(0).cast("long"), lambda acc, gap: acc + gap)
    return (
        snapshots.join(_collect_order_days(activity, window_ticks), "customer_id")
        .withColumn("order_days", when(gap_count > 0, days_in_window))
        .withColumn(
            "order_times",
            sort_array(concat("order_days.first_order", "order_days.last_order")),
        )
        .withColumn(
            "positive_gaps", sort_array(F.filter(gaps, lambda gap: gap > 0), asc=False)
        )
        .withColumn("avg_days_between_orders", when(gap_count > 0, gap_sum / gap_count))
        .withColumn(
            "median_days_between_orders", when(gap_count > 0, middle_gap_sum / 2)
        )
        .drop("order_days", "order_times", "positive_gaps")
    )


def _collect_order_days(activity: DataFrame, window_ticks: int) -> DataFrame:
    """Collect, per customer, the activity rows that may hold a tick's first or last order, with their validity ranges.

    Whenever a row is counted in a window, so are the rows of the same tick with an older ``earlier_tick``. A row is
    therefore needed only if its order time range extends beyond theirs.
    """
    first_order = col("first_order")
    last_order = col("last_order")
    preceding_window = (
        Window.partitionBy("customer_id", "tick")
        .orderBy("earlier_tick")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_redundant = (first_order >= F.min(first_order).over(preceding_window)) & (
        last_order <= F.max(last_order).over(preceding_window)
    )
    order_day = struct(
        greatest("tick", col("earlier_tick") + window_ticks).alias("enters"),
        (col("tick") + window_ticks).alias("leaves"),
        interval_since_epoch(first_order).alias("first_order"),
        interval_since_epoch(nullif(last_order, first_order)).alias("last_order"),
    )
    return (
        activity.where(col("orders") > 0)
        .withColumn("enclosed", coalesce(is_redundant, lit(False)))
        .where(~col("enclosed"))
        .groupBy("customer_id")
        .agg(collect_list(order_day).alias("order_days"))
    )
