"""Point-in-time customer features: lifetime totals, basket means, purchase cadence and recent activity.

Activity is added when it enters a trailing window and subtracted when it expires, using exact arithmetic. Every
window is therefore a running sum, like the lifetime totals, and the cost depends neither on the window length nor
on the number of snapshots that include a line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from holdfast.functions.arithmetic import (
    get_fixed_point_columns,
    decimal_part,
    from_units,
    is_exact_type,
    zero_if_null,
    ratio,
    remainder,
    to_units,
)
from holdfast.functions.dates import DateLike, midnight_tick, next_midnight
from holdfast.limits import partition_count
from holdfast.operators.activity import customer_activity
from holdfast.operators.cadence import CADENCE_COLUMNS, with_cadence
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.cleaning import ledger
from holdfast.operators.joins import as_of_join, prefilter_customers
from holdfast.operators.lifetime import LIFETIME_COLUMNS, with_recency_and_tenure
from holdfast.operators.skew import lookup_join
from holdfast.operators.totals import compute_daily_totals, compute_monthly_totals
from holdfast.sources.schema import SNAPSHOT_KEY, require_columns
from holdfast.sources.workspace import materialize

DEFAULT_LOOKBACK_DAYS = 365
ROLLING_DAYS = (30, 90)

# Maps each basket mean to the activity metric that is divided by the lookback order count.
BASKET_MEANS = {
    "avg_basket_value": "revenue",
    "avg_items_per_order": "items",
    "avg_unique_skus": "products",
}
ROLLING_COLUMNS = tuple(
    f"{metric}_last_{days}d"
    for days in ROLLING_DAYS
    for metric in ("revenue", "orders")
)
FEATURE_COLUMNS = (*LIFETIME_COLUMNS, *BASKET_MEANS, *CADENCE_COLUMNS, *ROLLING_COLUMNS)

_AMOUNT_METRICS = ("revenue", "items")
_DISTINCT_COUNT_METRICS = ("orders", "products")
_ALL_HISTORY_DAYS = 366 * 10_000
# Each activity row produces one entry delta, plus an expiry delta for each of the three windows.
_DELTAS_PER_ACTIVITY = 4
# Totals are sums of sums, and each sum adds ten digits of decimal precision.
_TOTAL_DIGITS = 20


def compute_customer_features(
    transactions: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute features per customer and month-end from their first purchase onward, as of 00:00 on that day.

    ``start`` and ``end`` select the output months; earlier history still counts. Basket and cadence metrics cover
    the last ``lookback_days`` days, or all history if that is ``None`` or not positive.
    """
    activity = materialize(customer_activity(ledger(transactions)), "activity")
    return compute_features_from_activity(activity, start, end, lookback_days)


def compute_features_from_activity(
    activity: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    lookback_days: int | None,
) -> DataFrame:
    """Like ``compute_customer_features``, but from a materialized ``customer_activity``, a far smaller input."""
    date_range = SalesDateRange.between(activity, "first_order", "last_line")
    lookback_ticks = _lookback_ticks(lookback_days)
    # Activity expands to one row per month, so its size in bytes underestimates the downstream work.
    num_partitions = partition_count(
        activity.sparkSession, date_range.line_count * _DELTAS_PER_ACTIVITY
    )
    fixed_point_types = get_fixed_point_columns(activity, _AMOUNT_METRICS)
    activity = activity.repartition(num_partitions, "customer_id")
    totals = compute_monthly_totals(
        _compute_deltas(activity, lookback_ticks, fixed_point_types),
        date_range.months(start, end),
    )
    return _finalize_features(totals, activity, lookback_ticks, fixed_point_types)


def compute_point_in_time_features(
    transactions: DataFrame,
    requests: DataFrame,
    date_column: str = "selected_date",
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Add the features as of 00:00 on each request's date. Requests with no purchase by then are dropped."""
    require_columns(requests, ["customer_id", date_column], "requests")
    lookback_ticks = _lookback_ticks(lookback_days)
    request_count = requests.count()
    lines = prefilter_customers(ledger(transactions), requests, request_count)
    activity = materialize(customer_activity(lines), "activity")
    num_partitions = partition_count(
        activity.sparkSession, activity.count() * _DELTAS_PER_ACTIVITY + request_count
    )
    fixed_point_types = get_fixed_point_columns(activity, _AMOUNT_METRICS)
    activity = activity.repartition(num_partitions, "customer_id")

    request_keys = (
        requests.select("customer_id", col(date_column).alias("snapshot_date"))
        .dropna()
        .distinct()
    )
    request_keys = request_keys.repartition(num_partitions, "customer_id")
    totals = compute_daily_totals(
        _compute_deltas(activity, lookback_ticks, fixed_point_types)
    )
    matched_df = as_of_join(
        request_keys, totals, "snapshot_date", "day", "totals"
    ).where(col("totals").isNotNull())
    features = _finalize_features(
        matched_df.select("snapshot_date", "totals.*"),
        activity,
        lookback_ticks,
        fixed_point_types,
    )
    features = features.withColumnRenamed("snapshot_date", date_column)
    enriched_df = lookup_join(
        requests, features, ["customer_id", date_column], struct("*"), request_count
    )
    return enriched_df.where(col("first_purchase").isNotNull()).select(
        *requests.columns, *FEATURE_COLUMNS
    )


def _lookback_ticks(days: int | None) -> int:
    """Return the lookback in ticks. It includes its starting midnight, so it is a tick longer than a rolling window."""
    return 2 * (days if days and days > 0 else _ALL_HISTORY_DAYS) + 1


def _trailing_windows(lookback_ticks: int) -> list[tuple[str, int, tuple[str, ...]]]:
    """Return the name, length in ticks and metrics of each trailing window."""
    rolling_windows = [
        (f"last_{days}d", 2 * days, ("revenue", "orders")) for days in ROLLING_DAYS
    ]
    return [
        ("lookback", lookback_ticks, ("orders", *BASKET_MEANS.values())),
        *rolling_windows,
    ]


def _window_ticks_by_total(metric: str, lookback_ticks: int) -> dict[str, int]:
    """Map each total column of an activity metric to its window length in ticks."""
    trailing_ticks = {
        f"{metric}_{name}": length
        for name, length, metrics in _trailing_windows(lookback_ticks)
        if metric in metrics
    }
    return {f"total_{metric}": _lookback_ticks(None), **trailing_ticks}


def _floating_point_metrics(activity: DataFrame) -> list[str]:
    return [metric for metric in _AMOUNT_METRICS if not is_exact_type(activity, metric)]


def _compute_deltas(
    activity: DataFrame,
    lookback_ticks: int,
    fixed_point_types: Mapping[str, DecimalType],
) -> DataFrame:
    """Compute the deltas that add activity to the lifetime and window totals and later expire it from each window.

    Amounts in ``fixed_point_types`` are held as integer units from here until ``_finalize_features``.
    """
    activity = activity.withColumns(
        {
            metric: decimal_part(col(metric))
            for metric in _floating_point_metrics(activity)
        }
    )
    activity = activity.withColumns(
        {
            metric: to_units(col(metric), dtype)
            for metric, dtype in fixed_point_types.items()
        }
    )
    tick = col("tick")
    earlier_tick = col("earlier_tick")
    entry_deltas = {
        "first_purchase": col("first_order"),
        "last_purchase": col("last_line"),
        "total_orders": when(earlier_tick.isNull(), col("orders")),
        "total_revenue": col("revenue"),
        "total_items": col("items"),
        "unique_skus": col("new_products"),
    }
    steps = [(tick, entry_deltas)]
    for window, length, metrics in _trailing_windows(lookback_ticks):
        # To avoid double counting, defer an invoice that is still in the window until its earlier tick expires.
        deferred_tick = when(earlier_tick + length > tick, earlier_tick + length)
        deferred_deltas, expiry_deltas = {}, {}
        for metric in metrics:
            name, value = f"{metric}_{window}", col(metric)
            entry_deltas[name], expiry_deltas[name] = value, -value
            if metric in _DISTINCT_COUNT_METRICS:
                entry_deltas[name], deferred_deltas[name] = (
                    when(deferred_tick.isNull(), value),
                    value,
                )
        steps += [(deferred_tick, deferred_deltas), (tick + length, expiry_deltas)]

    def build_delta_column(name: str) -> Column:
        cases = (
            when(col("step") == index, deltas[name])
            for index, (_, deltas) in enumerate(steps)
            if name in deltas
        )
        return coalesce(*cases).alias(name)

    exploded_df = activity.select(
        "*",
        posexplode(array(*(step_tick for step_tick, _ in steps))).alias("step", "at"),
    )
    day = next_midnight(col("at")).alias("day")
    return exploded_df.where(col("at").isNotNull()).select(
        "customer_id", *map(build_delta_column, entry_deltas), day
    )


def _with_remainders(
    totals: DataFrame, activity: DataFrame, lookback_ticks: int
) -> DataFrame:
    """Add back the remainders lost when converting floating-point metrics to decimal. Subtracting them on expiry
    would be inexact, and they are rare, so they are collected per customer and summed separately for each window.
    """
    float_metrics = _floating_point_metrics(activity)
    if not float_metrics:
        return totals
    remainders = activity.withColumns(
        {name: remainder(col(name)) for name in float_metrics}
    ).dropna("all", subset=float_metrics)
    customer_remainders = remainders.groupBy("customer_id").agg(
        sort_array(collect_list(struct("tick", *float_metrics))).alias("rests")
    )

    def add_remainder(name: str, metric: str, length: int) -> Column:
        snapshot_tick = midnight_tick(col("snapshot_date"))
        window_remainders = F.filter(
            "rests",
            lambda entry: (snapshot_tick - entry["tick"]).between(0, length - 1),
        )
        remainder_sum = aggregate(
            window_remainders[metric],
            lit(0.0),
            lambda acc, amount: acc + zero_if_null(amount),
        )
        return zero_if_null(col(name).cast("double")) + zero_if_null(remainder_sum)

    corrected_totals = {
        name: add_remainder(name, metric, length)
        for metric in float_metrics
        for name, length in _window_ticks_by_total(metric, lookback_ticks).items()
    }
    return totals.join(customer_remainders, "customer_id", "left").withColumns(
        corrected_totals
    )


def _finalize_features(
    totals: DataFrame,
    activity: DataFrame,
    lookback_ticks: int,
    fixed_point_types: Mapping[str, DecimalType],
) -> DataFrame:
    order_count = col("orders_lookback")
    amounts = {
        name: from_units(
            col(name),
            DecimalType(min(dtype.precision + _TOTAL_DIGITS, 38), dtype.scale),
        )
        for metric, dtype in fixed_point_types.items()
        for name in _window_ticks_by_total(metric, lookback_ticks)
    }
    totals = with_cadence(totals, activity, lookback_ticks, order_count).withColumns(
        amounts
    )
    means = {
        name: ratio(f"{metric}_lookback", order_count)
        for name, metric in BASKET_MEANS.items()
    }
    features = with_recency_and_tenure(
        _with_remainders(totals, activity, lookback_ticks)
    ).withColumns(means)
    return features.select(*SNAPSHOT_KEY, *FEATURE_COLUMNS)
