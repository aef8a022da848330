"""Pre-aggregation of invoice lines into *activity*: additive metrics used to compute features for any time window.

There is one row per customer, ``tick`` (see ``functions.dates``) and ``earlier_tick``, so a customer's row count is
bounded by the date range, regardless of their line count. ``earlier_tick`` is the previous tick of the same invoice, or
of the same product on that invoice. It keeps distinct counts exact: an occurrence is counted in a window only if the
previous occurrence falls outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    posexplode,
    sort_array,
    when,
)

from holdfast.functions.arithmetic import zero_if_null, get_sum_function
from holdfast.functions.dates import tick
from holdfast.operators.joins import CustomerSkewStats


def customer_activity(lines: DataFrame) -> DataFrame:
    """Aggregate ``ledger`` lines into activity rows.

    Lines of non-skewed customers are shuffled once. Skewed customers, who are too large for one task, take several
    shuffles, each with map-side aggregation and a finer-grained key than the customer.
    """
    skew_stats = CustomerSkewStats.of(lines)
    activity = _aggregate_activity(
        _aggregate_orders_and_products(_with_tick(skew_stats.gather_light(lines)))
    )
    if not skew_stats.heavy:
        return activity
    skewed_lines = _with_tick(lines.where(skew_stats.is_heavy))
    return activity.unionByName(
        _aggregate_activity(
            _aggregate_orders(skewed_lines).unionByName(
                _aggregate_products(skewed_lines), allowMissingColumns=True
            )
        )
    )


def _with_tick(lines: DataFrame) -> DataFrame:
    return lines.withColumn("tick", tick(col("invoice_date")))


def _aggregate_activity(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy("customer_id", "tick", "earlier_tick").agg(
        F.min("first_line").alias("first_order"),
        F.max("first_line").alias("last_order"),
        F.max("last_line").alias("last_line"),
        count("first_line").alias("orders"),
        get_sum_function(partial_aggs, "revenue")("revenue").alias("revenue"),
        F.sum("items").alias("items"),
        zero_if_null(F.sum("products")).alias("products"),
        zero_if_null(F.sum("new_products")).alias("new_products"),
    )


def _line_aggregates(lines: DataFrame) -> list[Column]:
    return [
        F.min("invoice_date").alias("first_line"),
        F.max("invoice_date").alias("last_line"),
        get_sum_function(lines, "total_price")("total_price").alias("revenue"),
        F.sum("quantity").alias("items"),
    ]


def _aggregate_orders_and_products(lines: DataFrame) -> DataFrame:
    """Combine ``_aggregate_orders`` and ``_aggregate_products`` in one pass over lines partitioned by customer."""
    product_counts = (
        count_if("listed").alias("products"),
        count_if("new").alias("new_products"),
    )
    grouped = _flag_product_occurrences(lines).groupBy(
        "customer_id", "invoice_no", "tick", "listed_before"
    )
    invoice_window = Window.partitionBy("customer_id", "invoice_no").orderBy("tick")
    is_first_in_tick = ~lag("tick").over(invoice_window).eqNullSafe(col("tick"))
    partial_aggs = grouped.agg(*_line_aggregates(lines), *product_counts).withColumns(
        {
            "ordered_before": F.max("tick").over(
                invoice_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "first_line": when(
                is_first_in_tick,
                F.min("first_line").over(invoice_window.rangeBetween(0, 0)),
            ),
        }
    )
    # Each metric is keyed by its own earlier_tick. For an invoice with a single tick, all three keys are null.
    prev_order_tick = col("ordered_before")
    prev_product_tick = col("listed_before")
    null_tick = lit(None)
    metric_keys = dict.fromkeys(
        ("first_line", "last_line", "revenue", "items"), prev_order_tick
    )
    metric_keys |= {"products": prev_product_tick, "new_products": null_tick}
    product_keys = [
        when(col(name) > 0, metric_keys[name]).otherwise(prev_order_tick)
        for name in ("products", "new_products")
    ]
    exploded = partial_aggs.withColumn(
        "earlier_tick", explode(array_distinct(array(prev_order_tick, *product_keys)))
    )
    earlier_tick = col("earlier_tick")
    return exploded.withColumns(
        {
            name: when(earlier_tick.eqNullSafe(key), col(name))
            for name, key in metric_keys.items()
        }
    )


def _flag_product_occurrences(lines: DataFrame) -> DataFrame:
    """Flag one line as ``listed`` per invoice, product and tick, and one as ``new`` at each product's first tick."""
    if "stock_code" not in lines.columns:
        return lines.withColumns(
            {
                "listed": lit(True),
                "new": lit(True),
                "listed_before": lit(None).cast("int"),
            }
        )
    current_tick = col("tick")
    has_stock_code = col("stock_code").isNotNull()
    product_window = Window.partitionBy("customer_id", "stock_code").orderBy(
        "invoice_no", "tick"
    )
    prev_tick = when(
        lag("invoice_no").over(product_window) == col("invoice_no"),
        lag("tick").over(product_window),
    )
    first_tick = F.min("tick").over(
        product_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    min_preceding_tick = F.min("tick").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = lines.withColumns(
        {
            "before": prev_tick,
            "new": has_stock_code
            & (current_tick == first_tick)
            & ~current_tick.eqNullSafe(min_preceding_tick),
        }
    )
    is_first_in_tick = has_stock_code & ~current_tick.eqNullSafe(col("before"))
    return flagged.withColumns(
        {
            "listed": is_first_in_tick,
            "listed_before": when(is_first_in_tick, col("before")),
        }
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer, invoice and tick."""
    return (
        lines.groupBy("customer_id", "invoice_no", "tick")
        .agg(*_line_aggregates(lines))
        .withColumn(
            "earlier_tick",
            lag("tick").over(
                Window.partitionBy("customer_id", "invoice_no").orderBy("tick")
            ),
        )
        .drop("invoice_no")
    )


def _aggregate_products(lines: DataFrame) -> DataFrame:
    """Return one row per invoice, product and tick, plus one for each customer's first purchase of a product.

    Both come from one shuffle of the lines. Without a ``stock_code`` column, every line counts as a new product.
    """
    product_count = lit(1).alias("products")
    new_product_count = lit(1).alias("new_products")
    if "stock_code" not in lines.columns:
        return lines.select("customer_id", "tick", product_count, new_product_count)
    product_ticks = (
        lines.where(col("stock_code").isNotNull())
        .groupBy("customer_id", "invoice_no", "stock_code")
        .agg(sort_array(collect_set("tick")).alias("ticks"))
    )
    occurrences = product_ticks.select(
        "customer_id", "ticks", posexplode("ticks").alias("position", "tick")
    ).select(
        "customer_id",
        "tick",
        get("ticks", col("position") - 1).alias("earlier_tick"),
        product_count,
    )
    first_purchases = product_ticks.groupBy("customer_id", "stock_code").agg(
        F.min(col("ticks")[0]).alias("tick"), new_product_count
    )
    return occurrences.unionByName(
        first_purchases.drop("stock_code"), allowMissingColumns=True
    )
