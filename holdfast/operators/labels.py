"""Churn labels, based on whether a customer purchases again within a window after the snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    datediff,
    explode,
    lit,
    when,
)

from holdfast.functions.arithmetic import ratio
from holdfast.operators.calendars import SalesDateRange
from holdfast.sources.schema import LINE_KEY, SNAPSHOT_KEY, require_columns
from holdfast.sources.workspace import materialize

DEFAULT_WINDOW_DAYS = 90


@dataclass(frozen=True)
class PurchaseDays:
    """Distinct purchase dates per customer, collected in one pass for labeling. The date range bounds array size."""

    by_customer: DataFrame
    span: SalesDateRange

    @classmethod
    def of(cls, transactions: DataFrame) -> PurchaseDays:
        require_columns(transactions, LINE_KEY, "transactions")
        day = col("invoice_date").cast("date").alias("day")
        purchase_days = (
            transactions.dropna(subset=LINE_KEY)
            .select("customer_id", day)
            .distinct()
            .groupBy("customer_id")
            .agg(
                collect_list("day").alias("_days"),
                F.min("day").alias("first"),
                F.max("day").alias("last"),
            )
        )
        materialized_df = materialize(purchase_days, "purchase_days")
        return cls(
            materialized_df.select("customer_id", "_days"),
            SalesDateRange.between(materialized_df, "first", "last"),
        )

    def is_observable(self, window_days: Column | int = DEFAULT_WINDOW_DAYS) -> Column:
        """Return whether the data reaches the end of a row's label window."""
        return self.span.covers_days_after(col("snapshot_date"), window_days)

    def label(
        self, snapshots: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
    ) -> DataFrame:
        other_columns = [name for name in snapshots.columns if name != "churn_label"]
        return self.with_next_purchase(snapshots).select(
            *other_columns, self.churned(window_days).alias("churn_label")
        )

    def with_next_purchase(self, snapshots: DataFrame) -> DataFrame:
        require_columns(snapshots, SNAPSHOT_KEY, "snapshots")
        next_purchase = array_min(
            F.filter("_days", lambda day: day > col("snapshot_date"))
        )
        joined_df = snapshots.join(self.by_customer, "customer_id", "left")
        return joined_df.withColumn(
            "days_to_next_purchase", datediff(next_purchase, "snapshot_date")
        )

    def churned(self, window_days: Column | int) -> Column:
        """Return the churn label expression for the output of ``with_next_purchase``."""
        label = when(col("days_to_next_purchase") <= window_days, 0).otherwise(1)
        return when(self.is_observable(window_days), label)


def with_churn_labels(
    snapshots: DataFrame,
    transactions: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Add ``churn_label`` to rows keyed by customer and snapshot date, which need not be a month-end.

    The label is 1 if there is no purchase 1 to ``window_days`` days after the snapshot, else 0. It is null for all
    customers if that window extends past the data, since labeling only observed buyers would bias the churn rate.
    """
    return PurchaseDays.of(transactions).label(snapshots, window_days)


def filter_active_customers(
    snapshots: DataFrame, activity_column: str = "total_orders"
) -> DataFrame:
    """Keep rows with a positive order count. Use ``orders_last_90d`` to exclude long-inactive customers."""
    require_columns(snapshots, [activity_column], "snapshots")
    return snapshots.where(col(activity_column) > 0)


def compute_churn_rates_by_window(
    snapshots: DataFrame, transactions: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute customer count, churned count and churn rate per snapshot and window length in one pass."""
    purchase_days = PurchaseDays.of(transactions)
    label = purchase_days.churned(col("window_days"))
    return (
        purchase_days.with_next_purchase(snapshots)
        .withColumn("window_days", explode(lit(list(windows))))
        .groupBy("snapshot_date", "window_days")
        .agg(count("*").alias("customer_count"), F.sum(label).alias("churned_count"))
        .withColumn("churn_rate", ratio("churned_count", "customer_count"))
    )
