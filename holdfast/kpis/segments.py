"""Segment size and revenue, and customer transitions between segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, when

from holdfast.functions.arithmetic import ratio, get_sum_function
from holdfast.functions.dates import DateLike
from holdfast.functions.parsing import normalize_label
from holdfast.kpis.selection import select_snapshots
from holdfast.operators.snapshots import SnapshotDates


def with_normalized_segments(scores: DataFrame) -> DataFrame:
    """Normalize case and surrounding whitespace in manually entered segment names."""
    return scores.withColumn("segment", normalize_label(col("segment")))


def segment_mix(scores: DataFrame, snapshot: DateLike | None = None) -> DataFrame:
    """Return customer count, customer share, lifetime revenue and mean recency per snapshot and segment."""
    totals = (
        select_snapshots(scores, snapshot)
        .groupBy("snapshot_date", "segment")
        .agg(
            count("*").alias("customer_count"),
            get_sum_function(scores, "total_revenue")("total_revenue").alias("revenue"),
            avg("recency_days").alias("avg_recency_days"),
        )
    )
    share = _share_of_total("customer_count").alias("customer_share")
    return totals.select(
        "snapshot_date",
        "segment",
        "customer_count",
        share,
        "revenue",
        "avg_recency_days",
    )


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Break down each snapshot's customers and lifetime revenue by RFM segment."""
    totals = segments.groupBy("segment", "snapshot_date").agg(
        count("*").alias("customer_count"),
        get_sum_function(segments, "monetary")("monetary").alias("revenue"),
        avg("rfm_recency_days").alias("avg_recency_days"),
        avg("frequency").alias("avg_frequency"),
    )
    return totals.withColumns(
        {
            "customer_share": _share_of_total("customer_count"),
            "revenue_share": _share_of_total("revenue"),
        }
    )


def segment_switch_rate(scores: DataFrame) -> DataFrame:
    """Return the share of customers whose segment changed, among those who had one at the table's previous snapshot."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    segment_changed = ~col("segment").eqNullSafe(col("last_segment"))
    counts_by_last_seen = (
        scores.withColumn("last_seen", lag("snapshot_date").over(customer_window))
        .withColumn("last_segment", lag("segment").over(customer_window))
        .groupBy("snapshot_date", "last_seen")
        .agg(
            count("last_segment").alias("known"),
            count_if(col("last_segment").isNotNull() & segment_changed).alias(
                "changed"
            ),
        )
        .withColumn(
            "previous_snapshot", SnapshotDates.of(scores).before(col("snapshot_date"))
        )
    )

    def sum_if_in_previous_snapshot(col_name: str) -> Column:
        return F.sum(
            when(col("last_seen") == col("previous_snapshot"), col(col_name)).otherwise(
                0
            )
        )

    rate = ratio("switched_customers", "comparable_customers", otherwise=0)
    return (
        counts_by_last_seen.groupBy("snapshot_date", "previous_snapshot")
        .agg(
            sum_if_in_previous_snapshot("known").alias("comparable_customers"),
            sum_if_in_previous_snapshot("changed").alias("switched_customers"),
        )
        .withColumn("switch_rate", when(col("previous_snapshot").isNotNull(), rate))
    )


def segment_transitions(segments: DataFrame) -> DataFrame:
    """Return customer count and revenue per RFM segment transition at each month-end.

    ``from_segment`` is null for new customers.
    """
    previous_segment = lag("segment").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    return (
        segments.withColumn("from_segment", previous_segment)
        .groupBy("snapshot_date", "from_segment", col("segment").alias("to_segment"))
        .agg(
            count("*").alias("customer_count"),
            get_sum_function(segments, "monetary")("monetary").alias("revenue"),
        )
        .withColumn("from_share", _share_of_total("customer_count", "from_segment"))
    )


def _share_of_total(col_name: str, *partition_cols: str) -> Column:
    """Return each row's share of the total per snapshot and ``partition_cols``. Expects pre-aggregated input."""
    return ratio(
        col_name,
        F.sum(col_name).over(Window.partitionBy("snapshot_date", *partition_cols)),
    )
