"""Summary statistics that jobs report for their output tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from holdfast.functions.dates import month_start
from holdfast.sources.schema import first_existing_column


def summarize_table(df: DataFrame, stored: bool = False) -> DataFrame:
    """Summarize a stage table in one row: row, customer and month counts, last date, and label coverage if labeled."""
    day = first_existing_column(df, "snapshot_date", "invoice_date").cast("date")
    labeled_count = (
        count("churn_label") if "churn_label" in df.columns else lit(None).cast("long")
    )
    aggregates = [
        count_distinct(month_start(day)).alias("month_count"),
        F.max(day).alias("last_date"),
        labeled_count.alias("labeled_rows"),
        (count("*") - labeled_count).alias("unobservable_rows"),
    ]
    return compute_table_counts(df, aggregates, stored)


def compute_table_counts(
    df: DataFrame, aggregates: Sequence[Column], stored: bool
) -> DataFrame:
    """Return one row with ``row_count``, ``customer_count`` and the given aggregates.

    With two distinct counts in one aggregation, Spark expands every row into three. A table ``stored`` in a columnar
    format is cheaper to scan twice, so its customers are counted separately.
    """
    row_count = count("*").alias("row_count")
    customer_count = count_distinct("customer_id").alias("customer_count")
    single_pass_df = df.agg(row_count, customer_count, *aggregates)
    if not stored:
        return single_pass_df
    two_pass_df = union_by_name(
        [df.agg(row_count, *aggregates), df.agg(customer_count)]
    )
    return two_pass_df.agg(
        *(F.max(name).alias(name) for name in single_pass_df.columns)
    )


def summarize_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``summarize_table`` to each table, returning one row per ``stage``."""
    return union_by_name(
        summarize_table(df).select(lit(name).alias("stage"), "*")
        for name, df in stages.items()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
