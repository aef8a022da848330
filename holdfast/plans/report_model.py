"""Build and validate the reporting star schema: three fact tables and four dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from holdfast.functions.arithmetic import zero_if_null
from holdfast.operators import dimensions
from holdfast.operators.campaigns import build_campaign_actions
from holdfast.operators.profiling import union_by_name
from holdfast.sources.tables import Table, load, write_table

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "stock_code",
    "dim_date": "calendar_date",
    "dim_snapshot": "snapshot_date",
}

# Maps each fact table to its date column and the dimension that column references.
FACT_DATES = {
    "fact_sales": ("invoice_date", "dim_date"),
    "fact_scores": ("snapshot_date", "dim_snapshot"),
    "fact_actions": ("snapshot_date", "dim_snapshot"),
}


def refresh_report_model(
    spark: SparkSession, transactions: Table, scores: Table, output_dir: str
) -> DataFrame:
    """Overwrite the seven tables under ``output_dir`` and return their ``check_report_model`` results."""
    sales_df = write_table(load(spark, transactions), f"{output_dir}/fact_sales")
    scores_df = write_table(load(spark, scores), f"{output_dir}/fact_scores")
    derived = {
        "fact_actions": build_campaign_actions(scores_df),
        "dim_customer": dimensions.build_customer_dimension(sales_df),
        "dim_product": dimensions.build_product_dimension(sales_df),
        "dim_date": dimensions.build_date_dimension(sales_df),
        "dim_snapshot": dimensions.build_snapshot_dimension(sales_df),
    }
    written = {
        name: write_table(df, f"{output_dir}/{name}") for name, df in derived.items()
    }
    return check_report_model(
        {"fact_sales": sales_df, "fact_scores": scores_df, **written}
    )


def check_report_model(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and orphaned rows per fact table. Raise ``ValueError`` on a duplicate dimension key."""
    keys_df = union_by_name(
        tables[name].select(
            lit(name).alias("table_name"), col(key).cast("string").alias("key")
        )
        for name, key in DIMENSION_KEYS.items()
    )
    if (
        duplicate := keys_df.groupBy("table_name", "key")
        .count()
        .where(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"{duplicate.table_name} holds the key {duplicate.key!r} more than once"
        )
    row_count = count("*").alias("row_count")
    dimension_counts = [
        tables[name].agg(lit(name).alias("table_name"), row_count)
        for name in DIMENSION_KEYS
    ]
    return union_by_name(
        [
            *(_check_referential_integrity(name, tables) for name in FACT_DATES),
            *dimension_counts,
        ]
    )


def _check_referential_integrity(
    fact_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count a fact table's rows, distinct customers and rows with an unmatched customer or date key.

    Rows are pre-aggregated by key before the join so that high-volume customers do not cause skew.
    """
    date_column, date_dimension = FACT_DATES[fact_name]
    match_dfs = []
    for dimension, key in (
        ("dim_customer", col("customer_id")),
        (date_dimension, col(date_column).cast("date")),
    ):
        dim_keys_df = tables[dimension].select(
            col(DIMENSION_KEYS[dimension]).alias("known")
        )
        key_counts_df = (
            tables[fact_name]
            .groupBy(key.alias("key"))
            .count()
            .join(dim_keys_df, col("key") == col("known"), "left")
        )
        match_dfs.append(
            key_counts_df.select(
                lit(dimension == "dim_customer").alias("by_customer"),
                col("key").isNotNull().alias("has_key"),
                col("known").isNull().alias("unknown"),
                "count",
            )
        )
    is_customer_key = col("by_customer")
    is_unmatched = col("unknown")
    row_count = col("count")
    return union_by_name(match_dfs).agg(
        lit(fact_name).alias("table_name"),
        zero_if_null(F.sum(when(is_customer_key, row_count))).alias("row_count"),
        count_if(is_customer_key & col("has_key")).alias("customer_count"),
        zero_if_null(F.sum(when(is_customer_key & is_unmatched, row_count))).alias(
            "unknown_customer_rows"
        ),
        zero_if_null(F.sum(when(~is_customer_key & is_unmatched, row_count))).alias(
            "unknown_date_rows"
        ),
    )
