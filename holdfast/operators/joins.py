"""Skew-resistant joins on the customer key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from holdfast.functions.arithmetic import zero_if_null
from holdfast.limits import (
    max_broadcast_rows,
    max_rows_per_task,
    partition_count,
    shuffle_partitions,
)

# A customer outside the top 1,000 by row count cannot hold more than 0.1% of the rows.
_MAX_SKEWED_CUSTOMERS = 1000


class CustomerSkewStats(NamedTuple):
    """A table's row count and its skewed (``heavy``) customers, which exceed the per-task row limit."""

    rows: int
    heavy: list

    @classmethod
    def of(cls, df: DataFrame) -> CustomerSkewStats:
        skewed_entry = when(
            col("count") > max_rows_per_task(df.sparkSession),
            struct("count", "customer_id"),
        )
        top_skewed = F.slice(
            sort_array(collect_list(skewed_entry), asc=False), 1, _MAX_SKEWED_CUSTOMERS
        )
        counts = df.groupBy("customer_id").count()
        return cls(
            *counts.agg(zero_if_null(F.sum("count")), top_skewed["customer_id"]).first()
        )

    @property
    def is_heavy(self) -> Column:
        return col("customer_id").isin(self.heavy)

    def gather_light(self, lines: DataFrame) -> DataFrame:
        """Return non-skewed customers' lines in bounded partitions, so per-customer work needs no further shuffle."""
        return lines.where(~self.is_heavy).repartition(
            partition_count(lines.sparkSession, self.rows), "customer_id"
        )


def prefilter_customers(
    df: DataFrame, customers: DataFrame, wanted_rows: int
) -> DataFrame:
    """Filter ``df`` to ``customers`` if they are few enough to broadcast; otherwise return it unchanged.

    Shuffling lines by customer just to filter them would be skewed, and cost more than aggregating them all.
    """
    if wanted_rows > max_broadcast_rows(df.sparkSession):
        return df
    return df.join(
        broadcast(customers.select("customer_id")), "customer_id", "left_semi"
    )


def find_skewed_customers(df: DataFrame) -> list:
    """Return the ids of customers that exceed the per-task row limit."""
    return CustomerSkewStats.of(df).heavy


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, skewed_ids: list, salt_by: Column
) -> DataFrame:
    """Left join on customer, salting ``skewed_ids`` to spread their rows across all shuffle partitions."""
    if not skewed_ids:
        return df.join(lookup_df, "customer_id", "left")
    num_salts = when(
        col("customer_id").isin(skewed_ids), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    return salted_df.join(replicated_df, ["customer_id", "_salt"], "left").drop("_salt")


def as_of_join(
    requests: DataFrame,
    history: DataFrame,
    request_date: str,
    history_date: str,
    name: str,
) -> DataFrame:
    """Join each request to the customer's latest history row on or before its date, as the struct column ``name``.

    ``<name>_starts`` is the date of the customer's first history row, even if it is after the request. Both sides
    must be unique on customer and date. They are unioned and sorted once, which avoids a many-to-many join.
    """
    request_rows = requests.select(
        "customer_id", col(request_date).alias("_date"), struct("*").alias("_request")
    )
    history_rows = history.select(
        "customer_id", col(history_date).alias("_date"), struct("*").alias(name)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("_date", isnull(name))
    running_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        request_rows.unionByName(history_rows, allowMissingColumns=True)
        .select(
            "_request",
            last(name, ignorenulls=True).over(running_window).alias(name),
            F.min(col(name)[history_date]).over(full_window).alias(f"{name}_starts"),
        )
        .where(col("_request").isNotNull())
        .select("_request.*", name, f"{name}_starts")
    )
