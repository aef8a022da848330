"""Sales totals and rankings for many saved report views at once.

A view has a ``view_id``, a sales period (``period_start`` through ``period_end``, null meaning unbounded) and a
``top_n``. The period boundaries split the calendar into disjoint *intervals* (the ``stretch`` column), which each
view covers either fully or not at all. Sales are pre-aggregated per interval to avoid replicating invoice lines for
every view that covers them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from holdfast.functions.dates import DateLike, as_date
from holdfast.kpis.selection import ALL_TIME, Period
from holdfast.limits import broadcast_if_small, shuffle_partitions
from holdfast.operators.cleaning import ledger, sum_revenue
from holdfast.operators.dimensions import build_product_dimension
from holdfast.sources.workspace import materialize, create_local_df

DEFAULT_TOP_N = 10

# Sentinel day numbers outside the valid date range, used for an unbounded start or end.
_DAWN, _DUSK = -(2.0**32), 2.0**32
# For rank limits up to this threshold, Spark prunes rows beyond the limit before the window shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def create_single_view(
    spark: SparkSession,
    period: Period = ALL_TIME,
    snapshot: DateLike | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Create a single-row views DataFrame from the given selection."""
    dates = [
        as_date(day) if day else None for day in (period.start, period.end, snapshot)
    ]
    schema = "view_id long, period_start date, period_end date, snapshot_date date, top_n int"
    return create_local_df(spark, [(1, *dates, top_n)], schema)


def sales_by_view(
    transactions: DataFrame, views: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return revenue and distinct invoice count for each view and group that has sales.

    An invoice that spans several intervals is counted once, in the first that the view covers.
    """
    intervals = DateIntervals(views)
    interval_totals = (
        intervals.assign(intervals.period.sales(ledger(transactions)))
        .groupBy(*by, "invoice_no", "stretch")
        .agg(sum_revenue(transactions).alias("amount"))
        .withColumn(
            "seen_in",
            lag("stretch", 1, -1).over(
                Window.partitionBy(*by, "invoice_no").orderBy("stretch")
            ),
        )
        .groupBy(*by, "stretch", "seen_in")
        .agg(
            sum_revenue(transactions, "amount").alias("amount"),
            count("*").alias("orders"),
        )
    )
    deduplicated_orders = when(col("seen_in") < col("first_stretch"), col("orders"))
    return (
        intervals.to_views(interval_totals)
        .groupBy("view_id", "top_n", *by)
        .agg(
            sum_revenue(transactions, "amount").alias("revenue"),
            F.sum(deduplicated_orders).alias("order_count"),
        )
    )


def top_countries(transactions: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's ``top_n`` countries by dense revenue rank; ties can produce more than ``top_n`` rows."""
    ranked = _top_n_by_revenue(sales_by_view(transactions, views, ["country"]), views)
    return ranked.select("view_id", "country", "revenue", "order_count", "revenue_rank")


def top_products(transactions: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's ``top_n`` products by dense revenue rank, with a description where it is unambiguous."""
    intervals = DateIntervals(views)
    lines = intervals.assign(
        intervals.period.sales(ledger(transactions)).where(
            col("stock_code").isNotNull()
        )
    )
    interval_totals = lines.groupBy("stock_code", "stretch").agg(
        sum_revenue(transactions).alias("amount")
    )
    by_view = intervals.to_views(interval_totals).groupBy(
        "view_id", "top_n", "stock_code"
    )
    ranked = _top_n_by_revenue(
        by_view.agg(sum_revenue(transactions, "amount").alias("revenue")), views
    )
    top_n_products = materialize(ranked, "top_products")
    top_product_lines = transactions.join(
        broadcast_if_small(top_n_products, top_n_products.count()), "stock_code", "semi"
    )
    with_descriptions = top_n_products.join(
        build_product_dimension(top_product_lines), "stock_code"
    )
    return with_descriptions.select(
        "view_id", "stock_code", "description", "revenue", "revenue_rank"
    )


class DateIntervals:
    """Disjoint date intervals, split at each view's start and the day after its end (at most one split per day).

    ``period`` spans the earliest start to the latest end, as a filter that can be pushed down to the file scan.
    """

    def __init__(self, views: DataFrame):
        self._views = views.select(
            "view_id",
            coalesce("top_n", lit(DEFAULT_TOP_N)).alias("top_n"),
            coalesce(_to_day_number("period_start"), lit(_DAWN)).alias("first_day"),
            coalesce(_to_day_number("period_end"), lit(_DUSK)).alias("last_day"),
        ).where(col("first_day") <= col("last_day"))
        self._view_count, starts, stops = self._views.agg(
            count("*"), collect_set("first_day"), collect_set(col("last_day") + 1)
        ).first()
        self._cuts = sorted({float("-inf"), _DAWN, *starts, *stops, float("inf")})
        self.period = Period(
            _from_day_number(min(starts, default=_DAWN)),
            _from_day_number(max(stops, default=_DUSK) - 1),
        )

    def assign(self, lines: DataFrame) -> DataFrame:
        """Add a ``stretch`` column with the index of the interval containing each line's invoice date."""
        return self._locate(
            lines.withColumn("day", _to_day_number("invoice_date")), "day", "stretch"
        )

    def to_views(self, totals: DataFrame) -> DataFrame:
        """Join each interval's rows to every view that covers the interval."""
        view_bounds = self._locate(
            self._locate(self._views, "first_day", "first_stretch"),
            "last_day",
            "last_stretch",
        )
        view_intervals = view_bounds.select(
            "view_id",
            "top_n",
            "first_stretch",
            explode(sequence("first_stretch", "last_stretch")).alias("stretch"),
        )
        return totals.join(
            broadcast_if_small(view_intervals, self._view_count * len(self._cuts)),
            "stretch",
        )

    def _locate(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        bucketed = Bucketizer(
            splits=self._cuts, inputCol=input_col, outputCol=output_col
        ).transform(df)
        return bucketed.withColumn(output_col, col(output_col).cast("int"))


def _to_day_number(col_name: str) -> Column:
    return unix_date(col(col_name).cast("date")).cast("double")


def _from_day_number(day_number: float) -> date | None:
    ordinal = date(1970, 1, 1).toordinal() + int(day_number)
    return date.fromordinal(ordinal) if 1 <= ordinal <= date.max.toordinal() else None


def _top_n_by_revenue(totals: DataFrame, views: DataFrame) -> DataFrame:
    """Return the rows whose dense revenue rank is within their view's ``top_n``.

    Each task first prunes to the largest ``top_n``, so only candidate rows are shuffled for the final per-view ranking.
    """
    spark = totals.sparkSession
    max_top_n = views.agg(F.max(coalesce("top_n", lit(DEFAULT_TOP_N)))).first()[0] or 0

    def filter_top_ranks(df: DataFrame, *partition_cols: Column) -> DataFrame:
        rank = dense_rank().over(
            Window.partitionBy("view_id", *partition_cols).orderBy(desc("revenue"))
        )
        return df.withColumn("revenue_rank", rank).where(
            col("revenue_rank") <= max_top_n
        )

    if max_top_n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        totals = filter_top_ranks(
            totals, pmod(F.hash(*totals.columns), lit(shuffle_partitions(spark)))
        )
    return filter_top_ranks(totals).where(col("revenue_rank") <= col("top_n"))
