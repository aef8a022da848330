"""Customer-level profiles as of a selected date.

A profile is computed at the *effective date*: the customer's latest scored snapshot on or before the selected date,
or the selected date if there is none. Unlike model features, a profile includes all purchases made on that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    last_day,
    lit,
    struct,
    to_date,
    when,
)

from holdfast.functions.arithmetic import zero_if_null, ratio
from holdfast.functions.dates import DateLike, as_date, month_start
from holdfast.functions.formats import (
    format_long_date,
    percent,
    concat_text,
    format_short_date,
    whole_money,
)
from holdfast.operators.cleaning import ledger, sum_revenue
from holdfast.operators.joins import (
    CustomerSkewStats,
    as_of_join,
    prefilter_customers,
    salted_left_join,
)
from holdfast.operators.lifetime import compute_lifetime_deltas
from holdfast.operators.skew import lookup_join
from holdfast.operators.snapshots import latest_snapshot
from holdfast.operators.totals import compute_daily_totals
from holdfast.sources.schema import SNAPSHOT_KEY, first_existing_column, require_columns
from holdfast.sources.workspace import materialize

# Profile status messages, in order of precedence.
STATUS_NOT_ACTIVE_YET = (
    "Customer not active yet at this snapshot (no purchases on/before effective date)."
)
STATUS_NOT_SCORED = (
    "No churn score available for this customer at the effective snapshot date."
)
STATUS_EARLIER_SNAPSHOT = (
    "No record for selected date → showing nearest available snapshot."
)
STATUS_COMPLETE = "✅ OK — Data available at snapshot"

_NOT_AVAILABLE = "N/A"


def customer_360(
    transactions: DataFrame, scores: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return purchase metrics and churn risk for each request with a non-null ``customer_id``.

    A null ``selected_date`` defaults to the latest snapshot. The churn flag is populated only when the score's date
    matches the selected date, because a stale flag is not actionable.
    """
    require_columns(requests, ["customer_id", "selected_date"], "requests")
    as_of = coalesce("selected_date", _resolve_selected_date(scores, None))
    valid_requests = (
        requests.where(col("customer_id").isNotNull())
        .withColumn("as_of", as_of)
        .drop("selected_date")
    )
    request_count = valid_requests.count()

    score_rows = prefilter_customers(scores, valid_requests, request_count).select(
        *SNAPSHOT_KEY,
        "churn_probability",
        "expected_loss",
        "churn_flag",
        "risk_bucket",
        first_existing_column(scores, "segment").alias("segment"),
    )
    scored = as_of_join(
        valid_requests.select("customer_id", "as_of").distinct(),
        score_rows,
        "as_of",
        "snapshot_date",
        "score",
    )
    with_effective_date = scored.withColumn(
        "effective_date", coalesce("score.snapshot_date", "as_of")
    )
    lines = prefilter_customers(ledger(transactions), valid_requests, request_count)
    totals = compute_daily_totals(compute_lifetime_deltas(lines, counts_from=to_date))
    profiles = as_of_join(
        with_effective_date, totals, "effective_date", "day", "bought"
    )

    flag = when(col("score.snapshot_date") == col("as_of"), col("score.churn_flag"))
    flag_text = (
        when(flag == 1, "Churn Flagged")
        .when(flag == 0, "Not Flagged")
        .otherwise(_NOT_AVAILABLE)
    )
    request_key = struct("customer_id", "as_of").alias("request")
    profile_lookup = profiles.select(
        request_key,
        "effective_date",
        col("bought_starts").alias("first_purchase_date"),
        col("bought").isNotNull().cast("int").alias("has_history"),
        col("bought.day").alias("last_purchase_date"),
        zero_if_null("bought.total_orders").alias("order_count"),
        col("bought.total_revenue").alias("revenue"),
        col("bought.total_items").alias("units"),
        ratio("bought.total_revenue", "bought.total_orders").alias("aov"),
        col("score").isNotNull().cast("int").alias("has_score"),
        "score.churn_probability",
        "score.expected_loss",
        flag.alias("churn_flag"),
        flag_text.alias("churn_status"),
        "score.segment",
        "score.risk_bucket",
    )
    return lookup_join(
        valid_requests.select("*", request_key),
        profile_lookup,
        ["request"],
        struct("*"),
        request_count,
    ).drop("request")


def customer_profiles(
    transactions: DataFrame,
    scores: DataFrame,
    selected: DateLike | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return ``customer_360`` as of one date for ``customers``, defaulting to everyone with a purchase or a score."""
    if customers is None:
        customers = (
            ledger(transactions)
            .select("customer_id")
            .union(scores.select("customer_id"))
        )
    requests = (
        customers.select("customer_id")
        .distinct()
        .withColumn("selected_date", _resolve_selected_date(scores, selected))
    )
    return customer_360(
        transactions, scores, materialize(requests.dropna(), "requests")
    )


def with_status_and_summary(profiles: DataFrame) -> DataFrame:
    """Add a data ``status`` and a one-line ``summary`` to the rows of ``customer_360``."""
    has_no_history = col("has_history") == 0
    status = (
        when(has_no_history, STATUS_NOT_ACTIVE_YET)
        .when(col("has_score") == 0, STATUS_NOT_SCORED)
        .when(col("effective_date") < col("as_of"), STATUS_EARLIER_SNAPSHOT)
        .otherwise(STATUS_COMPLETE)
    )
    customer_label = concat_text("Customer ", col("customer_id"))
    date_text = format_short_date(col("effective_date"))
    fields = {
        "Snapshot": date_text,
        "Segment": coalesce("segment", lit(_NOT_AVAILABLE)),
        "Risk": coalesce("risk_bucket", lit(_NOT_AVAILABLE)),
        "Churn Prob": percent(col("churn_probability")),
        "Exp. Loss": whole_money(col("expected_loss")),
        "Last Purchase": format_long_date(col("last_purchase_date")),
    }
    summary = concat_ws(
        " | ",
        customer_label,
        *(concat_text(f"{label}: ", value) for label, value in fields.items()),
    )
    fallback_summary = concat_text(
        customer_label,
        " has no purchases on/before the effective snapshot date (",
        date_text,
        ").",
    )
    return profiles.withColumns(
        {
            "status": status,
            "summary": when(has_no_history, fallback_summary).otherwise(summary),
        }
    )


def customer_revenue_trend(
    transactions: DataFrame,
    scores: DataFrame,
    selected: DateLike | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return monthly revenue per customer, optionally filtered to ``customers``.

    Only months that have purchases and end on or before the customer's effective date are included.
    """
    selected_date = _resolve_selected_date(scores, selected)
    monthly_revenue = (
        _get_lines_as_of(transactions, selected_date, customers)
        .groupBy("customer_id", month_start(col("invoice_date")).alias("month_start"))
        .agg(sum_revenue(transactions).alias("revenue"))
        .join(_get_last_scored_dates(scores, selected_date), "customer_id", "left")
        .select(
            "customer_id",
            "month_start",
            coalesce("last_scored", selected_date).alias("effective_date"),
            "revenue",
        )
        .where(last_day("month_start") <= col("effective_date"))
    )
    return _filter_customers(monthly_revenue, customers)


def customer_products(
    transactions: DataFrame,
    scores: DataFrame,
    selected: DateLike | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return units, revenue and last purchase per customer and product, as of the customer's effective date."""
    selected_date = _resolve_selected_date(scores, selected)
    lines = _get_lines_as_of(transactions, selected_date, customers)
    lines = lines.withColumn("stock_code", first_existing_column(lines, "stock_code"))
    skew_stats = CustomerSkewStats.of(lines)

    def aggregate_products(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("effective_date", coalesce("last_scored", selected_date))
            .where(col("invoice_date").cast("date") <= col("effective_date"))
            .groupBy("customer_id", "stock_code", "effective_date")
            .agg(
                F.max("invoice_date").alias("last_purchase"),
                F.sum("quantity").alias("units"),
                sum_revenue(transactions).alias("revenue"),
            )
        )

    # Co-partition all three tables so that the join, aggregation and customer filter share one shuffle.
    last_scored = _get_last_scored_dates(
        skew_stats.gather_light(scores), selected_date
    ).hint("shuffle_hash")
    non_skewed_totals = aggregate_products(
        skew_stats.gather_light(lines).join(last_scored, "customer_id", "left")
    )
    non_skewed_totals = _filter_customers(
        non_skewed_totals,
        None if customers is None else skew_stats.gather_light(customers),
    )
    if not skew_stats.heavy:
        return non_skewed_totals
    salt_by = struct("invoice_no", "stock_code", "invoice_date")
    last_scored = _get_last_scored_dates(
        scores.where(skew_stats.is_heavy), selected_date
    )
    skewed_totals = aggregate_products(
        salted_left_join(
            lines.where(skew_stats.is_heavy), last_scored, skew_stats.heavy, salt_by
        )
    )
    return non_skewed_totals.unionByName(_filter_customers(skewed_totals, customers))


def _resolve_selected_date(scores: DataFrame, selected: DateLike | None) -> Column:
    return lit(
        as_date(selected, "selected date") if selected else latest_snapshot(scores)
    ).cast("date")


def _get_lines_as_of(
    transactions: DataFrame, as_of: Column, customers: DataFrame | None
) -> DataFrame:
    lines = ledger(transactions).where(col("invoice_date").cast("date") <= as_of)
    return (
        lines
        if customers is None
        else prefilter_customers(lines, customers, customers.count())
    )


def _filter_customers(df: DataFrame, customers: DataFrame | None) -> DataFrame:
    return (
        df
        if customers is None
        else df.join(customers.select("customer_id").distinct(), "customer_id", "semi")
    )


def _get_last_scored_dates(scores: DataFrame, as_of: Column) -> DataFrame:
    scores_as_of = scores.where(col("snapshot_date") <= as_of)
    return scores_as_of.groupBy("customer_id").agg(
        F.max("snapshot_date").alias("last_scored")
    )
