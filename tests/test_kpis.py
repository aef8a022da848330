"""Tests for KPI parameters. Results with default arguments are compared against SQL in ``test_queries``."""

import math
from collections import defaultdict

import pytest

from holdfast.kpis import (
    actions,
    customers,
    loyalty,
    risk,
    sales,
    segments,
    summary,
    views,
)
from holdfast.kpis.selection import LATEST, Period
from holdfast.operators.campaigns import build_campaign_actions
from holdfast.operators.decisions import compute_churn_decisions
from holdfast.queries import inputs
from holdfast.queries.risk import approx_median_risk
from holdfast.queries.sales import approx_sales_reach
from holdfast.sources.workspace import materialize
from tests.builders import day, create_df
from tests.comparison import assert_same_rows, collect_sorted_rows

JANUARY = day("2011-01-31")
FEBRUARY = day("2011-02-28")
APRIL = day("2011-04-30")


@pytest.fixture(scope="module")
def scores(spark):
    """Return a score history with no March snapshot and no February row for customer 2."""
    history_df = create_df(
        spark,
        "customer_id string, snapshot_date date, churn_probability double, total_revenue double, segment string, "
        "recency_days int",
        ("10", JANUARY, 0.2, 50.0, "Loyal", 0),
        ("2", JANUARY, 0.9, 50.0, "At Risk", 30),
        ("10", FEBRUARY, 0.5, 55.0, "Loyal", 27),
        ("10", APRIL, 0.8, 55.0, "Lost", 88),
        ("2", APRIL, 0.6, 50.0, "At Risk", 119),
        ("3", APRIL, 0.1, 120.0, None, 45),
    )
    return materialize(compute_churn_decisions(history_df), "scores")


def test_period_includes_entire_end_date(shop):
    assert collect_sorted_rows(
        sales.sales_kpis(shop, period=Period("2011-01-10", "2011-01-31"))
    ) == [(55, 3, 1, 55 / 3, 55.0)]
    assert collect_sorted_rows(
        sales.sales_kpis(shop, ["country"]), "country", "revenue"
    ) == [("France", 100), ("UK", 175)]
    assert collect_sorted_rows(
        sales.sales_kpis(shop, period=Period(end="2010-01-01"))
    ) == [(None, 0, 0, None, None)]


def test_monthly_growth_fills_missing_months_and_uses_data_before_period(shop):
    growth_df = sales.monthly_growth(shop, period=Period("2011-02-15", "2011-03-01"))
    assert collect_sorted_rows(
        growth_df,
        "month_start",
        "revenue",
        "revenue_pm",
        "revenue_mom",
        "orders_pm",
        "orders_ly",
    ) == [
        (day("2011-02-01"), None, 105, -1.0, 4, None),
        (day("2011-03-01"), 120, None, None, 0, None),
    ]


def test_period_filter_does_not_change_cohort_size(shop):
    retention_df = loyalty.cohort_retention(shop, Period(start="2011-04-01"))
    assert collect_sorted_rows(retention_df) == [
        (day("2011-01-01"), day("2011-05-01"), 4, 2, 1, 50, 0.5)
    ]


def test_trailing_metrics_for_single_anchor_date(shop):
    anchor_period = Period("2011-01-31", "2011-01-31")
    assert collect_sorted_rows(loyalty.repeat_rate(shop, period=anchor_period)) == [
        (JANUARY, 2, 1, 0.5)
    ]
    assert collect_sorted_rows(loyalty.repeat_rate(shop, 1, anchor_period)) == [
        (JANUARY, 1, 0, 0.0)
    ]
    assert collect_sorted_rows(loyalty.new_customers(shop, anchor_period)) == [
        (JANUARY, day("2010-02-01"), 2, 0)
    ]


def test_top_n_includes_ties_at_cutoff(spark, shop):
    view = views.create_single_view(spark, Period(end="2011-01-30"), top_n=1)
    assert collect_sorted_rows(
        views.top_countries(shop, view), "country", "revenue_rank"
    ) == [("France", 1), ("UK", 1)]
    assert collect_sorted_rows(
        views.top_products(shop, view), "description", "revenue"
    ) == [("Lamp", 50)]


def test_snapshot_filter_preserves_comparison_with_previous_snapshot(scores):
    columns = (
        "scored_customers",
        "median_probability",
        "revenue_at_risk",
        "revenue_at_risk_change",
    )
    assert collect_sorted_rows(risk.risk_kpis(scores, snapshot=LATEST), *columns) == [
        (3, 0.6, 105, 50)
    ]
    assert_same_rows(
        collect_sorted_rows(
            risk.risk_kpis(scores, ["segment"], APRIL), "segment", *columns
        ),
        [
            ("Lost", 1, 0.8, 55, 55),
            ("At Risk", 1, 0.6, 50, 50),
            (None, 1, 0.1, None, None),
        ],
    )
    assert collect_sorted_rows(segments.segment_mix(scores, FEBRUARY)) == [
        (FEBRUARY, "Loyal", 1, 1.0, 55, 27.0)
    ]


def test_segment_switch_rate_excludes_customers_missing_from_previous_snapshot(scores):
    assert collect_sorted_rows(segments.segment_switch_rate(scores)) == [
        (JANUARY, None, 0, 0, None),
        (FEBRUARY, JANUARY, 1, 0, 0.0),
        (APRIL, FEBRUARY, 1, 1, 1.0),
    ]


def test_action_coverage_with_only_flagged_actions(scores):
    coverage_df = actions.action_coverage(
        scores, build_campaign_actions(scores, only_flagged=True), ["all"], APRIL
    )
    assert collect_sorted_rows(coverage_df) == [
        (APRIL, "all", 3, 1, 1 / 3, 1, 2, 1, 0.5)
    ]


def test_rejects_unknown_action_modes(scores):
    with pytest.raises(ValueError, match="Action modes"):
        actions.priority_distribution(scores, ["most"])


def test_profiles_fall_back_to_nearest_score(spark, shop, scores):
    requests_df = create_df(
        spark,
        "lookup_id int, customer_id string, selected_date date",
        (1, "10", JANUARY),
        (2, "2", day("2011-03-10")),
        (3, "3", day("2011-03-31")),
        (4, "3", FEBRUARY),
        (5, None, None),
    )
    profiles = (
        customers.with_status_and_summary(
            customers.customer_360(shop, scores, requests_df)
        )
        .orderBy("lookup_id")
        .collect()
    )
    assert [
        (row.effective_date, row.revenue, row.churn_status) for row in profiles
    ] == [
        (JANUARY, 55, "Not Flagged"),
        (JANUARY, 50, "N/A"),
        (day("2011-03-31"), 120, "N/A"),
        (FEBRUARY, None, "N/A"),
    ]
    assert [row.status for row in profiles] == [
        "✅ OK — Data available at snapshot",
        "No record for selected date → showing nearest available snapshot.",
        "No churn score available for this customer at the effective snapshot date.",
        "Customer not active yet at this snapshot (no purchases on/before effective date).",
    ]
    assert profiles[3].first_purchase_date == day("2011-03-15")
    assert profiles[1].summary == (
        "Customer 2 | Snapshot: 31/01/2011 | Segment: At Risk | Risk: High | Churn Prob: 90.0% | Exp. Loss: $45 | "
        "Last Purchase: 01 Jan 2011"
    )


def test_executive_summary_reports_sales_period_and_risk_snapshot(spark, shop, scores):
    view = views.create_single_view(spark, Period("2010-06-01", "2011-01-31"))
    assert summary.executive_summary(view, shop, scores).first().narrative == (
        "Sales (2011-01): $105 from 4 orders. Risk (latest snapshot): 2 customers at risk, with $105 at stake; "
        "the top list covers 50.0% of them."
    )


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, medium_tables):
    lines_by_group = defaultdict(list)
    for line in inputs.sales(spark, medium_tables).collect():
        lines_by_group[line.invoice_date.date().replace(day=1), line.country].append(
            line
        )
    estimates = (
        approx_sales_reach(spark, medium_tables).orderBy("month_start").collect()
    )
    assert len(estimates) == len(lines_by_group)
    cumulative_customers = defaultdict(set)
    for month, country, revenue, *approx_counts in estimates:
        customer_ids = {line.customer_id for line in lines_by_group[month, country]}
        cumulative_customers[country] |= customer_ids
        exact_counts = [
            len(customer_ids),
            len({line.invoice_no for line in lines_by_group[month, country]}),
            len(cumulative_customers[country]),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)
        assert revenue == float(
            sum(line.total_price for line in lines_by_group[month, country])
        )


def test_approx_reach_for_large_group_ignores_duplicates_and_row_order(spark):
    sales_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS customer_id",
        "id div 3 AS invoice_no",
        "TIMESTAMP_NTZ '2024-01-05' AS invoice_date",
        "1 AS total_price",
    )
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(
            sales.approximate_reach(df, by=()),
            "approx_customers",
            "approx_orders",
            "approx_customers_to_date",
        )
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert (
        baseline_counts
        == counts_with_duplicates
        == [pytest.approx((60_000, 20_000, 60_000), rel=0.03)]
    )


def test_approx_median_is_within_rank_tolerance(spark, medium_tables):
    probabilities_by_group = defaultdict(list)
    for row in (
        inputs.read_external_scores(spark, medium_tables)
        .orderBy("churn_probability")
        .collect()
    ):
        probabilities_by_group[
            row.snapshot_date, (row.segment or "").strip().lower() or None
        ].append(row.churn_probability)
    estimates = approx_median_risk(spark, medium_tables).collect()
    assert len(estimates) == len(probabilities_by_group)
    for snapshot, segment, count, median in estimates:
        probabilities = probabilities_by_group[snapshot, segment]
        assert count == len(probabilities)
        assert (
            probabilities[max(0, math.floor(0.49 * count) - 1)]
            <= median
            <= probabilities[math.floor(0.51 * count)]
        )


@pytest.mark.parametrize("pruned_ranks", [1000, 0])
def test_top_n_includes_ties_with_and_without_window_group_limit(
    spark, shop, configure, pruned_ranks
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": pruned_ranks})
    tied_df = shop.unionByName(
        shop.where("stock_code = 'C'").replace("C", "D", "stock_code")
    )
    ranked_df = views.top_products(tied_df, views.create_single_view(spark, top_n=2))
    assert collect_sorted_rows(ranked_df, "stock_code", "revenue", "revenue_rank") == [
        ("B", 140, 1),
        ("C", 100, 2),
        ("D", 100, 2),
    ]
