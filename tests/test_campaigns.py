import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, count, lit, sort_array

from holdfast.operators.campaigns import build_campaign_actions, assign_value_tiers
from holdfast.operators.decisions import compute_churn_decisions, flag_top_share
from holdfast.operators.snapshots import get_target_list
from holdfast.queries.campaigns import approx_value_tiers, score_history_export
from holdfast.queries.campaigns_sql import SCORES_WITH_DECISIONS
from holdfast.sources.schema import MissingColumnsError
from tests.builders import day, create_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

JANUARY = day("2024-01-31")


def _scores(spark, schema: str, *rows):
    keyed_rows = [(customer_id, JANUARY, *row) for customer_id, row in enumerate(rows)]
    return create_df(
        spark, f"customer_id int, snapshot_date date, {schema}", *keyed_rows
    )


def test_target_list_size_rounds_up_per_snapshot(spark):
    rows = [
        (customer_id, day(f"2024-01-{size:02}"), 0.5)
        for size in (1, 6, 7, 20, 21)
        for customer_id in range(size)
    ]
    scores = create_df(
        spark, "customer_id int, snapshot_date date, churn_probability double", *rows
    )
    targets = get_target_list(compute_churn_decisions(scores))
    targets_by_size = targets.groupBy(F.day("snapshot_date")).agg(
        sort_array(collect_list("customer_id"))
    )
    assert dict(targets_by_size.collect()) == {
        1: [0],
        6: [0],
        7: [0, 1],
        20: [0, 1, 10],
        21: [0, 1, 10, 11],
    }


@pytest.mark.parametrize(
    ("share", "column", "size"),
    [(0.07, "top7", 7), (0.29, "top29", 29), (0.125, "top12_5", 13)],
)
def test_custom_share_sets_column_name_and_exact_flag_count(spark, share, column, size):
    scores = _scores(
        spark, "churn_probability double", *((i / 100,) for i in range(100))
    )
    targets = flag_top_share(scores, share).where(col(f"action_flag_{column}") == 1)
    assert collect_sorted_rows(targets.agg(count("*"), F.min("customer_id"))) == [
        (size, 100 - size)
    ]


def test_null_or_nan_probability_is_not_flagged_or_targeted(spark):
    decisions = compute_churn_decisions(
        _scores(spark, "churn_probability double", (None,), (float("nan"),), (0.1,))
    )
    assert collect_sorted_rows(
        decisions, "customer_id", "churn_flag", "action_flag_top15"
    ) == [(0, 0, 0), (1, 0, 0), (2, 0, 1)]


def test_rejects_out_of_range_share(spark):
    with pytest.raises(ValueError, match="above 0 and at most 1"):
        flag_top_share(_scores(spark, "churn_probability double"), 15)


def test_segment_join_sets_threshold_and_keeps_unmatched_scores(spark):
    scores = _scores(
        spark, "churn_probability double, segment string", (0.4, "Lost"), (0.4, "Loyal")
    )
    decisions = compute_churn_decisions(
        scores, _scores(spark, "segment string", ("Champions",))
    )
    assert collect_sorted_rows(decisions, "customer_id", "segment", "churn_flag") == [
        (0, "Champions", 1),
        (1, None, 0),
    ]


def test_tier_cutoffs_use_interpolated_quantiles(spark):
    tiers = assign_value_tiers(
        _scores(spark, "total_revenue int", (10,), (20,), (30,), (100,))
    )
    expected = [
        (19.9, 29.8, f"{name} Value") for name in ("Low", "Mid", "High", "High")
    ]
    assert_same_rows(
        collect_sorted_rows(tiers, "low_cut", "high_cut", "value_tier"), expected
    )


def test_approximate_cutoffs_are_within_rank_error_tolerance(spark, medium_tables):
    tiers = approx_value_tiers(spark, medium_tables).collect()
    revenues = sorted(row.revenue for row in tiers)
    for quantile, cutoff in ((0.33, tiers[0].low_cut), (0.66, tiers[0].high_cut)):
        min_rank = math.floor((quantile - 0.001) * len(tiers))
        max_rank = math.ceil((quantile + 0.001) * len(tiers))
        assert revenues[min_rank] <= cutoff <= revenues[max_rank]
    assert all(
        (row.value_tier == "Mid Value") == (row.low_cut <= row.revenue < row.high_cut)
        for row in tiers
    )


def test_assigns_action_priority_and_budget(spark):
    cases = {
        (1, 0.90, "High Value", "At Risk", 180, 9, 20000): (
            "P1",
            "Win-back (1:1 outreach)",
            500.0,
        ),
        (1, 0.50, "Low Value", "Loyal", 10, 6, 400): (
            "P1",
            "Win-back (priority queue)",
            18.0,
        ),
        (1, 0.50, "Low Value", " Loyal", 10, 6, 400): (
            "P3",
            "Win-back (priority queue)",
            12.0,
        ),
        (1, 0.75, "Mid Value", "Lost", 180, 1, 1000): (
            "P2",
            "Reactivation campaign",
            39.6,
        ),
        (1, 0.50, "Low Value", "Promising", 179, 1, 100): (
            "P3",
            "Second-purchase nudge",
            10.0,
        ),
        (1, 0.50, None, "Promising", 60, 2, -5): ("P3", "Re-engagement email", 15.0),
        (0, 0.60, "High Value", "At Risk", 150, 8, 5000): (
            "P2",
            "Proactive retention",
            187.2,
        ),
        (0, 0.40, "Mid Value", "Promising", 60, 2, 2000): (
            "P4",
            "Cross-sell / upsell",
            34.56,
        ),
        (0, 0.25, "High Value", "Champions", 5, 20, 10000): (
            "P4",
            "Growth nurture",
            162.0,
        ),
    }
    schema = (
        "churn_flag int, churn_probability double, value_tier string, Segment string, RecencyDays int, "
        "Frequency int, total_revenue int"
    )
    actions = build_campaign_actions(_scores(spark, schema, *cases))
    actual = collect_sorted_rows(
        actions, "customer_id", "priority", "action", "budget_suggestion"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_all_null_value_tier_falls_back_to_revenue(spark):
    schema = "churn_probability double, value_tier string, total_revenue int"
    actions = build_campaign_actions(
        _scores(spark, schema, (0.1, None, 1), (0.1, None, 9))
    )
    assert collect_sorted_rows(actions, "customer_id", "value_tier") == [
        (0, "Low Value"),
        (1, "High Value"),
    ]


def test_derives_missing_decision_columns_from_available_columns(spark):
    with_bucket = build_campaign_actions(
        _scores(spark, "churn_probability double, risk_bucket string", (0.35, "HIGH"))
    )
    assert collect_sorted_rows(
        with_bucket, "risk_bucket", "dynamic_threshold", "churn_flag"
    ) == [("HIGH", 0.3, 1)]
    with_threshold = build_campaign_actions(
        _scores(
            spark, "churn_probability double, dynamic_threshold double", (0.5, None)
        )
    )
    assert collect_sorted_rows(
        with_threshold, "risk_bucket", "churn_flag", "value_tier"
    ) == [("Low", 1, "Unknown")]


def test_filters_apply_independently_and_preserve_tiers(spark):
    schema = "churn_probability double, churn_flag int, action_flag_top15 int, total_revenue int"
    scores = _scores(spark, schema, (0.5, 1, 0, 1), (0.5, 0, 1, 5), (0.5, 0, 0, 9))
    assert collect_sorted_rows(
        build_campaign_actions(scores, only_flagged=True), "customer_id", "value_tier"
    ) == [(0, "Low Value")]
    assert collect_sorted_rows(
        build_campaign_actions(scores, only_action_list=True),
        "customer_id",
        "value_tier",
    ) == [(1, "Mid Value")]
    with pytest.raises(MissingColumnsError, match="action_flag_top15"):
        build_campaign_actions(scores.drop("action_flag_top15"), only_action_list=True)


def test_each_action_has_expected_offer_and_message(spark):
    # Keyed by churn flag, segment, probability, days since the last order and number of orders.
    cases = {
        (
            1,
            "Loyal",
            0.9,
            180,
            1,
        ): "Win-back (1:1 outreach); Personalized discount (10–15%); "
        "We miss you + tailored picks",
        (
            1,
            "Loyal",
            0.9,
            179,
            1,
        ): "Win-back (priority queue); Personalized voucher (10%); "
        "Exclusive comeback: curated bestsellers",
        (
            1,
            "Lost",
            0.9,
            180,
            1,
        ): "Reactivation campaign; Free shipping / limited-time voucher; "
        "Limited-time comeback offer",
        (
            1,
            "Lost",
            0.9,
            179,
            1,
        ): "Second-purchase nudge; Small voucher (5–10%); Complete your set / popular add-ons",
        (
            1,
            "Lost",
            0.9,
            179,
            2,
        ): "Re-engagement email; Small voucher (5–10%); New arrivals + reminder",
        (
            0,
            "Loyal",
            0.6,
            0,
            2,
        ): "Proactive retention; Perks / early access; VIP early access + tailored picks",
        (
            0,
            "Loyal",
            0.4,
            0,
            2,
        ): "Cross-sell / upsell; Bundle offer; Recommended bundles based on your history",
        (0, "Loyal", 0.39, 0, 2): "Growth nurture; Content / recommendations; "
        "New arrivals + personalized recommendations",
    }
    input_df = create_df(
        spark,
        "churn_flag int, segment string, churn_probability double, recency_days int, total_orders int",
        *cases,
    )
    actions = build_campaign_actions(
        input_df.withColumns({"customer_id": lit(1), "snapshot_date": lit(JANUARY)})
    )
    messages = actions.select(
        *input_df.columns, concat_ws("; ", "action", "offer_type", "message_angle")
    )
    assert {row[:-1]: row[-1] for row in messages.collect()} == cases


def test_score_history_export_is_complete_and_ordered_by_snapshot(
    spark, awkward_tables
):
    exported = score_history_export(spark, awkward_tables)
    replace_exprs = (
        "total_revenue::DOUBLE AS total_revenue, nullif(segment, '') AS segment"
    )
    scores = exported.drop("record_no", "snapshot_first_record")
    assert_matches_sql(
        scores,
        f"SELECT * REPLACE ({replace_exprs}) FROM ({SCORES_WITH_DECISIONS})",
        awkward_tables,
    )
    rows = exported.orderBy("record_no").collect()
    dates = sorted(row.snapshot_date for row in rows)
    expected = [
        (record_no, snapshot, dates.index(snapshot) + 1)
        for record_no, snapshot in enumerate(dates, 1)
    ]
    assert [
        (row.record_no, row.snapshot_date, row.snapshot_first_record) for row in rows
    ] == expected
