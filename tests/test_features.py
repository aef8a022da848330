import pytest
from pyspark.sql.functions import col, lit, month

from holdfast.operators.features import (
    FEATURE_COLUMNS,
    compute_customer_features,
    compute_point_in_time_features,
)
from holdfast.operators.labels import filter_active_customers, with_churn_labels
from holdfast.operators.lifetime import compute_lifetime_features, aggregate_orders
from holdfast.plans.stages import build_labels
from holdfast.queries import inputs
from tests.builders import day, create_df, parse_timestamp, sales
from tests.comparison import assert_same_rows, collect_sorted_rows


def _row(features_df, snapshot_date: str, customer=1) -> dict:
    (row,) = features_df.where(
        (col("snapshot_date") == day(snapshot_date)) & (col("customer_id") == customer)
    ).collect()
    return row.asDict()


def test_features_match_hand_computed_values(shop):
    features_df = compute_customer_features(shop)
    assert features_df.count() == 13
    assert _row(features_df, "2011-01-31", "10") == {
        "customer_id": "10",
        "snapshot_date": day("2011-01-31"),
        "first_purchase": parse_timestamp("2011-01-10 09:00"),
        "last_purchase": parse_timestamp("2011-01-30 10:00"),
        "total_orders": 2,
        "total_revenue": 50,
        "total_items": 7,
        "unique_skus": 2,
        "recency_days": 0,
        "tenure_days": 20,
        "avg_basket_value": 25,
        "avg_items_per_order": 3.5,
        "avg_unique_skus": 1.5,
        "avg_days_between_orders": 20,
        "median_days_between_orders": 20,
        "revenue_last_30d": 50,
        "orders_last_30d": 2,
        "revenue_last_90d": 50,
        "orders_last_90d": 2,
    }


def test_lookback_start_is_inclusive_and_applied_per_invoice_line(spark):
    sales_df = sales(
        spark,
        (1, "a", "2024-02-29 23:59", "X", 100),
        (1, "a", "2024-03-01 00:00", "X", 10),
        (1, "b", "2024-03-11 00:00", "Y", 2),
    )
    row = _row(compute_customer_features(sales_df, lookback_days=30), "2024-03-31")
    assert (
        row["avg_basket_value"],
        row["avg_unique_skus"],
        row["avg_days_between_orders"],
    ) == (6, 1, 10)
    assert (row["revenue_last_30d"], row["orders_last_30d"]) == (2, 1)
    assert (row["revenue_last_90d"], row["orders_last_90d"]) == (112, 2)


def test_same_day_orders_count_as_zero_day_gaps(spark):
    times = [
        "01 08:00",
        "01 09:00",
        "01 23:00",
        "02 22:00",
        "09 23:00",
        "09 23:30",
        "20 01:00",
    ]
    sales_df = sales(
        spark,
        *((1, str(i), f"2024-01-{time}", None, 1) for i, time in enumerate(times)),
    )
    row = _row(compute_customer_features(sales_df), "2024-01-31")
    assert (row["avg_days_between_orders"], row["median_days_between_orders"]) == (
        17 / 6,
        0,
    )
    assert (row["unique_skus"], row["avg_unique_skus"]) == (0, 0)


def test_each_line_counts_as_a_sku_without_stock_code_column(shop):
    no_stock_code_df = shop.drop("stock_code")
    row = _row(compute_customer_features(no_stock_code_df), "2011-03-31", "3")
    assert (row["unique_skus"], row["avg_unique_skus"]) == (2, 2)
    assert collect_sorted_rows(
        aggregate_orders(no_stock_code_df).where("customer_id = '3'"),
        "order_unique_skus",
        "line_count",
    ) == [(2, 2)]


def test_future_purchases_do_not_leak_into_features(spark, awkward_tables):
    sales_df = inputs.sales(spark, awkward_tables)
    as_of_df = sales_df.where(
        col("invoice_date") <= lit("2024-06-30").cast("timestamp_ntz")
    )
    assert_same_rows(
        *(
            compute_customer_features(df, end="2024-06-30").collect()
            for df in (sales_df, as_of_df)
        )
    )


@pytest.mark.parametrize("lookback_days", [10, None])
def test_point_in_time_features_at_month_end_match_monthly_snapshot(
    spark, awkward_tables, lookback_days
):
    sales_df = inputs.sales(spark, awkward_tables)
    monthly_rows = compute_customer_features(
        sales_df, lookback_days=lookback_days
    ).collect()
    requests_df = create_df(
        spark,
        "customer_id long, selected_date date",
        *(row[:2] for row in monthly_rows),
    )
    point_in_time_df = compute_point_in_time_features(
        sales_df, requests_df, lookback_days=lookback_days
    )
    assert point_in_time_df.columns[2:] == list(FEATURE_COLUMNS)
    assert_same_rows(point_in_time_df.collect(), monthly_rows)


def test_empty_input_or_reversed_date_range_returns_no_features(spark, shop):
    assert compute_customer_features(sales(spark)).isEmpty()
    assert compute_lifetime_features(
        shop, start="2011-04-01", end="2011-02-01"
    ).isEmpty()


def test_label_window_excludes_snapshot_date_and_includes_end_date(shop):
    labeled_df = with_churn_labels(compute_lifetime_features(shop), shop)
    non_null_labels = collect_sorted_rows(
        labeled_df.dropna(), "customer_id", "snapshot_date", "churn_label"
    )
    assert non_null_labels == [
        ("10", day("2011-01-31"), 1),
        ("2", day("2011-01-31"), 0),
    ]


def test_labels_arbitrary_dates_and_marks_customers_without_purchases_as_churned(
    spark, shop
):
    rows = [
        ("3", day("2011-03-05")),
        ("3", day("2011-03-04")),
        ("nobody", day("2011-03-05")),
        ("2", day("2011-04-30")),
    ]
    labeled_df = with_churn_labels(
        create_df(spark, "customer_id string, snapshot_date date", *rows),
        shop,
        window_days=10,
    )
    assert_same_rows(
        labeled_df.collect(),
        [(*row, label) for row, label in zip(rows, [0, 1, 1, None])],
    )


def test_active_customer_filter_accepts_custom_column(spark):
    counts_df = create_df(
        spark, "total_orders int, orders_last_90d int", (2, 1), (3, 0), (None, None)
    )
    assert (
        filter_active_customers(counts_df).count(),
        filter_active_customers(counts_df, "orders_last_90d").count(),
    ) == (2, 1)


def test_build_labels_raises_without_valid_purchase_date(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="valid date"):
        build_labels(
            spark, sales(spark), compute_lifetime_features(shop), str(tmp_path)
        )


def test_extreme_amounts_sum_accurately_without_affecting_later_windows(spark):
    prices = [(1, 1e31), (1, 3e29), (2, 1e-9), (3, 9e29), (3, 9e29)]
    january_rows = [
        (customer_id, str(i), f"2024-01-1{i}", "X", price)
        for i, (customer_id, price) in enumerate(prices)
    ]
    sales_df = sales(spark, *january_rows, (1, "later", "2024-03-10", "X", 0.1))
    features_df = compute_customer_features(sales_df)
    expected_sums = pytest.approx({1: 1.03e31, 2: 1e-9, 3: 1.8e30}, rel=1e-12, abs=0)
    for df, revenue_col in (
        (compute_lifetime_features(sales_df), "total_revenue"),
        (features_df, "revenue_last_30d"),
    ):
        assert (
            dict(
                collect_sorted_rows(
                    df.where(month("snapshot_date") == 1), "customer_id", revenue_col
                )
            )
            == expected_sums
        )
    march_row = _row(features_df, "2024-03-31")
    assert (march_row["total_revenue"], march_row["revenue_last_30d"]) == (
        pytest.approx(1.03e31),
        0.1,
    )

    large_quantity_df = sales_df.where("customer_id = 2").withColumn(
        "quantity", lit(1e31)
    )
    assert (
        _row(compute_customer_features(large_quantity_df), "2024-01-31", customer=2)[
            "avg_items_per_order"
        ]
        == 1e31
    )
