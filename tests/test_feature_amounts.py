"""Test that feature totals are exact whether or not the amounts can be summed as longs."""

from decimal import Decimal

import pytest

from holdfast.operators.features import compute_customer_features
from tests.builders import create_df, parse_timestamp


def _features(spark, dtype: str, *amounts):
    schema = f"customer_id long, invoice_no int, invoice_date timestamp_ntz, total_price {dtype}"
    rows = [
        (1, i, parse_timestamp(f"2024-0{i + 1}-10"), amount)
        for i, amount in enumerate(amounts)
    ]
    return compute_customer_features(create_df(spark, schema, *rows))


@pytest.mark.parametrize(
    ("kind", "amount"), [("decimal(12,2)", Decimal("19.99")), ("double", 19.99)]
)
def test_running_sums_use_longs_for_typical_amounts(spark, kind, amount):
    features_df = _features(spark, kind, amount, amount)
    plan_node = features_df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "Window":
        plan_node = plan_node.children().head()
    assert "decimal" not in plan_node.schema().catalogString()
    assert sorted(features_df.select("total_revenue").collect()) == [
        (amount,),
        (2 * amount,),
    ]


@pytest.mark.parametrize(
    "amount", [Decimal("4999999999999990.01"), Decimal("90000000000000000.01")]
)
def test_totals_preserve_precision_within_and_beyond_long_range(spark, amount):
    totals_df = _features(spark, "decimal(21,2)", amount, amount).select(
        "total_revenue", "revenue_last_30d"
    )
    assert sorted(totals_df.collect()) == [(amount, amount), (2 * amount, amount)]
    assert {dtype for _, dtype in totals_df.dtypes} == {"decimal(38,2)"}
