"""Tests for the summary counts that the batch pipeline reports for its stored tables."""

import pytest

from holdfast.operators.profiling import summarize_table
from holdfast.plans.batch import BatchResult
from tests.builders import day, create_df

SCHEMA = "customer_id long, snapshot_date date, churn_label int"
ROWS = [
    (1, day("2024-01-31"), 1),
    (1, day("2024-01-31"), 1),
    (2, day("2024-02-29"), None),
    (None, None, 0),
]


def test_inventory_counts_history_table_without_expand_operator(spark, capsys):
    inventory_df = BatchResult(
        {"labeled": create_df(spark, SCHEMA, *ROWS)}, ("labeled",)
    ).inventory()
    inventory_df.explain()
    assert "Expand" not in capsys.readouterr().out
    assert inventory_df.collect() == [("labeled", 4, 2, 2, day("2024-02-29"), True)]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_counting_customers_separately_gives_same_summary(spark, rows):
    df = create_df(spark, SCHEMA, *rows)
    assert (
        summarize_table(df, stored=True).first().asDict()
        == summarize_table(df).first().asDict()
    )
