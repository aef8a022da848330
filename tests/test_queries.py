"""Verify that every query with a SQL equivalent matches DuckDB's result and has a scalable physical plan."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.queries import campaigns, features, models, reports, risk, sales, segments
from tests.comparison import assert_matches_sql

TOPICS = (
    "intake",
    "features",
    "segments",
    "models",
    "campaigns",
    "sales",
    "risk",
    "reports",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def _collect_sql_statements() -> dict:
    """Map each query function to its SQL: the uppercase constant of the same name in `<topic>_sql`."""
    statements = {}
    for topic in TOPICS:
        module, sql_module = (
            importlib.import_module(f"holdfast.queries.{name}")
            for name in (topic, f"{topic}_sql")
        )
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if (
                query.__module__ == module.__name__
                and not name.startswith("_")
                and hasattr(sql_module, name.upper())
            ):
                statements[query] = getattr(sql_module, name.upper())
    return statements


SQL_STATEMENTS = _collect_sql_statements()

# Queries whose plan changes once their input exceeds a size threshold.
SIZE_DEPENDENT_QUERIES = [
    features.features_at_lookup,
    segments.rfm_segments,
    models.ranking_metrics,
    campaigns.capacity_targeting,
    campaigns.campaign_actions,
    sales.top_products,
    risk.risk_kpis,
    reports.customer_360,
    reports.customer_products,
]


def _run(spark, query, data_dir: str):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS[query], data_dir)
    return result_df


def _assert_scalable(result_df, capsys) -> None:
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["small_tables", "awkward_tables"])
def comparisons(request, spark):
    """Return a future per selected query. Jobs on small tables mostly wait, so several run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(_run, spark, query, data_dir)
            for query in SQL_STATEMENTS
            if query in selected
        }


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_sql_and_is_scalable(query, comparisons, capsys):
    _assert_scalable(comparisons[query].result(), capsys)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_sql_and_is_scalable(
    spark, query, awkward_tables, as_if_huge, capsys
):
    _assert_scalable(_run(spark, query, awkward_tables), capsys)
