import pytest
from pyspark.sql.functions import col, greatest, lit

from holdfast.operators.campaigns import build_campaign_actions
from holdfast.operators.decisions import compute_churn_decisions
from holdfast.queries import models
from holdfast.queries.features_sql import CHURN_LABELS, LIFETIME_FEATURES
from holdfast.queries.segments_sql import RFM_SEGMENTS
from holdfast.sources.schema import SNAPSHOT_KEY
from holdfast.sources.tables import read_table
from tests.builders import day
from tests.comparison import assert_matches_sql, assert_same_rows

FACT_COLUMNS = (
    SNAPSHOT_KEY
    + "churn_label total_revenue total_orders recency_days tenure_days segment rfm_score".split()
)
RUN_DATES = [day("2025-01-31"), day("2025-02-28"), day("2025-03-31")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("books"))


@pytest.fixture(scope="module")
def actions(spark, small_tables, folder):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(models, "scratch_path", lambda *_: folder)
        return models.month_end_close(spark, small_tables)


def test_incremental_close_matches_full_rebuild_facts_and_labels(actions, small_tables):
    rebuild_sql = f"({CHURN_LABELS}) NATURAL JOIN ({LIFETIME_FEATURES}) NATURAL JOIN ({RFM_SEGMENTS})"
    assert_matches_sql(
        actions.select(*FACT_COLUMNS),
        f"SELECT {', '.join(FACT_COLUMNS)} FROM {rebuild_sql}",
        small_tables,
    )
    assert actions.where(
        col("run_snapshot") != greatest("snapshot_date", lit(RUN_DATES[0]))
    ).isEmpty()


@pytest.mark.parametrize("run", RUN_DATES)
def test_stored_decisions_reflect_data_available_at_run_date(actions, run):
    as_of_df = actions.where(col("snapshot_date") <= run).select(
        *FACT_COLUMNS, "churn_probability", "run_snapshot"
    )
    expected_df = build_campaign_actions(
        compute_churn_decisions(as_of_df), keep=["run_snapshot"]
    ).select(*actions.columns)
    assert_same_rows(
        *(
            df.where(col("run_snapshot") == run).collect()
            for df in (actions, expected_df)
        )
    )
