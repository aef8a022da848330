"""Tests for shuffle payload and output partitioning when writing history tables."""

import re

import pytest

from holdfast.operators.campaigns import build_campaign_actions
from holdfast.plans import stages

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def scores(spark):
    return spark.range(600, numPartitions=4).selectExpr(
        "id AS customer_id",
        "last_day(make_date(2024, int(id % 3) + 1, 1)) AS snapshot_date",
        "id / 600 AS churn_probability",
    )


def test_action_text_columns_are_excluded_from_shuffle_and_sort(
    spark, scores, tmp_path
):
    written_df = stages.build_actions(spark, scores, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    sort_and_exchange_nodes = re.findall(
        r"^\(\d+\) (?:Sort|Exchange)\b.*\nInput .*", plan, re.MULTILINE
    )
    assert sort_and_exchange_nodes and not any(
        "message_angle" in node for node in sort_and_exchange_nodes
    )
    assert sorted(written_df.collect()) == sorted(
        build_campaign_actions(scores).collect()
    )


def test_write_coalesces_partitions_regardless_of_session_conf_and_restores_it(
    spark, scores, tmp_path, configure
):
    session_conf = {
        ADVISORY_PARTITION_SIZE_KEY: "1g",
        "spark.sql.adaptive.enabled": "false",
    }
    configure(session_conf)
    assert len(stages.build_actions(spark, scores, str(tmp_path)).inputFiles()) == 3
    assert {key: spark.conf.get(key) for key in session_conf} == session_conf
