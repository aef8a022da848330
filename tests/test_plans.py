"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import col, dayofmonth, spark_partition_id, to_date, when

from holdfast.kpis import views
from holdfast.kpis.customers import customer_products
from holdfast.kpis.sales import sales_kpis
from holdfast.kpis.selection import Period
from holdfast.operators.activity import customer_activity
from holdfast.operators.cleaning import ledger
from holdfast.operators.decisions import compute_churn_decisions
from holdfast.operators.joins import (
    find_skewed_customers,
    prefilter_customers,
    salted_left_join,
)
from holdfast.operators.snapshots import filter_to_snapshot
from holdfast.plans import stages
from holdfast.plans.incremental import FeatureStore
from holdfast.queries import features, inputs, intake, models, segments
from holdfast.sources.tables import sort_skew_safe, write_history, write_table
from tests.builders import sales


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scans_of(spark, configure):
    """Return a helper that counts scans of a table, matched by path suffix, across all jobs a query triggers."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def count_scans(table_name: str, query_fn) -> int:
        first_execution_id = get_last_execution_id() + 1
        query_fn().write.format("noop").mode("overwrite").save()
        graphs = [
            status_store.planGraph(execution_id).allNodes()
            for execution_id in range(first_execution_id, get_last_execution_id())
        ]
        nodes = [graph.apply(i) for graph in graphs for i in range(graph.size())]
        return sum(
            node.name().startswith("Scan") and f"/{table_name}]" in node.desc()
            for node in nodes
        )

    return count_scans


@pytest.fixture
def wholesale(spark, configure):
    """Disable AQE partition coalescing and return skewed sales: 30,000 invoices for one customer over ten days."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    return spark.range(30_000, numPartitions=8).selectExpr(
        "1 AS customer_id",
        "id AS invoice_no",
        "id % 500 AS stock_code",
        "make_timestamp_ntz(2024, 1, id % 10 + 1, 9, id % 60, 0) AS invoice_date",
        "1 AS total_price",
    )


def _get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(sales_kpis(inputs.sales(spark, small_tables)))
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    ("query", "scans"), [(features.customer_features, 2), (models.churn_scores, 3)]
)
def test_invoice_lines_scan_count(spark, small_tables, scans_of, query, scans):
    assert (
        scans_of("invoice_lines.parquet", lambda: query(spark, small_tables)) == scans
    )


def test_large_snapshot_ranking_shares_scans_across_metrics(
    spark, small_tables, configure, scans_of
):
    configure({"spark.holdfast.maxRowsPerTask": 5})
    assert scans_of("unranked", lambda: segments.rfm_segments(spark, small_tables)) == 4


def test_view_pushes_down_period_filter_and_applies_top_n_before_shuffle(
    spark, small_tables, plan_of
):
    view = views.create_single_view(spark, Period("2024-01-05", "2024-01-14"), top_n=3)
    plan = plan_of(views.top_countries(inputs.sales(spark, small_tables), view))
    assert (
        "GreaterThanOrEqual(invoice_date,2024-01-05" in plan
        and "LessThan(invoice_date,2024-01-15" in plan
    )
    assert "3, Partial" in plan


def test_snapshot_filter_uses_partition_pruning(spark, small_tables, tmp_path, plan_of):
    history_df = write_table(
        inputs.read_external_scores(spark, small_tables),
        str(tmp_path),
        partition_by=["snapshot_date"],
    )
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan_of(
        filter_to_snapshot(history_df)
    )


def test_large_snapshot_top_list_avoids_sort_and_shuffle(
    spark, small_tables, as_if_huge, configure, plan_of
):
    configure({"spark.holdfast.maxBroadcastRows": 100})
    plan = plan_of(
        compute_churn_decisions(inputs.read_external_scores(spark, small_tables))
    )
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_customer_activity_row_count_does_not_grow_with_invoice_lines(wholesale):
    assert customer_activity(ledger(wholesale)).count() == 10


def test_salted_join_distributes_skewed_customer_across_partitions(
    spark, wholesale, as_if_huge
):
    customers_df = spark.range(3).selectExpr(
        "int(id) AS customer_id", "id * 2 AS doubled"
    )
    joined_df = salted_left_join(
        wholesale, customers_df, find_skewed_customers(wholesale), col("invoice_no")
    )
    assert joined_df.groupBy("doubled").count().collect() == [(2, 30_000)]
    assert _get_max_partition_size(joined_df) < 15_000


def test_skewed_sort_key_is_split_across_partitions(wholesale):
    single_day_df = wholesale.where(dayofmonth("invoice_date") == 1).withColumn(
        "day", to_date("invoice_date")
    )
    partition_sizes = sort_skew_safe(single_day_df, "day").rdd.glom().map(len).collect()
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_prefilter_is_skipped_when_customers_exceed_broadcast_limit(
    wholesale, as_if_huge
):
    assert prefilter_customers(wholesale, wholesale, wanted_rows=30_000) is wholesale


def _get_fixed_partition_counts(plan: str) -> list[int]:
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


def test_feature_lookup_partition_count_scales_with_row_count(
    spark, small_tables, configure, plan_of
):
    configure({"spark.holdfast.rowsPerPartition": 50})
    assert (
        min(
            _get_fixed_partition_counts(
                plan_of(features.features_at_lookup(spark, small_tables))
            )
        )
        > 8
    )


def test_customer_activity_matches_with_and_without_skew_handling(spark, configure):
    sales_df = spark.range(2_000).selectExpr(
        "id % 3 AS customer_id",
        "pmod(hash(id, 1), 90) AS invoice_no",
        "nullif(pmod(hash(id, 2), 6), 0) AS stock_code",
        "make_timestamp_ntz(2024, 1, pmod(hash(id, 3), 4) + 1, pmod(hash(id, 4), 3), 0, 0) AS invoice_date",
        "id / 8 AS total_price",
    )
    expected = customer_activity(ledger(sales_df)).collect()
    configure({"spark.holdfast.maxRowsPerTask": 5})
    assert sorted(expected, key=str) == sorted(
        customer_activity(ledger(sales_df)).collect(), key=str
    )


def test_restated_features_are_read_without_salted_join(
    spark, tmp_path, as_if_huge, plan_of
):
    store = FeatureStore(spark, str(tmp_path))
    store.apply(
        sales(spark, (1, "a", "2024-01-10", "X", 5), (2, "b", "2024-02-20", "X", 7)),
        "first",
    )
    store.apply(sales(spark, (1, "c", "2024-02-11", "Y", 2)), "late")
    assert "_skew_salt" not in plan_of(store.read("late"))
    stored_df = store.read("late").select("customer_id", "total_revenue", "row_state")
    assert sorted(stored_df.collect()) == [
        (1, 5, "kept"),
        (1, 7, "restated"),
        (2, 7, "kept"),
    ]


def test_write_history_repartitions_by_snapshot(wholesale, tmp_path):
    history_df = write_history(
        wholesale.withColumn("snapshot_date", to_date("invoice_date")), str(tmp_path)
    )
    assert (len(history_df.inputFiles()), history_df.count()) == (10, 30_000)


def test_single_large_input_partition_is_written_by_multiple_tasks(wholesale, tmp_path):
    single_partition_df = wholesale.withColumn(
        "snapshot_date", to_date("invoice_date")
    ).coalesce(1)
    output_files = write_history(single_partition_df, str(tmp_path)).inputFiles()
    assert len({re.search(r"/part-(\d+)", path)[1] for path in output_files}) > 1


def test_large_score_merge_bounds_join_partition_size(
    spark, small_tables, configure, plan_of
):
    expected = intake.score_history_merge(spark, small_tables).collect()
    configure(
        {"spark.holdfast.maxBroadcastRows": 0, "spark.holdfast.rowsPerPartition": 100}
    )
    merged_df = intake.score_history_merge(spark, small_tables)
    plan = plan_of(merged_df)
    assert "_skew_salt" not in plan and min(_get_fixed_partition_counts(plan)) > 8
    assert sorted(merged_df.collect()) == sorted(expected)


def test_customer_products_splits_only_skewed_customers_across_partitions(
    spark, wholesale, configure
):
    configure(
        {
            "spark.holdfast.maxRowsPerTask": 1_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    sales_df = wholesale.withColumn(
        "customer_id", when(col("invoice_no") < 400, 2).otherwise(1)
    )
    scores_df = spark.range(1, 3).selectExpr(
        "int(id) AS customer_id", "DATE'2024-01-31' AS snapshot_date"
    )
    partition_assignments = (
        customer_products(sales_df, scores_df)
        .select("customer_id", spark_partition_id())
        .collect()
    )
    assert len(partition_assignments) == 900
    assert (
        len(
            {
                partition_id
                for customer_id, partition_id in partition_assignments
                if customer_id == 2
            }
        )
        == 1
    )
    assert (
        len(
            {
                partition_id
                for customer_id, partition_id in partition_assignments
                if customer_id == 1
            }
        )
        > 1
    )


def test_backtest_scans_features_once_per_fit_and_evaluation(
    spark, small_tables, scans_of
):
    assert (
        scans_of("labeled", lambda: models.model_backtest(spark, small_tables))
        <= 1 + 3 * 2
    )


def test_first_product_purchase_partition_count_scales_with_row_count(
    spark, small_tables, configure, plan_of
):
    configure({"spark.holdfast.rowsPerPartition": 200})
    assert (
        min(
            _get_fixed_partition_counts(
                plan_of(features.lifetime_features(spark, small_tables))
            )
        )
        > 8
    )


def test_training_stage_scans_labels_at_most_three_times(spark, tmp_path, scans_of):
    input_df = spark.range(400).selectExpr(
        "id AS customer_id",
        "last_day(make_date(2024, int(id div 200) + 1, 1)) AS snapshot_date",
        "int(id % 2) AS churn_label",
        "id % 7 + id % 2 * 3 AS recency_days",
    )
    labeled_df = write_table(input_df, f"{tmp_path}/labeled")
    report_path = f"{tmp_path}/report.txt"
    assert (
        scans_of(
            "labeled",
            lambda: stages.train_model(spark, labeled_df, report_path).report(spark),
        )
        <= 3
    )
