"""Queries for churn model training, scoring and evaluation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import DateLike
from holdfast.kpis.selection import Period
from holdfast.model import drift, evaluation, inputs, training
from holdfast.model.classifiers import (
    DEFAULT_TREES,
    ChurnModel,
    fit_boosted,
    fit_logistic,
)
from holdfast.model.inputs import LABELED_KEY
from holdfast.model.split import TimeSplit, plan_split
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.campaigns import ACTION_COLUMNS
from holdfast.operators.decisions import (
    TARGET_FLAG_COLUMN,
    assess_risk,
    compute_churn_decisions,
)
from holdfast.operators.features import compute_customer_features
from holdfast.operators.labels import DEFAULT_WINDOW_DAYS, with_churn_labels
from holdfast.operators.lifetime import compute_lifetime_features
from holdfast.operators.segments import segments_from_features
from holdfast.operators.snapshots import filter_to_snapshot
from holdfast.plans import stages
from holdfast.plans.closing import RetentionBooks
from holdfast.queries.inputs import read_external_scores, sales
from holdfast.sources.schema import (
    SNAPSHOT_KEY,
    cast_decimals_to_double,
    existing_columns,
)
from holdfast.sources.workspace import materialize, scratch_path


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 numeric model features and the churn label for each customer snapshot."""
    purchases = sales(spark, data_dir)
    return inputs.feature_matrix(
        with_churn_labels(compute_customer_features(purchases), purchases)
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer snapshot to the train, test or unlabeled split."""
    labeled = _build_labels(spark, data_dir, DEFAULT_WINDOW_DAYS)
    return plan_split(labeled).mark(labeled)


def purged_temporal_split(
    spark: SparkSession,
    data_dir: str,
    window_days: int = DEFAULT_WINDOW_DAYS,
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Return the temporal split, marking training snapshots whose label window overlaps the holdout as purged."""
    labeled = _build_labels(spark, data_dir, window_days)
    return plan_split(labeled, cutoff).mark_purged(labeled, window_days)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from its training distribution at every snapshot, including unlabeled ones."""
    labeled = _build_labeled_features(spark, data_dir)
    return drift.feature_drift(labeled, plan_split(labeled))


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer snapshot with a logistic regression fitted on the training split."""
    return _fit_and_score(fit_logistic, _build_labeled_features(spark, data_dir))


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer snapshot with gradient-boosted trees fitted on the training split."""
    return _fit_and_score(fit_boosted, _build_labeled_features(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient for each feature."""
    return training.logistic_coefficients(_build_labeled_features(spark, data_dir))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and boosted trees on the temporal holdout and report the best model."""
    report_path = scratch_path(spark, "model_report.txt")
    return stages.train_model(
        spark,
        _build_labeled_features(spark, data_dir),
        report_path,
        trees=DEFAULT_TREES,
    ).report(spark)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model by refitting it at each of the last three labeled snapshots."""
    return training.backtest(_build_labeled_features(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its score history with segments, flags, expected loss and target lists."""
    labeled = _build_labeled_features(spark, data_dir)
    output_path = scratch_path(spark, "scores")
    report_path = scratch_path(spark, "model_report.txt")
    scores = stages.build_scores(
        spark, labeled, output_path, report_path, segments_from_features(labeled)
    )
    return cast_decimals_to_double(
        scores.select(*existing_columns(scores, ACTION_COLUMNS))
    )


def month_end_close(
    spark: SparkSession, data_dir: str, opened_on: DateLike = "2025-01-31"
) -> DataFrame:
    """Load sales up to ``opened_on``, run each subsequent month-end close and return the action history."""
    purchases = sales(spark, data_dir)
    books = RetentionBooks(spark, scratch_path(spark, "books"))
    books.open(Period(end=opened_on).sales(purchases))
    last_sale_date = SalesDateRange.of(purchases).last
    while (closed_until := books.closed_until()) < last_sale_date:
        books.close(purchases, closed_until + timedelta(days=1))
    decision_columns = [name for name in ACTION_COLUMNS if name not in SNAPSHOT_KEY]
    return cast_decimals_to_double(
        books.read("actions").select(*SNAPSHOT_KEY, "run_snapshot", *decision_columns)
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then load it in a separate stage to score the latest snapshot."""
    labeled = _build_labeled_features(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    stages.train_model(spark, labeled, f"{model_dir}/report.txt", model_dir)
    scores = stages.apply_model(
        spark, model_dir, filter_to_snapshot(labeled), scratch_path(spark, "scores")
    )
    output_columns = (
        "total_revenue",
        "churn_probability",
        "risk_bucket",
        "expected_loss",
        TARGET_FLAG_COLUMN,
    )
    return cast_decimals_to_double(scores.select(*SNAPSHOT_KEY, *output_columns))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision for the external scores, per snapshot and overall."""
    scores = read_external_scores(spark, data_dir)
    return evaluation.ranking_metrics_by_snapshot(
        with_churn_labels(scores, sales(spark, data_dir)), scores.count()
    )


def risk_bucket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk bucket's observed churn rate with the rate predicted by the external scores."""
    scores = assess_risk(read_external_scores(spark, data_dir))
    return evaluation.risk_bucket_outcomes(
        with_churn_labels(scores, sales(spark, data_dir))
    )


def targeting_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much subsequent churn each month's target list captured."""
    decisions = compute_churn_decisions(read_external_scores(spark, data_dir))
    return cast_decimals_to_double(
        evaluation.targeting_outcomes(
            with_churn_labels(decisions, sales(spark, data_dir))
        )
    )


def _build_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = sales(spark, data_dir)
    return materialize(
        with_churn_labels(compute_customer_features(purchases), purchases), "labeled"
    )


def _build_labels(spark: SparkSession, data_dir: str, window_days: int) -> DataFrame:
    purchases = sales(spark, data_dir)
    population = compute_lifetime_features(purchases, count_products=False).select(
        *SNAPSHOT_KEY
    )
    return materialize(with_churn_labels(population, purchases, window_days), "labeled")


def _fit_and_score(
    fit: Callable[[DataFrame, TimeSplit], ChurnModel], labeled: DataFrame
) -> DataFrame:
    split = plan_split(labeled)
    return split.mark(fit(labeled, split).score(labeled)).select(
        *LABELED_KEY, "split_name", "churn_probability"
    )
