"""Stages of the retention batch pipeline. Each stage can also run independently.

A stage accepts DataFrames or table paths, overwrites its output table and returns the written table.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.dates import DateLike
from holdfast.model.classifiers import ChurnModel
from holdfast.model.training import TrainingRun, train
from holdfast.operators.campaigns import build_campaign_actions
from holdfast.operators.decisions import compute_churn_decisions
from holdfast.operators.features import DEFAULT_LOOKBACK_DAYS, compute_customer_features
from holdfast.operators.labels import (
    DEFAULT_WINDOW_DAYS,
    PurchaseDays,
    filter_active_customers,
)
from holdfast.operators.profiling import summarize_table
from holdfast.operators.segments import rfm_segments, segments_from_features
from holdfast.operators.snapshots import filter_to_snapshot, get_target_list
from holdfast.sources import files
from holdfast.sources.schema import (
    SNAPSHOT_KEY,
    cast_decimals_to_double,
    existing_columns,
    require_columns,
)
from holdfast.sources.tables import (
    Table,
    gather,
    is_csv,
    load,
    nullify_empty_strings,
    write_arranged,
    write_history,
    write_ordered,
    write_table,
)
from holdfast.sources.workspace import releasing_tables

log = logging.getLogger(__name__)

# Columns included with each score for reporting.
_SCORE_CONTEXT_COLUMNS = (
    "churn_label",
    "churn_probability",
    "total_revenue",
    "total_orders",
    "recency_days",
    "tenure_days",
)


@releasing_tables()
def build_features(
    spark: SparkSession,
    transactions: Table,
    output: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Write the monthly point-in-time feature table."""
    features = compute_customer_features(
        load(spark, transactions), start, end, lookback_days
    )
    return report_counts(write_table(features, output), output)


@releasing_tables()
def build_labels(
    spark: SparkSession,
    transactions: Table,
    features: Table,
    output: str,
    window_days: int = DEFAULT_WINDOW_DAYS,
    active_by: str | None = None,
) -> DataFrame:
    """Write features with churn labels, optionally filtered to rows with a positive ``active_by`` count."""
    purchase_days = PurchaseDays.of(load(spark, transactions))
    if purchase_days.span.last is None:
        raise ValueError("No transaction has a valid date, so no label can be observed")
    log.info("Last purchase date: %s", purchase_days.span.last)
    features_df = _drop_null_keys(load(spark, features), "features")
    labeled = purchase_days.label(
        filter_active_customers(features_df, active_by) if active_by else features_df,
        window_days,
    )
    return report_counts(write_table(labeled, output), output)


@releasing_tables()
def build_segments(
    spark: SparkSession,
    transactions: Table,
    output: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Write the monthly RFM segments, ordered by snapshot and customer."""
    segments = rfm_segments(load(spark, transactions), start, end)
    return report_counts(
        write_ordered(segments, output, "snapshot_date", "customer_id"), output
    )


@releasing_tables()
def segment_features(spark: SparkSession, features: Table, output: str) -> DataFrame:
    """Write the same segments as ``build_segments`` from a feature table, without rescanning transactions."""
    segments = segments_from_features(
        _drop_null_keys(load(spark, features), "features")
    )
    return report_counts(
        write_ordered(segments, output, "snapshot_date", "customer_id"), output
    )


@releasing_tables()
def train_model(
    spark: SparkSession,
    labeled: Table,
    report: str,
    model_folder: str | None = None,
    cutoff: DateLike | None = None,
    trees: int = 0,
) -> TrainingRun:
    """Train on a time-based split, write the text report and save the best model to ``model_folder`` if given."""
    run = train(
        _drop_null_keys(load(spark, labeled), "labeled features"), cutoff, trees
    )
    files.write_text(spark, report, run.report_text())
    log.info("Wrote %s: selected the %s model", report, run.winner.kind)
    if model_folder:
        run.winner.save(spark, model_folder)
    return run


@releasing_tables()
def apply_model(
    spark: SparkSession,
    model: ChurnModel | str,
    features: Table,
    output: str,
    segments: Table | None = None,
) -> DataFrame:
    """Write scores and decisions for every feature row, using a trained model or the path to a saved one."""
    model = ChurnModel.load(spark, model) if isinstance(model, str) else model
    decisions_df = score_with_decisions(
        model,
        load(spark, features),
        None if segments is None else load(spark, segments),
    )
    return write_history(decisions_df, output)


def score_with_decisions(
    model: ChurnModel, features: DataFrame, segments: DataFrame | None
) -> DataFrame:
    """Score the features and add churn decisions, returning the rows that ``apply_model`` writes."""
    scores_df = model.score(_drop_null_keys(features, "features"))
    return compute_churn_decisions(
        scores_df.select(
            *SNAPSHOT_KEY, *existing_columns(scores_df, _SCORE_CONTEXT_COLUMNS)
        ),
        segments,
        costly=True,
    )


def build_scores(
    spark: SparkSession,
    labeled: Table,
    output: str,
    report: str,
    segments: Table | None = None,
    cutoff: DateLike | None = None,
    trees: int = 0,
) -> DataFrame:
    """Train a model and score every row, including training rows and unlabeled rows."""
    labeled_df = load(spark, labeled)
    run = train_model(spark, labeled_df, report, cutoff=cutoff, trees=trees)
    return apply_model(spark, run.winner, labeled_df, output, segments)


@releasing_tables()
def build_actions(
    spark: SparkSession,
    scores: Table,
    output: str,
    only_flagged: bool = False,
    only_action_list: bool = False,
) -> DataFrame:
    """Write the campaign action history."""
    arrange_fn, write_fn = (
        (None, write_history) if is_csv(output) else (gather, write_arranged)
    )
    return write_fn(
        build_campaign_actions(
            load(spark, scores), only_flagged, only_action_list, arrange=arrange_fn
        ),
        output,
    )


def export_history(spark: SparkSession, history: Table, output: str) -> DataFrame:
    """Export a full score or action history, ordered by snapshot, for downstream tools."""
    return write_ordered(
        nullify_empty_strings(load(spark, history)), output, "snapshot_date"
    )


def extract_snapshot(
    spark: SparkSession, history: Table, output: str, snapshot: DateLike | None = None
) -> DataFrame:
    """Write one snapshot (the latest by default) of a score or action history."""
    return write_table(
        cast_decimals_to_double(filter_to_snapshot(load(spark, history), snapshot)),
        output,
    )


def extract_targets(
    spark: SparkSession, scores: Table, output: str, snapshot: DateLike | None = None
) -> DataFrame:
    """Write the outreach team's target list for one snapshot (the latest by default)."""
    return write_table(
        cast_decimals_to_double(
            get_target_list(filter_to_snapshot(load(spark, scores), snapshot))
        ),
        output,
    )


def report_counts(df: DataFrame, path: str) -> DataFrame:
    """Log a stored table's summary counts, write them to ``_summary.json`` in its directory and return the table."""
    summary = summarize_table(df, stored=not is_csv(path)).first()
    counts = {
        name: value for name, value in summary.asDict().items() if value is not None
    }
    files.write_text(
        df.sparkSession,
        f"{path}/_summary.json",
        json.dumps(counts, default=str, indent=2),
    )
    log.info(
        "Wrote %s: %s",
        path,
        ", ".join(f"{name}={value}" for name, value in counts.items()),
    )
    return df


def _drop_null_keys(df: DataFrame, table_name: str) -> DataFrame:
    require_columns(df, SNAPSHOT_KEY, table_name)
    return df.where(col("customer_id").isNotNull() & col("snapshot_date").isNotNull())
