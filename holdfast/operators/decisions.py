"""Turn churn probabilities into risk buckets, expected losses and capacity-limited contact lists."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from holdfast.functions.arithmetic import zero_if_null, ratio
from holdfast.functions.parsing import finite_or_null, finite_or_default
from holdfast.functions.rules import decision_threshold, is_at_risk, risk_bucket
from holdfast.operators.ranking import RankPosition, ceil_share, with_rank_buckets
from holdfast.sources.schema import (
    SNAPSHOT_KEY,
    canonicalize_columns,
    first_existing_column,
    require_columns,
)

DEFAULT_TOP_SHARE = 0.15
TARGET_FLAG_COLUMN = "action_flag_top15"
SCORE_COLUMNS = [*SNAPSHOT_KEY, "churn_probability"]


def compute_churn_decisions(
    scores: DataFrame,
    segments: DataFrame | None = None,
    top_share: float = DEFAULT_TOP_SHARE,
    costly: bool = False,
) -> DataFrame:
    """Add risk bucket, threshold, churn flag, expected loss and a per-snapshot top-share flag to churn scores.

    Set ``costly`` when the scores are not materialized, to avoid recomputing them while ranking a large input.
    """
    enriched_df = scores if segments is None else with_segments(scores, segments)
    return flag_top_share(
        assess_risk(enriched_df),
        top_share,
        scores.count(),
        costly or segments is not None,
    )


def with_segments(scores: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join all segment columns onto the scores, replacing existing columns of the same name."""
    require_columns(segments, SNAPSHOT_KEY, "segments")
    segment_columns = [name for name in segments.columns if name not in SNAPSHOT_KEY]
    return scores.drop(*segment_columns).join(segments, SNAPSHOT_KEY, "left")


def assess_risk(scores: DataFrame) -> DataFrame:
    """Add the row-level decision columns. Without a revenue column, expected loss equals the churn probability."""
    scores = canonicalize_columns(scores)
    require_columns(scores, SCORE_COLUMNS, "scores")
    probability = finite_or_null(col("churn_probability"))
    revenue = (
        finite_or_default(col("total_revenue"))
        if "total_revenue" in scores.columns
        else lit(1.0)
    )
    threshold = decision_threshold(
        first_existing_column(scores, "segment"),
        first_existing_column(scores, "value_tier"),
    )
    return scores.withColumns(
        {"risk_bucket": risk_bucket(probability), "dynamic_threshold": threshold}
    ).withColumns(
        {
            "churn_flag": when(probability >= col("dynamic_threshold"), 1).otherwise(0),
            "expected_loss": probability * revenue,
        }
    )


def flag_top_share(
    scores: DataFrame,
    share: float = DEFAULT_TOP_SHARE,
    max_rows: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Flag each snapshot's top ``ceil(share * rows)`` rows by expected loss in ``action_flag_top<percent>``.

    Ranks by probability if there is no expected loss column. Ties go to the lower customer id, compared as a string.
    ``max_rows`` and ``costly`` are passed to ``with_rank_buckets``.
    """
    exact_share = Fraction(str(share))
    metric = first_existing_column(scores, "expected_loss", "churn_probability")
    bucketed_df = with_rank_buckets(
        scores,
        ["snapshot_date"],
        {"_band": _descending_sort_key(metric)},
        _tie_break(),
        [_top_share_position(exact_share)],
        max_rows,
        costly,
    )
    is_targeted = (col("_band") == 0) & finite_or_null(metric).isNotNull()
    flag_column = f"action_flag_top{float(exact_share * 100):g}".replace(".", "_")
    return bucketed_df.withColumn(flag_column, is_targeted.cast("int")).drop(
        "_band", "group_rows"
    )


def compute_capacity_coverage(
    scores: DataFrame, percents: Sequence[int] = (5, 10, 15, 20, 30)
) -> DataFrame:
    """Compute coverage per snapshot and contact capacity, ranking by expected loss and by probability separately."""
    percents = sorted(set(percents))
    metrics = ("expected_loss", "churn_probability")
    bucketed_df = with_rank_buckets(
        assess_risk(scores),
        ["snapshot_date"],
        {f"{name}_band": _descending_sort_key(col(name)) for name in metrics},
        _tie_break(),
        [_top_share_position(Fraction(percent, 100)) for percent in percents],
    )
    rankings = [
        struct(
            lit(name).alias("ranked_by"),
            col(f"{name}_band").alias("band"),
            col(name).alias("value"),
        )
        for name in metrics
    ]
    bucket_stats = (
        bucketed_df.select(
            "snapshot_date", "risk_bucket", "expected_loss", inline(array(*rankings))
        )
        .groupBy("snapshot_date", "ranked_by", "band")
        .agg(
            count("*").alias("customers"),
            count_if(is_at_risk(col("risk_bucket"))).alias("at_risk"),
            F.min("value").alias("lowest"),
            F.sum("expected_loss").alias("loss"),
        )
    )

    def value_if_targeted(name: str) -> Column:
        return when(col("band") <= col("capacity"), col(name))

    return (
        bucket_stats.select(
            "*", posexplode(lit(percents)).alias("capacity", "top_percent")
        )
        .groupBy("snapshot_date", "top_percent", "ranked_by")
        .agg(
            zero_if_null(F.sum(value_if_targeted("customers"))).alias("target_count"),
            zero_if_null(F.sum(value_if_targeted("at_risk"))).alias("at_risk_targets"),
            F.min(value_if_targeted("lowest")).alias("cutoff_value"),
            F.sum(value_if_targeted("loss")).alias("covered_loss"),
            ratio(F.sum(value_if_targeted("loss")), F.sum("loss")).alias("loss_share"),
        )
    )


def _top_share_position(share: Fraction) -> RankPosition:
    if not 0 < share <= 1:
        raise ValueError(
            f"The share of customers to contact must be above 0 and at most 1, not {float(share)}"
        )
    return RankPosition(share, lambda row_count: ceil_share(row_count, share))


def _descending_sort_key(metric: Column) -> Column:
    """Build a sort key that orders the metric descending, with missing values last."""
    return coalesce(0.0 - finite_or_null(metric), lit(float("inf")))


def _tie_break() -> Column:
    return col("customer_id").cast("string")
