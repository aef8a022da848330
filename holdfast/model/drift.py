"""Feature drift monitoring. It needs no labels, so it flags problems months before the evaluation metrics do."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when

from holdfast.functions.arithmetic import ratio
from holdfast.limits import broadcast_if_small
from holdfast.model.inputs import available_features, feature_matrix
from holdfast.model.split import TimeSplit
from holdfast.operators.ranking import (
    GroupSizeBounds,
    RankPosition,
    ceil_share,
    get_values_at_ranks,
)

NUM_BINS = 10

# The tolerance absorbs rounding error at bin edges; the minimum share keeps the PSI finite when a bin is empty.
_BIN_EDGE_TOLERANCE = 1e-7
_MIN_BIN_SHARE = 0.0001


def feature_drift(labeled: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute the population stability index (PSI) per feature and snapshot, binned by exact training set deciles.

    Below 0.1 is commonly read as stable, and above 0.25 as a reason to retrain. The PSI is null without training rows.
    """
    features = available_features(labeled)
    unpivoted = feature_matrix(labeled).unpivot(
        ["snapshot_date", "churn_label"], features, "feature", "value"
    )
    deciles = [_decile_position(Fraction(i, NUM_BINS)) for i in range(1, NUM_BINS)]
    size_bounds = GroupSizeBounds(len(features), split.train.rows)
    bin_edges = get_values_at_ranks(
        unpivoted.where(split.is_train), col("value"), deciles, ["feature"], size_bounds
    )
    bin_expr = sum(
        (col("value") - col("values")[i] > _BIN_EDGE_TOLERANCE).cast("int")
        for i in range(len(deciles))
    )
    histograms = (
        unpivoted.join(broadcast_if_small(bin_edges, len(features)), "feature", "left")
        .withColumn("bin", bin_expr)
        .groupBy("snapshot_date", "feature")
        .agg(
            *_histogram_aggregates("all", lit(True)),
            *_histogram_aggregates("train", split.is_train),
        )
    )

    def train_sum(suffix: str) -> Column:
        return F.sum(f"train_{suffix}").over(Window.partitionBy("feature"))

    def psi_term(bin_index: int) -> Column:
        actual = greatest(ratio(f"all_{bin_index}", "all_rows"), lit(_MIN_BIN_SHARE))
        expected = greatest(
            ratio(train_sum(str(bin_index)), train_sum("rows")), lit(_MIN_BIN_SHARE)
        )
        return (actual - expected) * log(actual / expected)

    return histograms.select(
        "snapshot_date",
        "feature",
        col("all_rows").alias("row_count"),
        ratio("all_total", "all_rows").alias("mean_value"),
        ratio(train_sum("total"), train_sum("rows")).alias("train_mean"),
        when(train_sum("rows") > 0, sum(map(psi_term, range(NUM_BINS)))).alias(
            "stability_index"
        ),
    )


def _decile_position(quantile: Fraction) -> RankPosition:
    return RankPosition(quantile, lambda row_count: ceil_share(row_count, quantile))


def _histogram_aggregates(prefix: str, condition: Column) -> list[Column]:
    return [
        count_if(condition).alias(f"{prefix}_rows"),
        F.sum(when(condition, col("value"))).alias(f"{prefix}_total"),
        *(
            count_if(condition & (col("bin") == i)).alias(f"{prefix}_{i}")
            for i in range(NUM_BINS)
        ),
    ]
