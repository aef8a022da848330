"""Exact ranks, quantiles and running totals for groups of any size.

A window function sorts a whole group in one task, so it is used only for groups known to fit ``max_rows_per_task``.
For larger groups, a quantile sketch first brackets each target rank; only rows inside a bracket are shuffled, and
they are range-partitioned for a distributed sort. The sketch affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    conv,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    raise_error,
    row_number,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from holdfast.functions.arithmetic import zero_if_null
from holdfast.limits import broadcast_if_small, max_rows_per_task, shuffle_partitions
from holdfast.sources.workspace import materialize

# The sketch's relative rank error is at most 1 / accuracy; brackets extend three times that on each side.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY
_TIE_BREAK_PREFIX_BYTES = 6


@dataclass(frozen=True)
class RankPosition:
    """A position in a sorted group. ``rank`` maps group size to an exact 1-based rank within two rows of ``fraction``."""

    fraction: Fraction
    rank: Callable[[Column], Column]


@dataclass(frozen=True)
class GroupSizeBounds:
    """Upper bounds on the number of groups and on the row count of the largest group."""

    groups: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str]) -> GroupSizeBounds:
        return cls(
            *df.groupBy(*group_cols)
            .count()
            .agg(F.count("*"), zero_if_null(F.max("count")))
            .first()
        )


def floor_share(count: Column, fraction: Fraction) -> Column:
    """Compute ``floor(count * fraction)`` with integer arithmetic; in floating point, 7% of 100 is not exactly 7."""
    return call_function("div", count * fraction.numerator, lit(fraction.denominator))


def ceil_share(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` with integer arithmetic."""
    return count - floor_share(count, 1 - fraction)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add a running total, ``<name>_so_far``, and a group total, ``<name>_total``, for each of ``sum_cols``.

    Running totals include the current row. ``order_by`` must be unique within a group. ``max_rows`` is an upper
    bound on the rows per group, if known.
    """
    task_limit = max_rows_per_task(df.sparkSession)
    if max_rows is None or max_rows > task_limit:
        df = materialize(df, "unsorted")
        if GroupSizeBounds.of(df, group_cols).largest > task_limit:
            return _range_partitioned_running_totals(df, group_cols, order_by, sum_cols)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols),
    )


def with_rank_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    tie_break: Column,
    boundaries: Sequence[RankPosition],
    max_rows: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Rank each group in ascending order by each measure, and bucket rows by the number of boundaries they exceed.

    Adds ``group_rows`` and one integer column named after each measure. Measures must not be null, and
    ``tie_break`` must be a string that is unique within a group. A large DataFrame is scanned several times, so
    set ``costly`` to materialize it first if it is expensive to recompute.
    """
    task_limit = max_rows_per_task(df.sparkSession)
    if (df.count() if max_rows is None else max_rows) > task_limit:
        df = materialize(df, "unranked") if costly else df
        sizes = GroupSizeBounds.of(df, group_cols)
        if sizes.largest > task_limit:
            return _bucket_by_selection(
                df, group_cols, measures, tie_break, boundaries, sizes
            )

    windows = [
        Window.partitionBy(*group_cols).orderBy(name, "_tie_break") for name in measures
    ]
    ranks = {name: row_number().over(window) for name, window in zip(measures, windows)}
    group_rows = F.count("*").over(
        windows[0].rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    keyed = df.withColumns({**measures, "_tie_break": tie_break})
    ranked = keyed.withColumns({**ranks, "group_rows": group_rows}).drop("_tie_break")
    boundary_ranks = [boundary.rank(col("group_rows")) for boundary in boundaries]
    return ranked.withColumns(
        {
            name: _count_boundaries_exceeded(col(name), boundary_ranks)
            for name in measures
        }
    )


def with_approx_rank_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    tie_break: Column,
    boundaries: Sequence[RankPosition],
    rank_error: float,
) -> DataFrame:
    """Approximate ``with_rank_buckets`` on a materialized DataFrame, within a relative rank error of ``rank_error``.

    Each task sorts its partition and samples every s-th row, giving a summary accurate to within s ranks. The
    summaries are merged by ranking them together, and the stride s is chosen to keep their combined error below
    the bound. Summaries contain full sort keys, so the bound also holds for heavily tied values. Small groups use
    s = 1 and get exact boundaries.
    """
    keyed = df.withColumn("_group", _group_key(group_cols))
    counts = materialize(
        keyed.groupBy("_group").agg(F.count("*").alias("group_rows")), "group_sizes"
    )
    num_groups, max_group_size = counts.agg(
        F.count("*"), zero_if_null(F.max("group_rows"))
    ).first()
    num_partitions = shuffle_partitions(df.sparkSession)
    stride_fraction = rank_error / (num_partitions + 2)
    stride = greatest(floor(col("group_rows") * stride_fraction), lit(1))
    summary = (
        _unpivot_measures(keyed, measures, tie_break)
        .join(
            broadcast_if_small(counts.toDF("_of", "group_rows"), num_groups),
            col("_group.group") == col("_of"),
        )
        .coalesce(num_partitions)
        .sortWithinPartitions(xxhash64("_group"), "level", "key")
        .where(monotonically_increasing_id() % stride == 0)
        .select("_group", "level", "key")
    )
    sizes = GroupSizeBounds(
        num_groups * len(measures),
        min(max_group_size, round(2 / stride_fraction) + num_partitions),
    )
    cutoffs = _cuts(
        _select_keys_at_ranks(materialize(summary, "summary"), boundaries, sizes),
        list(measures),
    ).drop("group_rows")
    return _bucket_by_cutoffs(
        keyed,
        cutoffs.join(counts, "_group"),
        num_groups,
        measures,
        tie_break,
        len(boundaries),
    )


def get_values_at_ranks(
    df: DataFrame,
    value: Column,
    positions: Sequence[RankPosition],
    group_cols: Sequence[str],
    sizes: GroupSizeBounds | None = None,
) -> DataFrame:
    """Return the exact ``values`` at ``positions`` and the non-null count, ``group_rows``, for each group with values."""
    numeric_value = value.cast("double")
    keyed = df.select(
        _group_key(group_cols).alias("_group"),
        numeric_value.alias("level"),
        numeric_value.alias("key"),
    ).dropna()
    selected = _select_keys_at_ranks(
        keyed, positions, sizes or GroupSizeBounds.of(df, group_cols)
    ).withColumnRenamed("keys", "values")
    return selected.select(
        *(col("_group")[name].alias(name) for name in group_cols),
        "group_rows",
        "values",
    )


def compute_exact_quantiles(
    df: DataFrame,
    value: Column,
    fractions: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles: one row per group with values, one double column per fraction."""
    positions = [
        position
        for fraction in fractions.values()
        for position in _interpolation_positions(fraction)
    ]

    def interpolate(index: int, fraction: Fraction) -> Column:
        lower = col("values")[2 * index]
        upper = col("values")[2 * index + 1]
        weight = (
            (col("group_rows") - 1)
            * fraction.numerator
            % fraction.denominator
            / fraction.denominator
        )
        return lower + (upper - lower) * weight

    return get_values_at_ranks(df, value, positions, group_cols).select(
        *group_cols,
        *(
            interpolate(index, fraction).alias(name)
            for index, (name, fraction) in enumerate(fractions.items())
        ),
    )


def _interpolation_positions(fraction: Fraction) -> tuple[RankPosition, RankPosition]:
    """Return the two positions between which a quantile is interpolated."""
    return (
        RankPosition(
            fraction, lambda group_size: floor_share(group_size - 1, fraction) + 1
        ),
        RankPosition(
            fraction, lambda group_size: ceil_share(group_size - 1, fraction) + 1
        ),
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*group_cols) if group_cols else lit(0)


def _sort_key(value: Column, tie_break: Column) -> Column:
    return struct(value.alias("value"), tie_break.alias("tie_break"))


def _count_boundaries_exceeded(value: Column, boundaries: Sequence[Column]) -> Column:
    return sum((value > boundary).cast("int") for boundary in boundaries)


def _range_partitioned_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals within each range partition, then offset them by the totals of preceding partitions."""
    repartitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *group_cols, *order_by
    )
    # Range boundaries are resampled on each evaluation; materialize so that both uses below see the same partitions.
    ranged = materialize(
        repartitioned.withColumns(
            {"_by": _group_key(group_cols), "_range": spark_partition_id()}
        ),
        "ranges",
    )

    subtotals = ranged.groupBy("_by", "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy("_by")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "_by",
        "_range",
        *(
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )
    running_window = (
        Window.partitionBy("_by", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return (
        ranged.join(offsets, ["_by", "_range"])
        .withColumns(running_totals)
        .drop("_by", "_range")
    )


def _sketch_value(df: DataFrame, value: Column, tie_break: Column) -> Column:
    """Map the sort key to a monotonically non-decreasing double for the quantile sketch.

    Integer counts have many ties. Adding the tie-breaker's leading bytes as a fraction lets brackets split them.
    """
    if not isinstance(df.select(value).schema[0].dataType, IntegralType):
        return value.cast("double")
    leading_bytes = rpad(F.hex(tie_break), 2 * _TIE_BREAK_PREFIX_BYTES, "0")
    return (
        value
        + conv(leading_bytes, 16, 10).cast("long") / 256.0**_TIE_BREAK_PREFIX_BYTES
    )


def _unpivot_measures(
    df: DataFrame, measures: Mapping[str, Column], tie_break: Column
) -> DataFrame:
    """Unpivot to one row per input row and measure, adding the measure to ``_group`` so one pass ranks them all.

    Measures may differ in type, so ``key`` has one field per measure, and only the row's own measure is populated.
    """

    def build_measure_struct(measure_name: str) -> Column:
        values = (
            when(lit(name == measure_name), measure).alias(name)
            for name, measure in measures.items()
        )
        return struct(
            struct(
                col("_group").alias("group"), lit(measure_name).alias("measure")
            ).alias("_group"),
            _sketch_value(df, measures[measure_name], tie_break).alias("level"),
            struct(*values, tie_break.alias("_tie_break")).alias("key"),
        )

    return df.select(inline(array(*map(build_measure_struct, measures))))


def _select_keys_at_ranks(
    df: DataFrame, positions: Sequence[RankPosition], sizes: GroupSizeBounds
) -> DataFrame:
    """Return ``group_rows`` and ``keys``, the ``key`` values at the given positions, for each ``_group``."""
    level = col("level")
    indexes = range(len(positions))
    lows, highs = (
        [col("edges")[2 * index + side] for index in indexes] for side in (0, 1)
    )
    lows_reached = sum((level >= low).cast("int") for low in lows)
    highs_exceeded = _count_boundaries_exceeded(level, highs)
    # Rows outside the brackets only need counting, so a null key lets partial aggregation combine them before the shuffle.
    key = when(lows_reached > highs_exceeded, col("key")).alias("key")
    candidates = (
        df.join(
            broadcast_if_small(_estimate_brackets(df, positions), sizes.groups),
            "_group",
        )
        .groupBy(
            "_group", "group_rows", (lows_reached + highs_exceeded).alias("zone"), key
        )
        .count()
    )
    running_counts = with_running_totals(
        candidates, ["_group"], [col("zone"), col("key")], ["count"], sizes.largest
    )
    first_rank = col("count_so_far") - col("count") + 1
    last_rank = col("count_so_far")
    rank_conditions = [
        position.rank(col("group_rows")).between(first_rank, last_rank)
        for position in positions
    ]
    out_of_bounds_error = raise_error(
        "A rank lies outside the error bound of the quantile sketch"
    )
    keys = array(
        *(
            coalesce(F.max(when(condition, col("key"))), out_of_bounds_error)
            for condition in rank_conditions
        )
    )
    return (
        running_counts.where(reduce(or_, rank_conditions))
        .groupBy("_group", "group_rows")
        .agg(keys.alias("keys"))
    )


def _estimate_brackets(df: DataFrame, positions: Sequence[RankPosition]) -> DataFrame:
    """Return each group's ``group_rows`` and ``edges``, the lower and upper ``level`` bounds around each position."""
    percentiles = [
        min(1.0, max(0.0, float(position.fraction) + margin))
        for position in positions
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    # In a small group the margin covers only a few rows at most, so use unbounded brackets.
    approx_edges = when(
        F.count("*") > 2 * _SKETCH_ACCURACY,
        percentile_approx("level", percentiles, _SKETCH_ACCURACY),
    )
    edges = approx_edges.otherwise(lit([float("-inf"), float("inf")] * len(positions)))
    return df.groupBy("_group").agg(
        F.count("*").alias("group_rows"), edges.alias("edges")
    )


def _bucket_by_selection(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    tie_break: Column,
    boundaries: Sequence[RankPosition],
    sizes: GroupSizeBounds,
) -> DataFrame:
    """Bucket rows by comparing them with the sort keys at the boundary ranks, avoiding a full shuffle."""
    keyed = df.withColumn("_group", _group_key(group_cols))
    unpivoted_sizes = GroupSizeBounds(sizes.groups * len(measures), sizes.largest)
    cutoffs = _cuts(
        _select_keys_at_ranks(
            _unpivot_measures(keyed, measures, tie_break), boundaries, unpivoted_sizes
        ),
        list(measures),
    )
    return _bucket_by_cutoffs(
        keyed, cutoffs, sizes.groups, measures, tie_break, len(boundaries)
    )


def _cuts(selected_keys: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot the keys selected from ``_unpivot_measures`` output to one row per group, with a cutoff column per measure."""
    cutoff_cols = [
        F.max(when(col("_group.measure") == name, col("keys"))).alias(f"_{name}_cuts")
        for name in measures
    ]
    return selected_keys.groupBy(col("_group.group").alias("_group")).agg(
        F.max("group_rows").alias("group_rows"), *cutoff_cols
    )


def _bucket_by_cutoffs(
    df: DataFrame,
    cutoffs: DataFrame,
    num_groups: int,
    measures: Mapping[str, Column],
    tie_break: Column,
    num_boundaries: int,
) -> DataFrame:
    def assign_bucket(name: str) -> Column:
        cutoff_keys = (col(f"_{name}_cuts")[index] for index in range(num_boundaries))
        row_key = _sort_key(measures[name], tie_break)
        return _count_boundaries_exceeded(
            row_key, [_sort_key(key[name], key["_tie_break"]) for key in cutoff_keys]
        )

    joined = df.join(
        broadcast_if_small(materialize(cutoffs, "cuts"), num_groups), "_group"
    )
    bucketed = joined.withColumns({name: assign_bucket(name) for name in measures})
    return bucketed.drop("_group", *(f"_{name}_cuts" for name in measures))
