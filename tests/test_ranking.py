"""Check ranking operators against NumPy or Python sorting, using both single-window and range-partitioned plans."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, length, lit

from holdfast.operators.ranking import (
    RankPosition,
    ceil_share,
    with_approx_rank_buckets,
    compute_exact_quantiles,
    with_rank_buckets,
    with_running_totals,
)
from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_sorted_rows

SHARES = [Fraction(1, 1000), Fraction(15, 100), Fraction(1, 2), Fraction(1)]
CUTOFF_POSITIONS = [
    RankPosition(share, lambda row_count, share=share: ceil_share(row_count, share))
    for share in SHARES
]


@pytest.fixture(params=["one task", "many tasks"])
def either_plan(request):
    if request.param == "many tasks":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple[float, str]]]:
    """Return sorted (value, id) pairs for large, heavily tied, single-row and null-key groups."""
    rng = random.Random(5)
    values = {
        "spread": [
            rng.lognormvariate(0, 4) * rng.choice([-1, 1, 1]) for _ in range(30_000)
        ],
        "tied": [float(rng.choice([1, 1, 1, 1, 2, 3])) for _ in range(9_000)],
        "just large": [float(i) for i in range(2_001)],
        "single": [4.0],
        None: [3.0, 1.0, 3.0, 2.0],
    }
    return {
        name: sorted((value, str(i)) for i, value in enumerate(group))
        for name, group in values.items()
    }


@pytest.fixture(scope="module")
def table(spark, groups, tmp_path_factory):
    rows = [(name, *row) for name, group in groups.items() for row in group]
    path = str(tmp_path_factory.mktemp("ranking") / "rows")
    create_df(spark, "name string, value double, id string", *rows).repartition(
        7
    ).write.parquet(path)
    return spark.read.parquet(path)


def _band(rank: int, group_size: int) -> int:
    return sum(rank > math.ceil(share * group_size) for share in SHARES)


def test_rank_buckets_match_exact_ranks(table, groups, either_plan):
    bucketed_df = with_rank_buckets(
        table,
        ["name"],
        {"up": col("value"), "down": -col("value")},
        col("id"),
        CUTOFF_POSITIONS,
    )
    expected = []
    for name, group in groups.items():
        desc_ranks = {
            row: rank
            for rank, row in enumerate(
                sorted(group, key=lambda row: (-row[0], row[1])), 1
            )
        }
        for rank, row in enumerate(group, 1):
            expected.append(
                (
                    name,
                    row[1],
                    _band(rank, len(group)),
                    _band(desc_ranks[row], len(group)),
                    len(group),
                )
            )
    assert_same_rows(
        collect_sorted_rows(bucketed_df, "name", "id", "up", "down", "group_rows"),
        expected,
    )


def test_bucket_boundaries_break_ties_for_any_id_format(spark, as_if_huge):
    ids = [
        f"{prefix}{i}"
        for prefix in ("", "customer-00", "é", "茶")
        for i in range(1_500)
    ] + [""]
    rows = sorted(
        (count, key)
        for count, key in zip(itertools.cycle([1, 1, 1, 2, -3, 2**60]), ids)
    )
    counts_df = create_df(spark, "count long, id string", *rows).withColumn(
        "name", lit("all")
    )
    bucketed_df = with_rank_buckets(
        counts_df,
        ["name"],
        {"band": col("count")},
        col("id"),
        CUTOFF_POSITIONS,
        costly=True,
    )
    expected = {key: _band(rank, len(rows)) for rank, (_, key) in enumerate(rows, 1)}
    assert dict(collect_sorted_rows(bucketed_df, "id", "band")) == expected


def test_exact_quantiles_match_numpy(table, groups, either_plan):
    quantiles = {
        "least": Fraction(0),
        "third": Fraction("0.33"),
        "median": Fraction(1, 2),
        "most": Fraction(1),
    }

    def compute_numpy_quantiles(group: list) -> list[float]:
        return np.quantile(
            [value for value, _ in group], [float(q) for q in quantiles.values()]
        ).tolist()

    per_group_df = compute_exact_quantiles(table, col("value"), quantiles, ["name"])
    assert_same_rows(
        per_group_df.collect(),
        [(name, *compute_numpy_quantiles(group)) for name, group in groups.items()],
    )
    assert_same_rows(
        compute_exact_quantiles(table, col("value"), quantiles).collect(),
        [compute_numpy_quantiles(sum(groups.values(), []))],
    )


def test_running_totals_match_cumulative_sum(table, groups, either_plan):
    weighted_df = table.withColumn("weight", length("id"))
    totals_df = with_running_totals(
        weighted_df, ["name"], [desc("value"), desc("id")], ["weight"]
    )
    expected = []
    for name, group in groups.items():
        running_totals = list(
            itertools.accumulate(len(key) for _, key in reversed(group))
        )
        expected += [
            (name, key, running_total, running_totals[-1])
            for (_, key), running_total in zip(reversed(group), running_totals)
        ]
    assert_same_rows(
        collect_sorted_rows(totals_df, "name", "id", "weight_so_far", "weight_total"),
        expected,
    )


def test_approx_rank_buckets_preserve_rows_and_stay_within_error_bound(table, groups):
    bucketed_df = with_approx_rank_buckets(
        table,
        ["name"],
        {"band": col("value")},
        col("id"),
        CUTOFF_POSITIONS[:3],
        rank_error=0.005,
    )
    bucket_by_key = {
        (name, key): bucket
        for name, key, bucket in collect_sorted_rows(bucketed_df, "name", "id", "band")
    }
    assert len(bucket_by_key) == table.count()
    for name, group in groups.items():
        tolerance = int(0.005 * len(group))
        actual_buckets = [bucket_by_key[name, key] for _, key in group]
        assert actual_buckets == sorted(actual_buckets)
        for rank, bucket in enumerate(actual_buckets, 1):
            assert (
                _band(rank - tolerance, len(group))
                <= bucket
                <= _band(rank + tolerance, len(group))
            )
