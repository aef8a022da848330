"""Salted many-to-one joins for skewed keys.

Rows are salted across all shuffle partitions, and each lookup row is replicated only to the salt values used by its
key. A rare key therefore needs just one copy, and no extra pass is required to detect hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from holdfast.limits import max_broadcast_rows, shuffle_partitions

_SALT_COLUMN = "_skew_salt"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    salt_by: Column | str,
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Left join to a ``lookup`` table with at most one row per key, using salting. ``salt_by`` should vary within a key.

    The lookup table is broadcast instead if ``max_lookup_rows`` is given and is within the broadcast limit.
    """
    if max_lookup_rows is not None and max_lookup_rows <= max_broadcast_rows(
        df.sparkSession
    ):
        return df.join(broadcast(lookup), join_keys, "left")
    salted = _with_salt(df, salt_by)
    salted_lookup = (
        salted.select(*join_keys, _SALT_COLUMN).distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def with_group_aggregates(
    df: DataFrame, group_cols: list[str], salt_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition. Null keys get nulls."""
    salted = _with_salt(df, salt_by)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(*group_cols).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *agg_exprs
    )
    return salted.join(
        groups.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN)),
        [*group_cols, _SALT_COLUMN],
        "left",
    ).drop(_SALT_COLUMN)


def _with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )
