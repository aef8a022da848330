"""Report filters for sales periods and snapshots, and a null-safe join for nullable grouping keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, last_day, lit

from holdfast.functions.dates import DateLike, as_date, month_start
from holdfast.operators.snapshots import filter_to_snapshot

LATEST = "latest"


@dataclass(frozen=True)
class Period:
    """An inclusive range of sale dates from ``start`` to ``end``; a missing bound leaves that side unbounded."""

    start: DateLike | None = None
    end: DateLike | None = None

    def covers(self, day: Column) -> Column:
        return self._overlaps(day, day)

    def touches_month(self, day: Column) -> Column:
        return self._overlaps(month_start(day), last_day(day))

    def sales(self, transactions: DataFrame) -> DataFrame:
        return transactions.where(self.covers(col("invoice_date").cast("date")))

    def _overlaps(self, range_start: Column, range_end: Column) -> Column:
        after_start = (
            range_end >= as_date(self.start, "period start")
            if self.start
            else lit(True)
        )
        before_end = (
            range_start <= as_date(self.end, "period end") if self.end else lit(True)
        )
        return after_start & before_end


ALL_TIME = Period()


def select_snapshots(history: DataFrame, snapshot: DateLike | None) -> DataFrame:
    """Return the rows for the given snapshot date, the latest snapshot for ``LATEST``, or all rows for ``None``."""
    if snapshot is None:
        return history
    return filter_to_snapshot(history, None if snapshot == LATEST else snapshot)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregates on their grouping columns, treating null keys as equal."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
