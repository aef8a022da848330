"""Snapshot selection for history tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, lit

from holdfast.functions.dates import DateLike, as_date
from holdfast.operators.decisions import TARGET_FLAG_COLUMN
from holdfast.sources.schema import require_columns


@dataclass(frozen=True)
class SnapshotDates:
    """The distinct snapshot dates of a table, in ascending order. There is at most one per calendar day."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, history: DataFrame) -> SnapshotDates:
        return cls(tuple(sorted(history.agg(collect_set("snapshot_date")).first()[0])))

    @property
    def latest(self) -> Column:
        return lit(self.dates[-1] if self.dates else None).cast("date")

    def before(self, day: Column) -> Column:
        """Return the latest snapshot date before ``day``, which is not always the previous month-end."""
        snapshot_dates = lit(list(self.dates)).cast("array<date>")
        return array_max(F.filter(snapshot_dates, lambda snapshot: snapshot < day))


def latest_snapshot(history: DataFrame) -> date | None:
    return history.agg(F.max("snapshot_date")).first()[0]


def filter_to_snapshot(
    history: DataFrame, snapshot: DateLike | None = None
) -> DataFrame:
    """Filter to one snapshot, the latest by default. The date is passed as a literal to enable partition pruning."""
    snapshot_date = (
        as_date(snapshot, "snapshot") if snapshot else latest_snapshot(history)
    )
    return history.where(col("snapshot_date") == lit(snapshot_date).cast("date"))


def get_target_list(scores: DataFrame) -> DataFrame:
    """Return the rows on the target list, regardless of their churn flag."""
    require_columns(scores, [TARGET_FLAG_COLUMN], "scores")
    return scores.where(col(TARGET_FLAG_COLUMN) == 1)
