"""End-to-end retention batch pipeline, from a raw CSV export to score and action histories and their latest extracts."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from holdfast.operators.features import DEFAULT_LOOKBACK_DAYS
from holdfast.operators.labels import DEFAULT_WINDOW_DAYS
from holdfast.operators.profiling import union_by_name, compute_table_counts
from holdfast.plans import ingestion, stages
from holdfast.sources import files
from holdfast.sources.exports import export_signature
from holdfast.sources.tables import is_write_complete, read_table

log = logging.getLogger(__name__)

HISTORY_TABLES = (
    "transactions",
    "features",
    "labeled",
    "segments",
    "scores",
    "actions",
)
EXTRACTS = ("latest_scores", "latest_actions", "ops_targets")
OUTPUTS = (*HISTORY_TABLES, *EXTRACTS)
REPORT_FILE = "model_report.txt"
_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class BatchSettings:
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    window_days: int = DEFAULT_WINDOW_DAYS
    cutoff: str | None = None
    trees: int = 0


@dataclass(frozen=True)
class BatchResult:
    """The output ``tables`` of a run by name, and the names of those ``reused`` from an earlier attempt."""

    tables: Mapping[str, DataFrame]
    reused: tuple[str, ...]

    def inventory(self) -> DataFrame:
        """Return the row, customer and snapshot counts of each table, computed from the stored data."""
        counts = union_by_name(
            _count_output(name, table) for name, table in self.tables.items()
        )
        return counts.withColumn("reused", col("output_name").isin(*self.reused))


def output_path(output_dir: str, name: str) -> str:
    """Return the path of an output. History tables are Parquet; extracts are CSV so that users can open them."""
    return f"{output_dir}/{name}.csv" if name in EXTRACTS else f"{output_dir}/{name}"


def run_batch(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    settings: BatchSettings = BatchSettings(),
    resume: bool = False,
    stop_after: str = OUTPUTS[-1],
) -> BatchResult:
    """Run the stages in order, each reading the stored outputs of upstream stages. Stop at the first failure.

    With ``resume``, stages completed by an earlier attempt are reused, unless the export or the settings have changed.
    """
    if stop_after not in OUTPUTS:
        raise ValueError(
            f"No stage is named {stop_after!r}; choose from {', '.join(OUTPUTS)}"
        )
    run_config = {
        "export": export_path,
        "export_signature": export_signature(spark, export_path),
        **asdict(settings),
    }
    reusable_stages = (
        _get_completed_stages(spark, output_dir, run_config) if resume else []
    )
    builders = _stage_builders(spark, export_path, output_dir, settings)

    tables: dict[str, DataFrame] = {}
    for name in OUTPUTS[: OUTPUTS.index(stop_after) + 1]:
        path = output_path(output_dir, name)
        if name in reusable_stages:
            log.info("Keeping %s", path)
            tables[name] = read_table(spark, path)
            continue
        # Before rebuilding a stage, invalidate earlier results for it and for all later stages.
        _record_progress(spark, output_dir, run_config, list(tables))
        tables[name] = builders[name](tables, path)
        _record_progress(spark, output_dir, run_config, list(tables))
    return BatchResult(
        tables, tuple(name for name in tables if name in reusable_stages)
    )


def _stage_builders(
    spark: SparkSession, export_path: str, output_dir: str, settings: BatchSettings
) -> dict[str, Callable[[Mapping[str, DataFrame], str], DataFrame]]:
    report_path = f"{output_dir}/{REPORT_FILE}"
    return {
        "transactions": lambda tables, path: ingestion.build_transactions(
            spark, export_path, path
        ),
        "features": lambda tables, path: stages.build_features(
            spark, tables["transactions"], path, lookback_days=settings.lookback_days
        ),
        "labeled": lambda tables, path: stages.build_labels(
            spark,
            tables["transactions"],
            tables["features"],
            path,
            settings.window_days,
        ),
        "segments": lambda tables, path: stages.segment_features(
            spark, tables["features"], path
        ),
        "scores": lambda tables, path: stages.build_scores(
            spark,
            tables["labeled"],
            path,
            report_path,
            tables["segments"],
            settings.cutoff,
            settings.trees,
        ),
        "actions": lambda tables, path: stages.build_actions(
            spark, tables["scores"], path
        ),
        "latest_scores": lambda tables, path: stages.extract_snapshot(
            spark, tables["scores"], path
        ),
        "latest_actions": lambda tables, path: stages.extract_snapshot(
            spark, tables["actions"], path
        ),
        "ops_targets": lambda tables, path: stages.extract_targets(
            spark, tables["scores"], path
        ),
    }


def _record_progress(
    spark: SparkSession, output_dir: str, run_config: dict, completed_stages: list[str]
) -> None:
    files.write_text(
        spark,
        f"{output_dir}/{_PROGRESS_FILE}",
        json.dumps({"run": run_config, "finished": completed_stages}, indent=2),
    )


def _get_completed_stages(
    spark: SparkSession, output_dir: str, run_config: dict
) -> list[str]:
    """Return the stages recorded as completed for this run config, stopping at the first incomplete output."""
    progress = json.loads(
        files.read_marker(spark, f"{output_dir}/{_PROGRESS_FILE}") or "{}"
    )
    completed_stages = []
    for name in progress["finished"] if progress.get("run") == run_config else ():
        if not is_write_complete(spark, output_path(output_dir, name)):
            break
        completed_stages.append(name)
    return completed_stages


def _count_output(name: str, table: DataFrame) -> DataFrame:
    metrics = []
    if "snapshot_date" in table.columns:
        metrics.append(count_distinct("snapshot_date").alias("snapshot_count"))
        metrics.append(F.max("snapshot_date").alias("latest_snapshot"))
    return compute_table_counts(table, metrics, stored=name in HISTORY_TABLES).select(
        lit(name).alias("output_name"), "*"
    )
