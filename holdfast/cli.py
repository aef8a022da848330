"""Command-line interface. Each subcommand passes its arguments to a job function as keyword arguments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from holdfast.model.classifiers import DEFAULT_TREES
from holdfast.plans import (
    batch,
    closing,
    customer_pages,
    ingestion,
    kpi_tables,
    report_model,
    stages,
)
from holdfast.session import build_session
from holdfast.streaming import jobs

_STREAMING_JOBS = {
    "transactions": jobs.transactions_job,
    "quarantine": jobs.quarantine_job,
    "daily-sales": jobs.daily_sales_job,
    "customer-totals": jobs.customer_totals_job,
    "current-risk": jobs.current_risk_job,
    "lapses": jobs.lapses_job,
}

_OPTIONS = {
    "start": {"help": "first day of the range, yyyy-MM-dd"},
    "end": {"help": "last day of the range, yyyy-MM-dd"},
    "lookback-days": {
        "type": int,
        "help": "days that basket and cadence features look back; 0 for all (default 365)",
    },
    "window-days": {
        "type": int,
        "help": "days without a purchase that count as churn (default 90)",
    },
    "active-by": {
        "nargs": "?",
        "const": "total_orders",
        "help": "keep only rows in which this count is positive",
    },
    "cutoff": {
        "help": "first day of the holdout (default: the last three labeled months)"
    },
    "trees": {
        "type": int,
        "nargs": "?",
        "const": DEFAULT_TREES,
        "help": "also try boosted trees, by default 300",
    },
    "segments": {"help": "a segment table to attach to the scores"},
    "model-folder": {"help": "a new folder in which to save the winning model"},
    "only-flagged": {
        "action": "store_true",
        "help": "keep only customers flagged for churn",
    },
    "only-action-list": {
        "action": "store_true",
        "help": "keep only customers on the top list",
    },
    "snapshot": {"help": "the snapshot date (default: the latest)"},
    "selected": {
        "help": "the date as of which customers are shown (default: the latest snapshot)"
    },
    "customers": {
        "help": "a table with the customer_id of those to publish (default: everyone)"
    },
    "top-n": {
        "type": int,
        "help": "length of the country and product rankings (default 10)",
    },
    "keep": {
        "choices": _STREAMING_JOBS,
        "required": True,
        "help": "the table to keep current",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute' (default: catch up and end)"
    },
    "resume": {
        "action": "store_true",
        "help": "keep the stages that an earlier attempt finished",
    },
    "stop-after": {"choices": batch.OUTPUTS, "help": "the last stage to run"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    options.pop("job")(build_session(), **options)


def _run_batch(
    spark: SparkSession,
    export: str,
    folder: str,
    resume: bool = False,
    stop_after: str = batch.OUTPUTS[-1],
    **settings,
) -> None:
    """Run the full batch pipeline, from a raw CSV export to the latest extracts."""
    result = batch.run_batch(
        spark, export, folder, batch.BatchSettings(**settings), resume, stop_after
    )
    result.inventory().show(truncate=False)


def _initialize_histories(spark: SparkSession, transactions: str, folder: str) -> None:
    """Train a model and initialize the history tables that each monthly close appends to."""
    closing.RetentionBooks(spark, folder).open(transactions)


def _close_month(
    spark: SparkSession, transactions: str, folder: str, month: str
) -> None:
    """Append the month containing the given date to the history tables, leaving earlier decisions unchanged."""
    closing.RetentionBooks(spark, folder).close(transactions, month)


def _write_report_model(
    spark: SparkSession, transactions: str, scores: str, folder: str
) -> None:
    """Write the report's fact and dimension tables and print a summary of their relationships."""
    report_model.refresh_report_model(spark, transactions, scores, folder).show(
        truncate=False
    )


def _run_stream(
    spark: SparkSession, inbox: str, folder: str, keep: str, interval: str | None = None
) -> None:
    """Incrementally update a table from the Parquet files arriving in a directory."""
    _STREAMING_JOBS[keep](spark, inbox, folder).start(interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast",
        description="Customer retention analytics on Apache Spark.",
        epilog="A table whose path ends in .csv is headed CSV; any other is Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, positionals: str, options: str = ""
    ) -> None:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for positional in positionals.split():
            subparser.add_argument(positional)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    add_command(
        "run",
        _run_batch,
        "export folder",
        "lookback-days window-days cutoff trees resume stop-after",
    )
    add_command("open", _initialize_histories, "transactions folder")
    add_command("close", _close_month, "transactions folder month")
    add_command("clean", ingestion.build_transactions, "export output")
    add_command("quarantine", ingestion.build_quarantine, "export output")
    add_command("ingest", ingestion.ingest_landing, "folder output refused_output")
    add_command(
        "reconcile", ingestion.reconcile_landing, "folder output quarantine_output"
    )
    add_command(
        "features",
        stages.build_features,
        "transactions output",
        "start end lookback-days",
    )
    add_command(
        "labels",
        stages.build_labels,
        "transactions features output",
        "window-days active-by",
    )
    add_command("segments", stages.build_segments, "transactions output", "start end")
    add_command(
        "scores", stages.build_scores, "labeled output report", "segments cutoff trees"
    )
    add_command(
        "train", stages.train_model, "labeled report", "model-folder cutoff trees"
    )
    add_command("apply", stages.apply_model, "model features output", "segments")
    add_command(
        "actions",
        stages.build_actions,
        "scores output",
        "only-flagged only-action-list",
    )
    add_command("export", stages.export_history, "history output")
    add_command("extract", stages.extract_snapshot, "history output", "snapshot")
    add_command("targets", stages.extract_targets, "scores output", "snapshot")
    add_command("report-model", _write_report_model, "transactions scores folder")
    add_command(
        "kpis",
        kpi_tables.publish_kpis,
        "transactions scores actions folder",
        "start end snapshot top-n",
    )
    add_command(
        "customers",
        customer_pages.publish_customer_pages,
        "transactions scores folder",
        "selected customers",
    )
    add_command("stream", _run_stream, "inbox folder", "keep interval")
    return parser
