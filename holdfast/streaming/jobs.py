"""Structured Streaming jobs that update tables incrementally.

Each job stores its tables and checkpoints in its own folder and resumes from the checkpoint when restarted on that
folder. Without an ``interval``, it processes all available data and stops, which suits scheduled runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.operators.cleaning import (
    clean_transactions,
    purchases,
    get_rejected_lines,
)
from holdfast.operators.labels import DEFAULT_WINDOW_DAYS
from holdfast.sources import files
from holdfast.sources.tables import read_table
from holdfast.sources.upserts import UNPARTITIONED, KeyedTable, by_month
from holdfast.streaming import aggregates, sources


@dataclass(frozen=True)
class AppendJob:
    """Appends each row exactly once, using the commit log of Spark's file sink."""

    rows: DataFrame
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        return _configure_writer(self.rows.writeStream, self.folder, interval).start(
            f"{self.folder}/table", "parquet"
        )

    def read(self) -> DataFrame:
        spark = self.rows.sparkSession
        path = f"{self.folder}/table"
        return (
            read_table(spark, path, self.rows.schema)
            if files.exists(spark, path)
            else _create_empty_df(self.rows)
        )


@dataclass(frozen=True)
class UpsertJob:
    """Upserts rows by key. Updates contain totals rather than increments, so replaying a batch is idempotent."""

    updates: DataFrame
    folder: str
    keys: tuple[str, ...]
    partitioning: str = UNPARTITIONED

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self._store)
        return _configure_writer(writer, self.folder, interval).start()

    def read(self) -> DataFrame:
        table = self._table(self.updates.sparkSession)
        return table.read() if table.exists() else _create_empty_df(self.updates)

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.folder}/table", self.keys, self.partitioning)

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._table(batch_df.sparkSession).upsert(batch_df)


class LapseJob(UpsertJob):
    """Stores all inactivity gaps and filters them to lapses on read."""

    def read(self) -> DataFrame:
        return aggregates.lapses(super().read())


StreamJob = AppendJob | UpsertJob


def transactions_job(spark: SparkSession, inbox: str, folder: str) -> AppendJob:
    """Build a job that cleans raw lines as they arrive."""
    return AppendJob(
        clean_transactions(
            sources.read_file_stream(spark, inbox, sources.RAW_LINES_SCHEMA)
        ),
        folder,
    )


def quarantine_job(spark: SparkSession, inbox: str, folder: str) -> AppendJob:
    """Build a job that quarantines raw lines rejected during cleaning."""
    return AppendJob(
        get_rejected_lines(
            sources.read_file_stream(spark, inbox, sources.RAW_LINES_SCHEMA)
        ),
        folder,
    )


def daily_sales_job(spark: SparkSession, inbox: str, folder: str) -> UpsertJob:
    """Build a job that upserts sales totals by day and country."""
    updates = aggregates.daily_sales(_read_purchase_stream(spark, inbox))
    return UpsertJob(updates, folder, ("sale_date", "country"), by_month("sale_date"))


def customer_totals_job(spark: SparkSession, inbox: str, folder: str) -> UpsertJob:
    """Build a job that upserts each customer's lifetime totals."""
    updates = aggregates.customer_totals(_read_purchase_stream(spark, inbox))
    return UpsertJob(updates, folder, ("customer_id",))


def current_risk_job(spark: SparkSession, inbox: str, folder: str) -> UpsertJob:
    """Build a job that upserts each customer's latest valid score."""
    updates = aggregates.current_risk(
        sources.read_file_stream(spark, inbox, sources.SCORE_UPLOADS_SCHEMA)
    )
    return UpsertJob(updates, folder, ("customer_id",))


def lapses_job(
    spark: SparkSession, inbox: str, folder: str, lapse_days: int = DEFAULT_WINDOW_DAYS
) -> LapseJob:
    """Build a job that tracks when customers reach ``lapse_days`` of inactivity and when they reactivate."""
    updates = aggregates.find_inactivity_gaps(
        _read_purchase_stream(spark, inbox), lapse_days
    )
    return LapseJob(updates, folder, ("customer_id",))


def process_available_data(*jobs: StreamJob) -> None:
    """Run jobs concurrently until they have processed all available data."""
    queries = [job.start() for job in jobs]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def _read_purchase_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return purchases(
        sources.read_file_stream(spark, inbox, sources.INVOICE_LINES_SCHEMA)
    )


def _configure_writer(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> DataStreamWriter:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/checkpoint")
