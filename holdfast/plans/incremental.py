"""Incrementally updated tables. Applying a load is idempotent."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from holdfast.functions.dates import first_seen_on
from holdfast.functions.rules import risk_bucket
from holdfast.limits import broadcast_if_small
from holdfast.operators.activity import customer_activity
from holdfast.operators.cleaning import clean_transactions, ledger
from holdfast.operators.features import (
    DEFAULT_LOOKBACK_DAYS,
    compute_features_from_activity,
)
from holdfast.operators.joins import prefilter_customers
from holdfast.operators.skew import lookup_join
from holdfast.operators.snapshots import latest_snapshot
from holdfast.operators.uploads import get_accepted_uploads, get_invalid_uploads
from holdfast.sources.exports import read_landing_zone
from holdfast.sources.schema import SNAPSHOT_KEY, require_columns
from holdfast.sources.tables import write_table
from holdfast.sources.upserts import KeyedTable, by_month
from holdfast.sources.workspace import materialize, releasing_tables


class FeatureStore:
    """A monthly feature table that supports late-arriving data, stored with its source transactions and activity."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
    ):
        self._spark = spark
        self._lines_path = f"{base_dir}/lines"
        self._activity = KeyedTable(
            spark, f"{base_dir}/activity", ("customer_id",), light_keys=True
        )
        self._features = KeyedTable(
            spark,
            f"{base_dir}/features",
            tuple(SNAPSHOT_KEY),
            by_month("snapshot_date"),
            light_keys=True,
            gather=False,
        )
        self._lookback_days = lookback_days

    @releasing_tables()
    def apply(self, transactions: DataFrame, load_id: str) -> None:
        """Ingest a load of new and late-arriving transactions. A ``load_id`` must always identify the same rows.

        New months are added for all customers. Existing months are restated only for the customers in the load,
        starting from the first snapshot affected by their new transactions.
        """
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"A load id may hold only letters, digits, '_', '.' and '-', not {load_id!r}"
            )
        load_df = write_table(transactions, f"{self._lines_path}/load={load_id}")
        audit_cols = {"created_by": lit(load_id), "updated_by": lit(load_id)}
        if (changes := self._changed_features(load_df)) is not None:
            self._features.upsert(changes.withColumns(audit_cols), _preserve_created_by)

    def read(self, load_id: str) -> DataFrame:
        """Return the features, with ``row_state`` showing the given load's effect: inserted, restated or kept."""
        row_state = when(col("created_by") == load_id, "inserted").when(
            col("updated_by") == load_id, "restated"
        )
        return (
            self._features.read()
            .withColumn("row_state", row_state.otherwise("kept"))
            .drop("created_by", "updated_by")
        )

    def _changed_features(self, load_df: DataFrame) -> DataFrame | None:
        affected_customers = materialize(
            ledger(load_df)
            .groupBy("customer_id")
            .agg(
                first_seen_on(F.min("invoice_date")).alias("stale_from"),
                F.max("invoice_date").alias("newest"),
            ),
            "touched",
        )
        num_customers, stale_from, max_invoice_date = affected_customers.agg(
            count("*"), F.min("stale_from"), F.max("newest").cast("date")
        ).first()
        if not num_customers and self._features.exists():
            return None
        activity = self._renew_activity(load_df, affected_customers, num_customers)
        last_snapshot = (
            latest_snapshot(self._features.read()) if self._features.exists() else None
        )
        if last_snapshot is None:
            return compute_features_from_activity(
                self._activity.read(), None, None, self._lookback_days
            )

        stale_customers = broadcast_if_small(
            affected_customers.where(col("stale_from") <= last_snapshot), num_customers
        )
        restated_activity = materialize(
            activity.join(stale_customers, "customer_id", "semi"), "restating"
        )
        changes = _get_stale_features(
            compute_features_from_activity(
                restated_activity, stale_from, last_snapshot, self._lookback_days
            ),
            stale_customers,
        )
        if max_invoice_date <= last_snapshot:
            return changes
        new_period_start = last_snapshot + timedelta(days=1)
        return changes.unionByName(
            compute_features_from_activity(
                self._activity.read(),
                new_period_start,
                max_invoice_date,
                self._lookback_days,
            )
        )

    def _renew_activity(
        self, load_df: DataFrame, affected_customers: DataFrame, num_customers: int
    ) -> DataFrame:
        """Recompute and upsert activity for affected customers. Other transactions are not needed, even for new months."""
        history = ledger(
            self._spark.read.schema(load_df.schema)
            .parquet(self._lines_path)
            .drop("load")
        )
        activity = customer_activity(
            prefilter_customers(history, affected_customers, num_customers)
        )
        activity = materialize(
            activity.join(
                broadcast_if_small(affected_customers, num_customers),
                "customer_id",
                "semi",
            ),
            "activity",
        )
        self._activity.upsert(activity)
        return activity


class DeliveryTable:
    """Transactions from branch files, where the latest accepted delivery of a file name replaces all earlier ones.

    Each current delivery has a marker row with no transaction data, so it is tracked even if all its lines are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ("file_name",))

    def apply(self, landing_dir: str, manifest: DataFrame) -> DataFrame:
        """Ingest the files in a landing directory, and return the header report for the rejected files.

        ``manifest`` provides ``file_name``, ``file_id`` and ``received_at`` for each ``source_file`` in the directory.
        """
        require_columns(
            manifest,
            ["source_file", "file_name", "file_id", "received_at"],
            "the manifest",
        )
        landing = read_landing_zone(self._table.spark, landing_dir)
        latest_deliveries = (
            landing.files.where("accepted")
            .join(manifest, "source_file")
            .groupBy("file_name")
            .agg(F.max(struct("received_at", "file_id", "source_file")).alias("newest"))
            .select(
                "file_name",
                "newest.file_id",
                "newest.received_at",
                "newest.source_file",
            )
        )
        new_deliveries = materialize(
            self._unless_outdated(latest_deliveries), "winners"
        )
        raw_lines = lookup_join(
            landing.raw_lines,
            new_deliveries,
            ["source_file"],
            struct("*"),
            new_deliveries.count(),
        )
        transactions = clean_transactions(
            raw_lines.dropna(subset="file_id"),
            keep=["file_name", "file_id", "received_at"],
        )
        self._table.upsert(
            transactions.unionByName(
                new_deliveries.drop("source_file"), allowMissingColumns=True
            )
        )
        return landing.files.where(~col("accepted"))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .where(col("invoice_date").isNotNull())
            .drop("received_at")
        )

    def _unless_outdated(self, deliveries: DataFrame) -> DataFrame:
        """Keep deliveries newer than any stored version. Compares files, not lines, to avoid skew from large files."""
        if not self._table.exists():
            return deliveries
        version = struct("received_at", "file_id")
        current_versions = (
            self._table.read()
            .where(isnull("invoice_date"))
            .select("file_name", version.alias("in_force"))
        )
        joined = deliveries.join(current_versions, "file_name", "left")
        return joined.where(isnull("in_force") | (version > col("in_force"))).drop(
            "in_force"
        )


class ScoreHistory:
    """Churn probabilities by customer and date, corrected and extended by uploads from other teams."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._scores = KeyedTable(
            spark,
            f"{base_dir}/scores",
            tuple(SNAPSHOT_KEY),
            by_month("snapshot_date"),
            light_keys=True,
        )
        self._quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ("upload_id",))

    def create(self, scores: DataFrame) -> None:
        """Initialize the table from ``scores``. Customer ids are stored as strings to match the ids in uploads."""
        self._scores.create(
            scores.select(
                col("customer_id").cast("string").alias("customer_id"),
                "snapshot_date",
                "churn_probability",
                lit(None).cast("long").alias("upload_id"),
                lit(None).cast("timestamp_ntz").alias("received_at"),
                lit("kept").alias("row_state"),
            )
        )

    def merge(self, uploads: DataFrame) -> None:
        """Quarantine invalid uploads, and upsert accepted ones unless a newer version is already stored."""
        self._quarantine.upsert(get_invalid_uploads(uploads))
        accepted = get_accepted_uploads(uploads).withColumn(
            "row_state", lit("inserted")
        )
        self._scores.upsert(accepted, _drop_outdated_uploads)

    def read(self) -> DataFrame:
        """Return all scores. ``row_state`` shows whether a row was inserted or updated by an upload, or kept unchanged."""
        bucket = risk_bucket(col("churn_probability")).alias("risk_bucket")
        return self._scores.read().select(
            *SNAPSHOT_KEY, "churn_probability", bucket, "upload_id", "row_state"
        )

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


def _get_stale_features(
    features: DataFrame, affected_customers: DataFrame
) -> DataFrame:
    return (
        features.join(affected_customers, "customer_id")
        .where("snapshot_date >= stale_from")
        .select(*features.columns)
    )


def _preserve_created_by(stored: DataFrame, changes: DataFrame) -> DataFrame:
    stored_created_by = stored.select(*SNAPSHOT_KEY, col("created_by").alias("creator"))
    joined = changes.join(stored_created_by, SNAPSHOT_KEY, "left")
    return joined.withColumn("created_by", coalesce("creator", "created_by")).drop(
        "creator"
    )


def _drop_outdated_uploads(stored: DataFrame, changes: DataFrame) -> DataFrame:
    version = struct("received_at", "upload_id")
    current_versions = stored.select(
        *SNAPSHOT_KEY, version.alias("in_force"), col("row_state").alias("state_so_far")
    )
    return (
        changes.join(current_versions, SNAPSHOT_KEY, "left")
        .where(isnull("in_force") | (version >= col("in_force")))
        .withColumn(
            "row_state",
            when(col("state_so_far") != "inserted", "updated").otherwise("inserted"),
        )
        .drop("in_force", "state_so_far")
    )
