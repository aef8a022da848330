"""Read and write stage tables as Parquet, or as CSV with a header when the path ends in ``.csv``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructType

from holdfast.functions.parsing import (
    clean_id,
    finite_or_null,
    null_if_empty,
    parse_date,
    parse_timestamp,
)
from holdfast.operators.skew import lookup_join
from holdfast.sources import files
from holdfast.sources.schema import SNAPSHOT_KEY, canonicalize_columns, existing_columns
from holdfast.sources.workspace import Workspace, materialize, session_settings

Table = DataFrame | str

# RFC 4180 quoting that preserves surrounding whitespace and backslashes.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}
# An unquoted empty field is always null. Using a Unicode noncharacter as nullValue keeps "" as an empty string.
_CSV_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "lineSep": "\n",
    "nullValue": chr(0xFFFF),
}

# Entries allowed in a table directory: data files, partitions, and metadata written by Spark or this package.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-\d+.*|\w+=.*|\..*\.crc|\.spark-staging-.*|_SUCCESS|_temporary|_summary\.json"
)

# The writer sorts each task's rows by partition, which takes many times their shuffle size in memory.
_REBALANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Data types of the non-string stage columns, for tables read without a schema.
_STAGE_COLUMNS_BY_TYPE = {
    "timestamp_ntz": "invoice_date first_purchase last_purchase",
    "date": "snapshot_date",
    "int": "churn_label churn_flag action_flag_top15 r_score f_score m_score rfm_score",
    "bigint": "total_orders unique_skus recency_days tenure_days orders_last_30d orders_last_90d rfm_recency_days "
    "frequency",
    "double": "quantity unit_price total_price total_revenue total_items avg_basket_value avg_items_per_order "
    "avg_unique_skus avg_days_between_orders median_days_between_orders revenue_last_30d revenue_last_90d monetary "
    "churn_probability dynamic_threshold expected_loss budget_suggestion",
}
_STAGE_COLUMN_TYPES = {
    name: dtype
    for dtype, names in _STAGE_COLUMNS_BY_TYPE.items()
    for name in names.split()
}


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Only Parquet tables are partitioned."""
    spark = frame.sparkSession
    _validate_overwrite_target(spark, path)
    writer = frame.write.mode("overwrite")
    if is_csv(path):
        writer.options(**_CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        ).parquet(path)
    return read_table(spark, path, frame.schema)


def write_ordered(frame: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write a table globally sorted by ``keys``. The input is materialized first because a sort reads it twice."""
    with Workspace(frame.sparkSession) as workspace:
        return write_table(
            sort_skew_safe(workspace.store(frame, "unordered"), *keys), path
        )


def gather(frame: DataFrame, partition: str = "snapshot_date") -> DataFrame:
    """Rebalance and locally sort by ``partition``, so each task holds a few of its values or part of one."""
    # Spark drops the hint immediately unless adaptive query execution is enabled.
    with session_settings(frame.sparkSession, _REBALANCE_CONF, override=True):
        return frame.hint("rebalance", partition).sortWithinPartitions(partition)


def write_arranged(
    frame: DataFrame, path: str, partition: str = "snapshot_date"
) -> DataFrame:
    """Write the output of ``gather`` with bounded task sizes, regardless of input partitioning or session settings."""
    with session_settings(frame.sparkSession, _REBALANCE_CONF, override=True):
        return write_table(frame, path, [partition])


def write_gathered(frame: DataFrame, path: str, partition: str) -> DataFrame:
    """Rebalance and write a table, with few files per ``partition`` value and bounded task sizes for any input."""
    return write_arranged(gather(frame, partition), path, partition)


def write_history(frame: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned (Parquet) or globally sorted (CSV) by ``snapshot_date``."""
    return (write_ordered if is_csv(path) else write_gathered)(
        frame, path, "snapshot_date"
    )


def nullify_empty_strings(frame: DataFrame) -> DataFrame:
    """Convert empty strings to null for export, since most CSV readers treat them as missing values."""
    return frame.withColumns(
        {
            name: null_if_empty(col(name))
            for name, dtype in frame.dtypes
            if dtype == "string"
        }
    )


def with_record_numbers(frame: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` in file order. The input must be a CSV table as returned by ``read_table``."""
    indexed_df = frame.withColumns(
        {"_file": col("_metadata.file_name"), "_place": monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "placed")
    file_stats_df = indexed_df.groupBy("_file").agg(
        F.max("_place").alias("_last"), count("*").alias("_records")
    )
    cumulative_count = F.sum("_records").over(Window.orderBy("_file"))
    offsets_df = file_stats_df.select(
        "_file", (cumulative_count - col("_last")).alias("_shift")
    )
    joined_df = lookup_join(
        indexed_df, offsets_df, ["_file"], "_place", files.list_input_files(frame)[1]
    )
    return joined_df.select(
        *frame.columns, (col("_place") + col("_shift")).alias("record_no")
    )


def sort_skew_safe(frame: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``, breaking ties by source partition so that the rows of a hot key can span tasks."""
    return (
        frame.withColumn("_source", spark_partition_id())
        .orderBy(*keys, "_source")
        .drop("_source")
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with ``schema`` if given, otherwise with the canonical stage column names and types."""
    csv_reader = spark.read.options(**CSV_DIALECT, multiLine=True)
    if schema is None:
        return restore_types(
            csv_reader.csv(path)
            if is_csv(path)
            else _move_key_columns_first(spark.read.parquet(path))
        )
    if is_csv(path):
        return csv_reader.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def load(spark: SparkSession, table: Table) -> DataFrame:
    """Load a job input given as either a DataFrame or a stage table path."""
    return read_table(spark, table) if isinstance(table, str) else table


def restore_types(frame: DataFrame) -> DataFrame:
    """Canonicalize column names and cast string columns to their stage types. Invalid values become null."""
    renamed_df = canonicalize_columns(frame)
    string_columns = [
        field.name
        for field in renamed_df.schema
        if isinstance(field.dataType, StringType)
    ]
    conversions = {
        name: _cast_from_string(col(name), _STAGE_COLUMN_TYPES[name])
        for name in string_columns
        if name in _STAGE_COLUMN_TYPES
    }
    if conversions and "customer_id" in string_columns:
        conversions["customer_id"] = clean_id(col("customer_id"))
    return renamed_df.withColumns(conversions)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table's last write completed, based on its ``_SUCCESS`` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains non-table files, so that overwriting a mistyped path cannot delete them."""
    for name in files.list_entry_names(spark, path):
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} is not just a table written by Spark: it holds {name}"
            )


def _move_key_columns_first(frame: DataFrame) -> DataFrame:
    """Move the key columns to the front if ``snapshot_date`` is last, where Spark puts partition columns on read."""
    if frame.columns[-1] != "snapshot_date":
        return frame
    return frame.select(
        *dict.fromkeys(existing_columns(frame, SNAPSHOT_KEY) + frame.columns)
    )


def _cast_from_string(column: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return coalesce(
            parse_timestamp(column),
            when(parse_date(column).isNotNull(), column.try_cast(dtype)),
        )
    if dtype == "date":
        return parse_date(column)
    return finite_or_null(column).try_cast(dtype)
