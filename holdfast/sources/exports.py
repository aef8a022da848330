"""Read raw CSV files as string columns, using one parser for all file sizes and each file's own header."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from holdfast.functions.csv_text import extract_first_record, split_fields, unquote
from holdfast.functions.parsing import (
    decode_utf8,
    look_up,
    null_if_empty,
    null_if_marker,
    strip,
)
from holdfast.operators.skew import lookup_join
from holdfast.sources import files
from holdfast.sources.records import assemble_csv_records, read_text_lines
from holdfast.sources.schema import (
    LINE_ALIASES,
    OPTIONAL_LINE_COLUMNS,
    REQUIRED_LINE_COLUMNS,
    MissingColumnsError,
)
from holdfast.sources.workspace import materialize, scratch_path

HEADER_REPORT_COLUMNS = (
    "column_count",
    "missing_required",
    "missing_optional",
    "accepted",
)
EMPTY = "empty"
UNCLOSED_QUOTE = "unclosed_quote"
MISSING_COLUMNS = "missing_columns"
LOADED = "loaded"

# Metadata files that Spark and this package write alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|_summary\.json")
# File name prefix for copies of hidden files.
_HIDDEN_COPY_PREFIX = "holdfast-copy-of-"


@dataclass(frozen=True)
class LandingZone:
    """Parsed contents of a landing directory. Both DataFrames identify the file in ``source_file``.

    ``files`` has the header report and ``status`` of every file. Only loaded files are ``accepted``.
    ``records`` has the data records of all files, with raw field values and the file's ``accepted`` flag.
    """

    files: DataFrame
    records: DataFrame

    @property
    def raw_lines(self) -> DataFrame:
        return self.records.where("accepted").drop("accepted")

    @property
    def lines(self) -> DataFrame:
        """The accepted lines, with missing-value markers such as ``NA`` converted to null."""
        return self.raw_lines.withColumns(
            {name: null_if_marker(col(name)) for name in LINE_ALIASES}
        )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more CSV files with headers as canonically named string columns, dropping undecodable bytes.

    Returns the known columns found in at least one header. Raises if a file lacks a required column or ends inside
    a quoted field.
    """
    landing = read_landing_zone(spark, path)
    rejected_file = when(
        col("status").isin(UNCLOSED_QUOTE, MISSING_COLUMNS), struct("*")
    )
    presence_flags = [
        bool_or(~col("missing_optional").contains(name)).alias(name)
        for name in LINE_ALIASES
    ]
    summary = (
        landing.files.where(col("status") != EMPTY)
        .agg(F.min(rejected_file).alias("refused"), *presence_flags)
        .first()
    )
    if summary.refused and summary.refused.status == UNCLOSED_QUOTE:
        raise ValueError(f"{summary.refused.source_file} ends inside a quoted field")
    if summary.refused:
        raise MissingColumnsError(
            f"Missing in {summary.refused.source_file}: {summary.refused.missing_required}"
        )
    if not summary.invoice_no:
        raise MissingColumnsError(
            f"Missing in {path}, which has no header: {', '.join(REQUIRED_LINE_COLUMNS)}"
        )
    return landing.raw_lines.select(*(name for name in LINE_ALIASES if summary[name]))


def read_landing_zone(spark: SparkSession, directory: str) -> LandingZone:
    """Read each file in a directory using its own header. Invalid files are reported without blocking the others."""
    lines_df = read_text_lines(spark, directory, *_copy_hidden_files(spark, directory))
    parsed = assemble_csv_records(lines_df)
    # Empty files produce no lines, so they appear only in the file listing.
    files_df, file_count = files.list_input_files(lines_df)
    headers_df = parsed.headers.join(
        parsed.unclosed.withColumn("is_unclosed", lit(True)), "file", "full"
    )
    report_df = materialize(
        _build_file_report(
            files_df.join(
                headers_df, _normalize_uri("path") == _normalize_uri("file"), "left"
            )
        ),
        "headers",
    )

    layouts_df = report_df.select(
        "file",
        "source_file",
        "accepted",
        "positions",
        col("start").alias("header_start"),
    )
    data_df = lookup_join(
        parsed.records, layouts_df, ["file"], "start", file_count
    ).where("start != header_start")
    fields_df = data_df.withColumn("fields", split_fields(col("record"))).select(
        "source_file",
        "accepted",
        *(
            get("fields", col("positions")[name] - 1).alias(name)
            for name in LINE_ALIASES
        ),
    )
    records_df = fields_df.withColumns(
        {name: unquote(null_if_empty(col(name))) for name in LINE_ALIASES}
    )
    return LandingZone(
        report_df.select("source_file", *HEADER_REPORT_COLUMNS, "status"), records_df
    )


def export_signature(spark: SparkSession, path: str) -> list:
    """Return a fingerprint that changes when an export file is added, removed, renamed or rewritten."""
    files_df = spark.read.format("binaryFile").load(path)
    stats_df = files_df.agg(
        count("*"),
        F.sum("length"),
        bit_xor(xxhash64("path", "length", "modificationTime")),
    )
    return [
        *stats_df.first(),
        *(
            f"{hidden_path} {files.get_file_version(spark, hidden_path)}"
            for hidden_path in _list_hidden_data_files(spark, path)
        ),
    ]


def check_headers(files_df: DataFrame, content_column: str = "file_bytes") -> DataFrame:
    """Replace a binary column of file contents with a header report, so invalid files can be rejected on arrival."""
    headers_df = files_df.withColumn(
        "record", extract_first_record(decode_utf8(col(content_column)))
    )
    return _match_headers(headers_df.drop(content_column)).drop("positions")


def _list_hidden_data_files(spark: SparkSession, directory: str) -> list[str]:
    return [
        path
        for path in files.list_hidden_files(spark, directory)
        if not _METADATA_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    ]


def _copy_hidden_files(spark: SparkSession, directory: str) -> list[str]:
    """Copy hidden files such as ``_north.csv``, which Spark's readers skip, to visible names in a scratch directory."""
    if not (hidden_paths := _list_hidden_data_files(spark, directory)):
        return []
    scratch_dir = scratch_path(spark, "hidden")
    for path in hidden_paths:
        files.copy_file(
            spark, path, f"{scratch_dir}/{_HIDDEN_COPY_PREFIX}{path.rpartition('/')[2]}"
        )
    return [scratch_dir]


def _build_file_report(headers_df: DataFrame) -> DataFrame:
    file_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    status = (
        when(col("is_unclosed"), UNCLOSED_QUOTE)
        .when(col("column_count") == 0, EMPTY)
        .when(col("accepted"), LOADED)
        .otherwise(MISSING_COLUMNS)
    )
    matched_df = _match_headers(
        headers_df.withColumn(
            "source_file", regexp_replace(file_name, f"^{_HIDDEN_COPY_PREFIX}", "")
        )
    )
    return matched_df.withColumns({"status": status, "accepted": status == LOADED})


def _normalize_uri(column_name: str) -> Column:
    """Collapse the slashes after the URI scheme so that ``file:/x`` and ``file:///x`` compare equal."""
    return regexp_replace(column_name, ":/+", ":/")


def _match_headers(headers_df: DataFrame) -> DataFrame:
    """Parse the header ``record`` into the report columns and ``positions`` (1-based, or 0 for a missing column)."""
    alias_to_canonical = {
        alias: name for name, aliases in LINE_ALIASES.items() for alias in aliases
    }

    def to_canonical_name(field: Column) -> Column:
        return look_up(
            alias_to_canonical,
            replace(lower(strip(unquote(field))), lit(" "), lit("_")),
        )

    def format_missing_columns(names: Sequence[str]) -> Column:
        return concat_ws(
            ",", *(when(col("positions")[name] == 0, name) for name in names)
        )

    columns = coalesce(
        transform(split_fields(col("record")), to_canonical_name), array()
    )
    positions = struct(
        *(
            array_position("columns", name).cast("int").alias(name)
            for name in LINE_ALIASES
        )
    )
    return (
        headers_df.withColumn("columns", columns)
        .withColumns({"positions": positions, "column_count": size("columns")})
        .withColumn("missing_required", format_missing_columns(REQUIRED_LINE_COLUMNS))
        .withColumn("missing_optional", format_missing_columns(OPTIONAL_LINE_COLUMNS))
        .withColumn("accepted", col("missing_required") == "")
        .drop("record", "columns")
    )
