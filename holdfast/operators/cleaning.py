"""Clean raw or typed invoice lines into the transactions table that all downstream jobs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StringType

from holdfast.functions.arithmetic import is_exact_type, zero_if_null, get_sum_function
from holdfast.functions.parsing import (
    clean_id,
    pushdown_barrier,
    finite_or_null,
    null_if_marker,
    parse_number,
    parse_timestamp,
)
from holdfast.sources.schema import (
    LINE_ALIASES,
    LINE_KEY,
    REQUIRED_LINE_COLUMNS,
    canonicalize_columns,
    existing_columns,
    require_columns,
)

TRANSACTION_COLUMNS = (
    "invoice_date",
    "invoice_no",
    "customer_id",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "total_price",
    "country",
)
# Lines rejected for these reasons are well-formed, but represent returns or free items.
NON_SALE_REASONS = ("quantity_not_positive", "price_not_positive")

_PARSERS = {
    "invoice_date": parse_timestamp,
    "customer_id": clean_id,
    "quantity": parse_number,
    "unit_price": parse_number,
}


def clean_transactions(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines into typed sales, accepting any known column alias. Supports batch and streaming input.

    Drops returns, free items and lines missing a date, customer or invoice. Does not deduplicate.
    ``keep`` lists extra columns to pass through, such as the source file.
    """
    return _with_line_total(
        _parse_raw_lines(raw_df, keep).where(_rejection_reason().isNull()), keep
    )


def get_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the lines that ``clean_transactions`` drops, unmodified, with the first matching rejection ``reason``."""
    original = struct("*").alias("original")
    parsed_df = _parse_raw_lines(raw_df.select(original, "*"), ["original"])
    return parsed_df.select("original.*", _rejection_reason().alias("reason")).where(
        col("reason").isNotNull()
    )


def purchases(lines: DataFrame) -> DataFrame:
    """Filter already typed lines to sales. The predicates are pushed down to the file scan."""
    require_columns(lines, REQUIRED_LINE_COLUMNS, "invoice lines")
    is_sale = (_nan_to_null(lines, "quantity") > 0) & (
        _nan_to_null(lines, "unit_price") > 0
    )
    return _with_line_total(_with_keys(lines).where(is_sale))


def ledger(transactions: DataFrame) -> DataFrame:
    """Normalize a transactions table for aggregation, whether or not this module cleaned it.

    Drops lines with a null key, derives ``total_price`` if absent, and fills missing totals and quantities with 0.
    Negative lines are kept, so returns in an unfiltered table offset sales.
    """
    require_columns(transactions, LINE_KEY, "transactions")
    lines = _with_keys(transactions)
    if "total_price" not in lines.columns:
        require_columns(
            lines, ["quantity", "unit_price"], "transactions without total_price"
        )
        lines = lines.withColumn("total_price", col("quantity") * col("unit_price"))
    return lines.withColumns(
        {
            "invoice_date": col("invoice_date").cast("timestamp_ntz"),
            "total_price": zero_if_null(_nan_to_null(lines, "total_price")),
            "quantity": (
                zero_if_null(_nan_to_null(lines, "quantity"))
                if "quantity" in lines.columns
                else lit(0)
            ),
        }
    )


def sum_revenue(
    transactions: DataFrame, amount: Column | str = "total_price"
) -> Column:
    """Sum the line totals of a table's ``ledger``, or their subtotals. The result is independent of row order."""
    return get_sum_function(ledger(transactions), "total_price")(amount)


def _parse_raw_lines(raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    lines = canonicalize_columns(raw_df, LINE_ALIASES)
    require_columns(lines, REQUIRED_LINE_COLUMNS, "raw lines")
    fields = {
        name: _parse_field(lines, name)
        for name in existing_columns(lines, list(LINE_ALIASES))
    }
    return lines.select(*keep, pushdown_barrier(fields))


def _parse_field(lines: DataFrame, name: str) -> Column:
    if name == "invoice_date" and not isinstance(
        lines.schema[name].dataType, StringType
    ):
        return col(name).cast("timestamp_ntz")
    text = null_if_marker(col(name).cast("string"))
    return _PARSERS[name](text) if name in _PARSERS else text


def _rejection_reason() -> Column:
    return (
        when(isnull("invoice_date"), "bad_date")
        .when(isnull("customer_id"), "no_customer")
        .when(isnull("invoice_no"), "no_invoice")
        .when(isnull("quantity"), "bad_quantity")
        .when(isnull("unit_price"), "bad_price")
        .when(col("quantity") <= 0, "quantity_not_positive")
        .when(col("unit_price") <= 0, "price_not_positive")
    )


def _nan_to_null(lines: DataFrame, name: str) -> Column:
    """Replace non-finite values with null, because Spark treats NaN as greater than 0."""
    return col(name) if is_exact_type(lines, name) else finite_or_null(col(name))


def _with_keys(lines: DataFrame) -> DataFrame:
    for name in LINE_KEY:
        lines = lines.where(col(name).isNotNull())
    return lines


def _with_line_total(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    with_total_df = lines.withColumn("total_price", col("quantity") * col("unit_price"))
    return with_total_df.select(
        *keep, *existing_columns(with_total_df, TRANSACTION_COLUMNS)
    )
