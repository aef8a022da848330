"""Input column aliases and schema checks that do not trigger a Spark job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from holdfast.functions.parsing import WHITE_SPACE

# Accepted invoice line headers after ``normalize_header``, keyed by canonical name.
LINE_ALIASES = {
    "invoice_no": ("invoice", "invoiceno", "invoice_no"),
    "stock_code": ("stockcode", "stock_code"),
    "description": ("description",),
    "quantity": ("quantity",),
    "invoice_date": ("invoicedate", "invoice_date"),
    "unit_price": ("price", "unitprice", "unit_price"),
    "customer_id": ("customer_id", "customerid", "customer_id_"),
    "country": ("country",),
}
REQUIRED_LINE_COLUMNS = (
    "invoice_date",
    "customer_id",
    "invoice_no",
    "quantity",
    "unit_price",
)
OPTIONAL_LINE_COLUMNS = ("stock_code", "description", "country")

# Additional aliases for stage tables written by other tools.
STAGE_ALIASES = {
    **LINE_ALIASES,
    "total_price": ("totalprice", "total_price"),
    "snapshot_date": ("snapshotdate", "snapshot_date"),
    "year_month": ("yearmonth", "year_month"),
    "rfm_recency_days": ("recencydays", "rfm_recency_days"),
    "value_tier": ("valuetier", "value_tier"),
}

LINE_KEY = ["invoice_date", "customer_id", "invoice_no"]
SNAPSHOT_KEY = ["customer_id", "snapshot_date"]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def normalize_header(name: str) -> str:
    return name.strip(WHITE_SPACE).lower().replace(" ", "_")


def canonicalize_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]] = STAGE_ALIASES
) -> DataFrame:
    """Normalize column names and resolve aliases. If several columns map to the same name, keep the leftmost."""
    alias_to_canonical = {
        alias: name for name, variants in aliases.items() for alias in variants
    }
    first_positions: dict[str, int] = {}
    for position, column in enumerate(df.columns):
        header = normalize_header(column)
        first_positions.setdefault(alias_to_canonical.get(header, header), position)
    if list(first_positions) == df.columns:
        return df
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional_df.select(
        *(col(f"_{position}").alias(name) for name, position in first_positions.items())
    )


def require_columns(df: DataFrame, names: Sequence[str], table_name: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Missing in {table_name}: {', '.join(missing)} (found {', '.join(df.columns)})"
        )


def existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in names if name in available]


def first_existing_column(df: DataFrame, *names: str) -> Column:
    """Return the first column in ``names`` that exists in ``df``, or a null string literal if none does."""
    matches = existing_columns(df, names)
    return col(matches[0]) if matches else lit(None).cast("string")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for reporting tools. Apply this last to keep sums exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
