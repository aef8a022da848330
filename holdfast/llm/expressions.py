"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, crc32, explode, lit, transform

# In Java regexes, whitespace is exactly the six ASCII characters that delimit words.
WORD = r"\S+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for each array element."""
    return transform(array(value), body)[0]


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from all training. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(True)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is passed through ``explode`` so that a downstream filter reuses its result instead of recomputing it.
    """
    struct_col = unique_column_name(df, "_fields")
    exploded = df.withColumn(struct_col, explode(array(struct)))
    fields = exploded.schema[struct_col].dataType.names
    return exploded.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)
