"""Null-safe ratios and differences, and exact summation of monetary amounts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType, IntegralType

from holdfast.functions.parsing import finite_or_null

MONEY = DecimalType(38, 8)

# A trillion amounts below this limit can be summed without overflowing MONEY.
_MAX_EXACT_AMOUNT = 1e18
# Relative differences below this are treated as rounding error from floating-point multiplication.
_FLOAT_TOLERANCE = 1e-13
# Number of digits that fit in a long, with headroom to add every amount several times.
_LONG_DIGITS = 18


def is_exact_type(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, (DecimalType, IntegralType))


def decimal_part(amount: Column) -> Column:
    """Cast a floating-point amount to a decimal of scale 8, or return null if it is too large to sum safely."""
    return when(F.abs(amount) < _MAX_EXACT_AMOUNT, amount).cast(MONEY)


def remainder(amount: Column) -> Column:
    """Return the residual that ``decimal_part`` loses for a very large or high-precision amount, otherwise null."""
    residual = amount - zero_if_null(decimal_part(amount).cast("double"))
    return when(F.abs(residual) > F.abs(amount) * _FLOAT_TOLERANCE, residual)


def get_sum_function(df: DataFrame, col_name: str) -> Callable[..., Column]:
    """Return an order-independent sum function for the column's data type, with an optional ``over`` window.

    Floating-point sums can differ in the last bit between runs, which would reorder customers with equal revenue.
    Floating-point amounts are therefore summed as decimals, and only their rare residuals as doubles.
    """
    is_exact = is_exact_type(df, col_name)

    def sum_amounts(amount: Column | str, over: WindowSpec | None = None) -> Column:
        def apply_sum(values: Column) -> Column:
            return F.sum(values) if over is None else F.sum(values).over(over)

        if is_exact:
            return apply_sum(_to_column(amount))
        amounts = finite_or_null(_to_column(amount))
        decimal_sum = apply_sum(decimal_part(amounts)).cast("double")
        residual_sum = apply_sum(remainder(amounts))
        return coalesce(decimal_sum + residual_sum, decimal_sum, residual_sum)

    return sum_amounts


def get_fixed_point_columns(
    df: DataFrame, col_names: Sequence[str]
) -> dict[str, DecimalType]:
    """Return the columns that can be summed as fixed-point longs without overflow, mapped to their decimal types.

    Floating-point columns use the type of their ``decimal_part``. Requires one pass over the data.
    """
    dtypes = {
        name: df.schema[name].dataType if is_exact_type(df, name) else MONEY
        for name in col_names
    }
    dtypes = {
        name: dt
        for name, dt in dtypes.items()
        if isinstance(dt, DecimalType) and dt.scale <= _LONG_DIGITS
    }
    if not dtypes:
        return {}
    totals = df.agg(
        *(
            zero_if_null(F.sum(F.abs(finite_or_null(col(name))))).alias(name)
            for name in dtypes
        )
    ).first()
    return {
        name: dt
        for name, dt in dtypes.items()
        if totals[name] < 10 ** (_LONG_DIGITS - dt.scale)
    }


def to_units(amount: Column, dtype: DecimalType) -> Column:
    """Convert a column accepted by ``get_fixed_point_columns`` to a fixed-point long.

    Spark adds and copies longs much faster than high-precision decimals.
    """
    return (amount * lit(Decimal(10**dtype.scale))).cast("long")


def from_units(units: Column, dtype: DecimalType) -> Column:
    """Convert a sum of ``to_units`` values back to an exact decimal amount."""
    return (
        units.cast(DecimalType(_LONG_DIGITS + 1)) * lit(Decimal(1).scaleb(-dtype.scale))
    ).cast(dtype)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(
    numerator: Column | str, denominator: Column | str, otherwise: float | None = None
) -> Column:
    """Divide as doubles, returning ``otherwise`` if the denominator is 0 or either operand is null."""
    quotient = try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
    return quotient if otherwise is None else coalesce(quotient, lit(float(otherwise)))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(_to_column(value), lit(0))


def change(current: Column | str, previous: Column | str) -> Column:
    """Return ``current - previous``, treating a null operand as 0. The result is null if both are null."""
    return when(
        coalesce(current, previous).isNotNull(),
        zero_if_null(current) - zero_if_null(previous),
    )


def growth(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change, or null if ``previous`` is null or 0. A null ``current`` is treated as 0."""
    return ratio(zero_if_null(current) - _to_column(previous), previous)
