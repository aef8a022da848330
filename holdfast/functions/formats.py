"""Number and date formatting for reports. Values round half away from zero, and nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_number,
    lit,
    when,
)

# Units for compact currency formatting, largest first: (divisor, suffix, decimal places).
MONEY_UNITS = ((1_000_000_000, "B", 2), (1_000_000, "M", 2), (1_000, "K", 1))


def _to_decimal(number: Column) -> Column:
    """Cast to six decimal places to remove floating-point error, so a computed 12.499999999 rounds like 12.5."""
    return number.try_cast("decimal(28,6)")


def format_with_commas(number: Column, decimals: int = 0) -> Column:
    """Format a number as ``1,234.5``. Rounds first because ``format_number`` would round half to even."""
    return format_number(F.round(number, decimals), decimals)


def percent(share: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``61.3%``."""
    return concat(format_with_commas(_to_decimal(share * 100), 1), lit("%"))


def whole_money(amount: Column) -> Column:
    """Format an amount in whole dollars, e.g. ``$1,234`` or ``-$12``."""
    rounded = F.round(_to_decimal(amount), 0)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_with_commas(F.abs(rounded))
    )


def compact_money(amount: Column) -> Column:
    """Format an amount as ``$1.23B``, ``$1.23M``, ``$1.2K`` or ``$123``, choosing the unit by absolute value."""
    value = _to_decimal(amount)
    unit_cases = [
        when(
            F.abs(value) >= divisor,
            concat(format_with_commas(value / divisor, decimals), lit(suffix)),
        )
        for divisor, suffix, decimals in MONEY_UNITS
    ]
    return concat(lit("$"), coalesce(*unit_cases, format_with_commas(value)))


def format_long_date(date_col: Column) -> Column:
    """Format a date as ``05 Jan 2024``."""
    return date_format(date_col, "dd MMM yyyy")


def format_short_date(date_col: Column) -> Column:
    """Format a date as ``31/01/2024``."""
    return date_format(date_col, "dd/MM/yyyy")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns in order, treating nulls as empty strings."""
    return concat_ws(
        "",
        *(
            lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ),
    )
