"""Lenient parsers for exported text. They ignore padding and return null for invalid input, even in ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    decode,
    encode,
    inline,
    lit,
    lower,
    map_from_arrays,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    try_element_at,
    try_validate_utf8,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent missing values in exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_START = r"\A\p{IsWhite_Space}*+"
_END = r"\p{IsWhite_Space}*+\z"
_NUMBER = rf"{_START}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_END}"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIMESTAMP = rf"{_START}({_ISO_DATE}(?:(?={_END})|[ T]\d\d:\d\d(?::\d\d)?))(?:Z|[+-]\d\d:\d\d)?{_END}"
_US_TIMESTAMP = rf"{_START}(\d\d?)/(\d\d?)/({_YEAR}) (\d\d?:\d\d){_END}"

# Well-formed multi-byte UTF-8 sequences (RFC 3629), matched against bytes decoded as Latin-1.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone removes only spaces.

    Trimming by a character set is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    first_code = F.ascii(text)
    last_code = F.ascii(substring(text, -1, 1))
    is_trimmed = first_code.between(ord("!"), ord("~")) & last_code.between(
        ord("!"), ord("~")
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def null_if_marker(text: Column) -> Column:
    return when(~text.isin(*NULL_MARKERS), text)


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a manually entered label for comparison, returning null if it is empty."""
    return null_if_empty(lower(strip(text)))


def look_up(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up a key in a small static mapping, returning null if it is not found."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def clean_id(value: Column) -> Column:
    """Cast an ID to a string, removing surrounding whitespace and any ``.0`` suffix left by a float conversion."""
    return null_if_empty(
        regexp_extract(value.cast("string"), rf"(?s){_START}(.*?)(?:\.0)?{_END}", 1)
    )


def finite_or_null(number: Column) -> Column:
    """Cast to double, returning null for NaN, infinite or non-numeric values."""
    value = number.try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def finite_or_default(value: Column, default: float = 0.0) -> Column:
    """Cast to a finite double, falling back to ``default``."""
    return coalesce(finite_or_null(value), lit(float(default)))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent. A plain cast would also accept ``2d``."""
    number = regexp_extract(text.cast("string"), _NUMBER, 1).try_cast("double")
    # Overflow gives infinity, and infinity * 0 is NaN. Unlike a conditional, this lets Spark run the regex only once.
    return nanvl(number + number * 0, lit(None))


def parse_timestamp(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` or an ISO date with optional time as ``timestamp_ntz``, ignoring any zone offset."""
    is_us_format = text.contains("/") & text.rlike(_US_TIMESTAMP)
    iso_text = when(is_us_format, regexp_replace(text, _US_TIMESTAMP, "$3-$1-$2 $4"))
    return iso_text.otherwise(regexp_extract(text, _ISO_TIMESTAMP, 1)).try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date at the start of a string."""
    return regexp_extract(text.cast("string"), f"{_START}({_ISO_DATE})", 1).try_cast(
        "date"
    )


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a generator so that a downstream filter does not recompute them.

    Spark pushes a filter below a projection by inlining the expressions, but cannot push it below a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes. Only malformed values take the slow path."""
    latin1_text = decode(data.cast("binary"), "ISO-8859-1")
    valid_bytes = encode(
        regexp_replace(latin1_text, rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1"),
        "ISO-8859-1",
    )
    return coalesce(try_validate_utf8(data.cast("string")), valid_bytes.cast("string"))
