"""Column expressions for parsing CSV records when the schema is not known at planning time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# A quote opens a quoted field only at the start of a field; elsewhere, as in 12" PLATE, it is a literal character.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def extract_first_record(text: Column) -> Column:
    """Return the first non-empty record in a file's contents, or null if there is none."""
    field_pattern = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
    record = regexp_extract(
        text, rf"\A\uFEFF?+(?:\r?\n)*+({field_pattern}(?:,{field_pattern})*+)", 1
    )
    return nullif(strip_carriage_return(record), lit(""))


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted field."""
    closed_field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
    normalized_line = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = normalized_line.rlike(
        rf'\A(?:{closed_field_pattern})*+"{_QUOTED_TEXT}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)')
    )
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
