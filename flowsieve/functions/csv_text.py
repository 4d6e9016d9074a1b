"""Strict CSV parsing (RFC 4180).

Spark's built-in CSV reader repairs stray and unclosed quotes, and its casts accept ``1d`` or ``0x1p3`` as
numbers. Ingestion must reject such lines so that the bank can correct them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def split_csv_line(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null for a malformed record."""
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(is_plain, split(line, ",")).when(is_well_formed, raw_fields)


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field. An empty field, quoted or not, becomes null."""
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Return null for other text."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_label(text: Column) -> Column:
    """Parse 0 or 1 with optional surrounding spaces. Return null for other text."""
    digit = trim(text)
    return when(digit == "0", 0).when(digit == "1", 1)
