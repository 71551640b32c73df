"""Parsing of CSV batch lines with built-in string functions.

A batch file's lines are held as text rows (object key, line number, line).
Fields are split at commas outside double-quoted sections; a quoted field
loses its enclosing quotes and has doubled quotes undone. Everything runs in
the JVM as ordinary column expressions, so parsing is a narrow projection
that parallelises over lines, however the lines are grouped into files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide import config

# A comma followed by an even number of quote characters up to the end of the line.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Amount texts the gate and loader accept: sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Shape of an event time; validity of the calendar date is checked separately.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line into its raw field texts, quotes still in place; keeps trailing empty fields.

    Lines without a quote character (most of them) take a plain comma split;
    only quoted lines pay for the quote-aware pattern.
    """
    return F.when(line.contains('"'), F.split(line, _FIELD_SEPARATOR, -1)).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undo doubled quotes; other text is unchanged."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def fields_of(line: Column) -> Column:
    """Array of unquoted field texts of a raw line (trailing \\r removed)."""
    text = strip_cr(line)
    return F.when(text.contains('"'), F.transform(F.split(text, _FIELD_SEPARATOR, -1), unquote)) \
        .otherwise(F.split(text, ",", -1))


def field(fields: Column, position: int) -> Column:
    """1-based field of a parsed line; null when the line has fewer fields."""
    return F.try_element_at(fields, F.lit(position))


def is_gate_null(value: Column) -> Column:
    """True when the pre-load gate reads the field as missing."""
    return value.isNull() | value.isin(*config.GATE_NULL_TOKENS)


def loader_value(value: Column) -> Column:
    """The field as the loader stores it: empty, quoted-empty and NULL become null."""
    return F.when(value.isin(*config.LOADER_NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def is_number(value: Column) -> Column:
    return value.rlike(NUMBER_PATTERN)


def parse_amount(value: Column) -> Column:
    """Amount text as a double, null unless it is a plain decimal number."""
    return F.when(is_number(value), value.try_cast("double"))


def is_valid_timestamp(value: Column) -> Column:
    """True for real yyyy-MM-dd HH:mm:ss times (no 30 February, no year 0000)."""
    return (value.rlike(TIMESTAMP_PATTERN) & ~value.startswith("0000")
            & F.try_to_timestamp(value, F.lit(config.TIMESTAMP_FORMAT)).isNotNull())


def parse_timestamp(value: Column) -> Column:
    """Event-time text as a zone-less timestamp, null unless valid."""
    return F.when(is_valid_timestamp(value), F.to_timestamp_ntz(value, F.lit(config.TIMESTAMP_FORMAT)))
