"""Splitting and converting CSV records held as text, with built-in expressions.

Delivered files arrive as one row per CSV record.  A record is split into its
fields by Spark's own CSV reader (``from_csv``), checked against a strict
field grammar, and each field is converted with ordinary Column
expressions, so the whole path runs in the JVM under code generation; no
Python touches a row.

CSV rules (comma separated, ``"`` quoting):

* a field is either wholly quoted, ``"..."`` with ``""`` standing for one
  quote and commas and line breaks allowed inside, or unquoted text with no
  comma and no quote;
* an unquoted empty field is null;
* a quoted empty field ``""`` is null in a table's force-null columns, an
  empty string in other text columns, and an invalid value in other numeric
  and timestamp columns;
* text is never trimmed, except that a value longer than its column's limit
  is cut back to the limit when everything beyond the limit is spaces.

Accepted timestamp texts, chosen per file by the sender:
``yyyy-MM-dd[ HH:mm:ss]``, ``M/d/yyyy[ h:mm:ss AM|PM]`` and
``MM/dd/yyyy[ HH:mm:ss]``.  A value must name a real calendar time:
``2/30/2016``, a bare year or an hour of 13 PM are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions._cols import ColumnOrName, col

# One quoted field (possessive loops keep Java's regex engine from recursing
# on long fields) or one unquoted field; a well-formed record is a
# comma-separated sequence of them.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
RECORD_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"

# Marker the CSV reader puts in place of an unquoted empty field, so that it
# differs from a quoted empty one; no real text contains it.
NULL_MARK = "\u0000\u0001null"
MALFORMED = "_malformed"

# Accepted number texts.  ``\z`` is the very end; ``$`` would let a final line break pass.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Accepted timestamp texts.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
US_12H_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?: [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M)?\z"
US_24H_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Failure reasons reported for a field.
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
MISSING = "missing"
FIELD_COUNT = "field_count"


def csv_options() -> dict[str, str]:
    """Options of Spark's CSV reader for one delivered record.

    ``"`` quotes and escapes itself, nothing is trimmed, an unquoted empty
    field reads as :data:`NULL_MARK` (returned as null) and a quoted empty
    field as an empty string; a record with the wrong number of fields
    is kept whole in the ``_malformed`` column.
    """
    return {
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARK,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": MALFORMED,
    }


def field_name(position: int) -> str:
    return f"f{position}"


def parse_record(record: ColumnOrName, width: int) -> Column:
    """Struct of a record's ``width`` fields (``f0``...) plus ``_malformed``, via Spark's CSV reader."""
    fields = [T.StructField(field_name(i), T.StringType()) for i in range(width)]
    schema = T.StructType(fields + [T.StructField(MALFORMED, T.StringType())])
    return F.from_csv(col(record), schema.simpleString(), csv_options())


def has_width(record: ColumnOrName, parsed: ColumnOrName, width: int) -> Column:
    """True when the record is well-formed CSV with exactly ``width`` fields.

    The CSV reader tolerates a stray quote, so the record must also match
    the strict field grammar; without any quote it always does.  An empty
    record is one empty field.
    """
    r = col(record)
    return (
        (~r.contains('"') | r.rlike(RECORD_PATTERN))
        & ((r != F.lit("")) | F.lit(width == 1))
        & col(parsed).getField(MALFORMED).isNull()
    )


def raw_field(parsed: ColumnOrName, position: int) -> Column:
    """Field ``position`` (0-based) as read: null if unquoted empty, ``""`` if quoted empty."""
    return col(parsed).getField(field_name(position))


def decode_field(raw: Column, force_null: bool) -> Column:
    """Text of one field: a quoted empty field is null when ``force_null``, else ``""``."""
    return F.when(raw != F.lit(""), raw) if force_null else raw


def fit_text(value: Column, limit: int | None) -> Column:
    """``value`` cut back to ``limit`` characters over trailing spaces; null if it is too long even so.

    A text of no more bytes than that is not looked at.
    """
    if limit is None:
        return value
    return (
        F.when(F.octet_length(value) <= F.lit(limit), value)
        .when(F.length(value) <= F.lit(limit), value)
        .when(F.length(F.rtrim(value)) <= F.lit(limit), F.substring(value, 1, limit))
    )


def parse_int(text: Column) -> Column:
    """Plain integer text to int; null if not a plain integer or out of range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Decimal number text to double; null if it is not a decimal number."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


TS_NONE, TS_ISO, TS_US12, TS_US24 = 0, 1, 2, 3


def timestamp_format(text: Column) -> Column:
    """Which accepted timestamp format ``text`` has (1 ISO, 2 12-hour, 3 24-hour; 0 none).

    A cheap character test in front of each pattern means a value is
    normally matched against one regular expression only.
    """
    slash = text.contains("/")
    return (
        F.when((F.substring(text, 5, 1) == F.lit("-")) & text.rlike(ISO_PATTERN), F.lit(TS_ISO))
        .when(slash & (text.endswith("M") | ~text.contains(":")) & text.rlike(US_12H_PATTERN),
              F.lit(TS_US12))
        .when(slash & text.contains(":") & text.rlike(US_24H_PATTERN), F.lit(TS_US24))
        .otherwise(F.lit(TS_NONE))
    )


def written_clock(text: Column, fmt: Column) -> Column:
    """The date and clock time written in ``text``, AM and PM aside; null when they name no real time."""
    date, year_on = F.substring_index(text, "/", 2), F.substring_index(text, "/", -1)
    us = F.concat(
        F.substring(year_on, 1, 4), F.lit("-"), F.substring_index(date, "/", 1), F.lit("-"), F.substring_index(date, "/", -1),
        F.substring_index(F.substring(year_on, 5, 12), " ", 2))
    return F.when(fmt != F.lit(TS_NONE), F.when(fmt == F.lit(TS_ISO), text).otherwise(us)).try_cast("timestamp_ntz")


def clock_to_timestamp(text: Column, clock: Column) -> Column:
    """``timestamp_ntz`` from the written clock time, read as a 12-hour clock if ``text`` ends in AM or PM.

    12-hour clocks run from 1 to 12; other hours give null.
    """
    hour, half_day = F.hour(clock), F.expr("INTERVAL '12' HOUR")
    return (
        F.when(~text.endswith("M"), clock)
        .when(text.endswith("PM") & hour.between(1, 11), clock + half_day)
        .when(text.endswith("AM") & (hour == F.lit(12)), clock - half_day)
        .when(hour.between(1, 12), clock)
    )


def parse_timestamp(text: Column) -> Column:
    """Text in one of the accepted formats to ``timestamp_ntz``; null when invalid.

    Convenient for single columns; bulk parsing computes the format and the
    written clock time as separate steps so each is evaluated once per field.
    """
    return clock_to_timestamp(text, written_clock(text, timestamp_format(text)))
