"""Text, number and date parsing as Spark column expressions.

Patterns are Java regular expressions. ``\\z`` anchors at the very end of the
text, so a trailing carriage return or line feed never passes as a digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The two accepted date-time layouts.
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MINUTES_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# Leading or trailing white space, as Java's \s sees it.
EDGE_SPACE_PATTERN = r"^\s+|\s+\z"


def utf8_text(binary: Column) -> Column:
    """Binary message bytes as text; invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def int32(text: Column) -> Column:
    """Text to a 32-bit int when it is exactly a signed ASCII integer in range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def decimal(text: Column) -> Column:
    """Text to a double when it is a plain decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def utc_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd HH:mm`` as a UTC instant.

    Impossible calendar dates or times of day give null. The zone is fixed in
    the pattern, so the result does not depend on the session time zone.
    """
    return F.coalesce(
        F.when(text.rlike(SECONDS_PATTERN),
               F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))),
        F.when(text.rlike(MINUTES_PATTERN),
               F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mmX"))),
    )


def utc_day(text: Column, instant: Column) -> Column:
    """Calendar day (UTC) of a date-time text that ``utc_instant`` accepted."""
    return F.when(instant.isNotNull(), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_hour_of_day(text: Column, instant: Column) -> Column:
    return F.when(instant.isNotNull(), F.substring(text, 12, 2).cast("int"))


def floor_hour(instant: Column) -> Column:
    """Start of the UTC hour holding ``instant``, independent of session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def split_fields(text: Column) -> Column:
    """Split at every comma, keeping empty fields; no quoting, no trimming."""
    return F.split(text, ",", -1)
