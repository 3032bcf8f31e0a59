"""CSV line rendering and parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a quoted CSV line, always preceded by a comma (the parser puts
# one in front of the line): a double-quoted run with "" as an escaped quote,
# or anything up to the next comma. The possessive quantifiers keep the matcher
# from recursing, so a field may be of any length.
_QUOTED_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def number_text(c: Column, dtype: str) -> Column:
    """Render a number the way the enriched lines carry it.

    Ints print in plain decimal. Doubles print as the shortest text that reads
    back to the same value, always with a fractional digit (45.5, -73.58, 0.0);
    where Java would use exponent notation the value is expanded to plain
    decimals instead.
    """
    if dtype != "double":
        return c.cast("string")
    shortest = c.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), "0+\\z", ""),
        "\\.\\z", ".0")
    return F.when(shortest.contains("E") & expanded.isNotNull(), expanded).otherwise(shortest)


def _text(c: Column, dtype: str) -> Column:
    return number_text(c, dtype) if dtype in ("int", "bigint", "double") else c.cast("string")


def plain_line(cols: list[tuple[str, str]]) -> Column:
    """Join fields with commas: no quoting, null written as ``null``."""
    return F.concat_ws(",", *[F.coalesce(_text(F.col(n), t), F.lit("null")) for n, t in cols])


def quote_field(text: Column) -> Column:
    """RFC 4180 quoting: quote when the field holds a comma, quote, CR or LF."""
    needs = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def quoted_line(cols: list[tuple[str, str]]) -> Column:
    """Standard quoted CSV; null is an empty field; nothing is trimmed."""
    return F.concat_ws(",", *[quote_field(_text(F.col(n), t)) for n, t in cols])


def split_quoted(line: Column) -> Column:
    """Split one quoted CSV line into its field texts (quotes removed).

    A field enclosed in double quotes may hold commas; two double quotes
    inside it stand for one. Empty fields are empty strings here.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f))


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, keeping empties; null stays null."""
    return F.when(text.isNotNull(), F.size(F.split(text, ",", -1)).cast("int"))
