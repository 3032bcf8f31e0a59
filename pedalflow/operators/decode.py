"""Decode trip lines and enriched lines into typed columns.

A trip line is ``start_date,start_station_code,end_date,end_station_code,
duration_sec,is_member``. It is split at every comma with no quoting and no
trimming; it needs at least six fields, fields after the sixth are ignored,
and the four number fields must each be an optional sign and ASCII digits
within the 32-bit range. Dates stay text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.text import decimal, int32, split_fields, utf8_text
from pedalflow.schemas import ENRICHED_FIELDS, TRIP_COLUMNS

# The four number fields in the order they are checked, with the reason a
# record gets when that field is the first to fail.
_TRIP_INT_FIELDS = [
    (1, "start_station_code", "bad_start_station_code"),
    (3, "end_station_code", "bad_end_station_code"),
    (4, "duration_sec", "bad_duration_sec"),
    (5, "is_member", "bad_is_member"),
]


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so later filters stay above this point.

    Filters on derived columns are normally pushed down through projections
    by substituting the derivations, which copies a whole parse into every
    pushed condition. Filters on a generator's output cannot move below it,
    so each derived value is computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_trip_columns(df: DataFrame, text: str) -> DataFrame:
    """Add the six typed trip columns and ``error`` for the line column ``text``.

    error is null for a valid line, else the first failing check:
    null_value, too_few_fields, then bad_<field> for the first bad number.
    On an invalid line every trip column is null. The work is staged (split
    once, parse each field once, then derive) so no expression is evaluated
    more than once per row.
    """
    base = df.columns
    parts = df.withColumn("_p", split_fields(F.col(text)))
    fields = parts.select(*base, F.size("_p").alias("_n"),
                          F.get(F.col("_p"), 0).alias("_d1"), F.get(F.col("_p"), 2).alias("_d3"),
                          *[int32(F.get(F.col("_p"), idx)).alias("_" + name) for idx, name, _ in _TRIP_INT_FIELDS])
    error = F.when(F.col(text).isNull(), F.lit("null_value")).when(F.col("_n") < 6, F.lit("too_few_fields"))
    for _, name, reason in _TRIP_INT_FIELDS:
        error = error.when(F.col("_" + name).isNull(), F.lit(reason))
    checked = fields.withColumn("error", error)
    ok = F.col("error").isNull()
    return fence(checked.select(
        *base,
        F.when(ok, F.col("_d1")).alias("start_date"),
        F.when(ok, F.col("_start_station_code")).alias("start_station_code"),
        F.when(ok, F.col("_d3")).alias("end_date"),
        F.when(ok, F.col("_end_station_code")).alias("end_station_code"),
        F.when(ok, F.col("_duration_sec")).alias("duration_sec"),
        F.when(ok, F.col("_is_member")).alias("is_member"),
        "error"))


def flag_trips(records: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("partition", "offset"),
               binary: bool = True) -> DataFrame:
    """Decode every row, never dropping one: keep columns, trip columns, error."""
    text = utf8_text(F.col(text_col)) if binary else F.col(text_col)
    staged = with_trip_columns(records.select(*keep, text.alias("_text")), "_text")
    return staged.select(*keep, *TRIP_COLUMNS, "error")


def decode_trips(records: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("partition", "offset"),
                 binary: bool = True, with_text: bool = False, on_error: str = "quarantine"
                 ) -> tuple[DataFrame, DataFrame]:
    """(valid trips, quarantine) for a DataFrame of trip lines.

    The quarantine keeps the ``keep`` columns, the raw text and the reason.
    ``with_text`` also keeps the line text (as ``_text``) on valid trips.
    ``on_error="fail"`` makes the job stop at the first bad line instead, with
    the reason and the line in the error, the way a strict parser would.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    text = utf8_text(F.col(text_col)) if binary else F.col(text_col)
    flagged = with_trip_columns(records.select(*keep, text.alias("_text")), "_text")
    if on_error == "fail":
        flagged = flagged.withColumn("error", F.when(
            F.col("error").isNotNull(),
            F.raise_error(F.concat(F.lit("undecodable trip line ("), F.col("error"), F.lit("): "),
                                   F.coalesce(F.col("_text"), F.lit("null"))))))
    valid = flagged.where(F.col("error").isNull()).select(
        *keep, *TRIP_COLUMNS, *(["_text"] if with_text else []))
    rejected = flagged.where(F.col("error").isNotNull()).select(
        *keep, F.col("_text").alias(text_col), "error")
    return valid, rejected


# Enriched lines: 14 fields by index; number fields are checked, text fields
# are kept as written (so a null station prints as the text "null").
def with_enriched_columns(df: DataFrame, text: str, short_name_type: str = "int") -> DataFrame:
    """Add the 14 enriched columns and ``_ok`` for the line column ``text``."""
    base = df.columns
    parts = df.withColumn("_p", split_fields(F.col(text)))
    vals, checks = [], [F.col("_n") >= 14]
    for idx, (name, dtype) in enumerate(ENRICHED_FIELDS):
        raw = F.get(F.col("_p"), idx)
        if name == "short_name":
            dtype = short_name_type
        if dtype == "int":
            raw = int32(raw)
            checks.append(F.col("_" + name).isNotNull())
        elif dtype == "double":
            raw = decimal(raw)
            checks.append(F.col("_" + name).isNotNull())
        vals.append(raw.alias("_" + name))
    fields = parts.select(*base, F.size("_p").alias("_n"), *vals)
    ok = F.col(text).isNotNull()
    for c in checks:
        ok = ok & F.coalesce(c, F.lit(False))
    checked = fields.withColumn("_ok", ok)
    return fence(checked.select(*base, "_ok", *[F.when(F.col("_ok"), F.col("_" + n)).alias(n)
                                                for n, _ in ENRICHED_FIELDS]))


def flag_enriched(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                  short_name_type: str = "int") -> DataFrame:
    """Every record with its 14 fields and ``decoded``; one that fails has its text in ``value`` instead."""
    text = utf8_text(F.col("value"))
    staged = with_enriched_columns(records.select(*keep, text.alias("_text")), "_text", short_name_type)
    return staged.select(*keep, *[name for name, _ in ENRICHED_FIELDS], F.col("_ok").alias("decoded"),
                         F.when(~F.col("_ok"), F.col("_text")).alias("value"))


def decode_enriched(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    short_name_type: str = "int") -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantine) for enriched CSV lines in topic records."""
    flagged = flag_enriched(records, keep, short_name_type)
    return flagged.where("decoded").drop("decoded", "value"), flagged.where("not decoded").select(*keep, "value")
