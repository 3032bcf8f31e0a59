"""Second chances: badly formatted trip records, and enriched lines with outdated station data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.csv import plain_line
from pedalflow.functions.text import int32, utf8_text
from pedalflow.operators.decode import fence, with_trip_columns
from pedalflow.schemas import ENRICHED_FIELDS, TRIP_FIELDS

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def _bare(field: Column) -> Column:
    """A field without white space around it, then without one pair of quotes."""
    trimmed = F.btrim(field, F.lit(" \t\r\n"))
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) > 1)
    return F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def _plain_int(field: Column) -> Column:
    """An int that may be written in full-width digits or with a fraction of zeros."""
    return int32(F.regexp_replace(F.translate(field, _FULL_WIDTH_DIGITS, "0123456789"), r"\.0+\z", ""))


def reread_rejected(rejected: DataFrame) -> DataFrame:
    """Add the six trip columns and ``recovered`` to records (value as bytes) that failed to decode.

    Fields may be separated by semicolons, padded, quoted or hold numbers in
    another notation. Nothing is guessed: a record that lacks a number stays
    rejected, and its trip columns are not to be used.
    """
    text = utf8_text(F.col("value"))
    split = F.when(F.contains(text, F.lit(",")), F.split(text, ",", -1)).otherwise(F.split(text, ";", -1))
    bare = rejected.withColumn("_f", F.transform(F.slice(split, 1, 6), _bare))
    fields = [(F.get("_f", F.lit(i)) if kind == "string" else _plain_int(F.get("_f", F.lit(i)))).alias(name)
              for i, (name, kind) in enumerate(TRIP_FIELDS)]
    read = fence(bare.select(*rejected.columns, *fields))
    complete = F.lit(True)
    for name, _ in TRIP_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return read.withColumn("recovered", complete)


def corrected_lines(records: DataFrame, latest: DataFrame) -> DataFrame:
    """(partition, offset, old_value, new_value) of enriched lines that the station table now gives otherwise.

    ``records`` are distinct. Only the trip part of a line is read; ``latest`` has
    one row per code and gives the rest.
    """
    lines = records.select("partition", "offset", utf8_text(F.col("value")).alias("old_value"))
    trips = with_trip_columns(lines, "old_value").where(F.col("error").isNull())
    return (trips.join(latest, trips["start_station_code"] == latest["code"])
            .select("partition", "offset", "old_value", plain_line(ENRICHED_FIELDS).alias("new_value"))
            .where("old_value <> new_value"))
