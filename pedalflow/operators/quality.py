"""Data-quality checks on the topics and the decoded trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.csv import field_count
from pedalflow.functions.text import utc_instant, utf8_text


def late_arrivals(trips: DataFrame, limit_sec: int = 3600) -> DataFrame:
    """Trips whose record reached the topic more than ``limit_sec`` after they ended.

    ``trips`` carries the record ``timestamp``. delay_sec is whole seconds,
    rounded down.
    """
    end = utc_instant(F.col("end_date"))
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros(end)) / F.lit(1_000_000)).cast("bigint")
    return (trips.select("partition", "offset", "end_date", delay.alias("delay_sec"))
            .where(F.col("delay_sec") > limit_sec))


def duration_consistency(trips: DataFrame, tolerance_sec: int = 60) -> DataFrame:
    """Trips with a non-positive duration, or one that disagrees with their dates."""
    gap = (F.unix_seconds(utc_instant(F.col("end_date"))) - F.unix_seconds(utc_instant(F.col("start_date"))))
    checked = trips.select("partition", "offset", "duration_sec", gap.alias("gap_sec")).where(
        F.col("gap_sec").isNotNull())
    reason = (F.when(F.col("duration_sec") <= 0, F.lit("nonpositive"))
              .when(F.abs(F.col("duration_sec").cast("bigint") - F.col("gap_sec")) > tolerance_sec,
                    F.lit("mismatch")))
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull())


def key_mismatches(records: DataFrame) -> DataFrame:
    """Records whose key is not the value's text before its first comma."""
    text = utf8_text(F.col("value"))
    expected = F.substring_index(text, ",", 1)
    key = utf8_text(F.col("key"))
    return (records.where(F.col("value").isNotNull())
            .select("partition", "offset", key.alias("key"), expected.alias("expected_key"))
            .where(F.col("key").isNull() | (F.col("key") != F.col("expected_key"))))


def partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, gaps, time range, tombstones."""
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.sum(F.col("value").isNull().cast("int")).cast("bigint").alias("null_values"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "min_offset", "max_offset", "missing",
                    "first_ts", "last_ts", "null_values"))


def field_counts(records: DataFrame) -> DataFrame:
    """Records by their number of comma-separated fields (null for a null value)."""
    return (records.groupBy(field_count(utf8_text(F.col("value"))).alias("field_count"))
            .agg(F.count(F.lit(1)).alias("records")))


def reject_reasons(flagged: DataFrame) -> DataFrame:
    return (flagged.where(F.col("error").isNotNull())
            .groupBy("error").agg(F.count(F.lit(1)).alias("records")))
