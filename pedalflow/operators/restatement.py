"""A report that is loaded once a day and restated when trips arrive late.

Each load adds what arrived on one date to the report as the load before left
it, and writes the outcome to a folder of its own. So a load can be repeated,
and the report can be read as it stood after any of them. The report has a row
for each station and day, however many trips there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources.files import file_system

_COUNTS = "start_station_code int, day date, trips long, previous long, changed boolean"


def _folder(report: str, load_day: dt.date) -> str:
    return f"{report}/load_day={load_day.isoformat()}"


def finished_loads(spark: SparkSession, report: str) -> list[dt.date]:
    """The dates whose loads were written to their end, in order."""
    fs, pattern = file_system(spark, f"{report}/load_day=*/_SUCCESS")
    names = [found.getPath().getParent().getName() for found in fs.globStatus(pattern) or []]
    return sorted(dt.date.fromisoformat(name.removeprefix("load_day=")) for name in names)


def load_date(arrivals: DataFrame, report: str, load_day: dt.date, before: dt.date | None) -> None:
    """Add the departures that arrived on ``load_day`` to the report that the load ``before`` left.

    ``arrivals`` has load_day, start_station_code, day and trips. Without
    ``before`` the report starts empty.
    """
    spark = arrivals.sparkSession
    counts = arrivals.where(F.col("load_day") == F.lit(load_day)).select(
        "start_station_code", "day", F.lit(0).cast("long").alias("previous"), F.col("trips").alias("arrived"))
    if before:
        kept = spark.read.schema(_COUNTS).parquet(_folder(report, before))
        counts = counts.unionByName(kept.select(
            "start_station_code", "day", F.col("trips").alias("previous"), F.lit(0).cast("long").alias("arrived")))
    (counts.groupBy("start_station_code", "day").agg(F.sum("previous").alias("previous"), F.sum("arrived").alias("arrived"))
     .select("start_station_code", "day", (F.col("previous") + F.col("arrived")).alias("trips"), "previous",
             (F.col("arrived") > 0).alias("changed"))
     .write.mode("overwrite").partitionBy("changed").parquet(_folder(report, load_day)))


def load_dates(arrivals: DataFrame, report: str) -> None:
    """Load the dates of ``arrivals`` one after the other, from the last one loaded on.

    That one is repeated, as more may have arrived on it since. What reaches the
    driver is the list of dates.
    """
    done = finished_loads(arrivals.sparkSession, report)
    before = done[-2] if len(done) > 1 else None
    dates = arrivals.select("load_day").distinct().orderBy("load_day")
    for row in (dates.where(F.col("load_day") >= F.lit(done[-1])) if done else dates).collect():
        load_date(arrivals, report, row.load_day, before)
        before = row.load_day


def restatements(spark: SparkSession, report: str) -> DataFrame:
    """What each load changed: load_day, start_station_code, day, and its trips after and before the load."""
    columns = ["load_day", "start_station_code", "day", "trips", "previous"]
    schema = _COUNTS + ", load_day date"
    if not finished_loads(spark, report):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(report).where("changed").select(*columns)
