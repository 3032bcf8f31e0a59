"""The feed's inputs as DataFrames, decoded the same way for every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.decode import decode_trips, flag_trips
from pedalflow.operators.metrics import distinct_trip_lines, first_arrivals
from pedalflow.operators.stations import latest_per_code
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sources.lines import scan_station_lines
from pedalflow.sources.tables import read_table
from pedalflow.sources.topic import distinct_records
from pedalflow.streaming.trip_table import read_trips

#: The session setting that names the kept trips table which reports read.
TRIP_TABLE = "pedalflow.trip_table"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_records")


def enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enriched_records")


def station_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_csv")


def trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_files")


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_schemas")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """station_csv scanned under the fixed 8-column schema, with positions."""
    return scan_station_lines(station_lines(spark, folder))


def latest_stations(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_code(stations(spark, folder))


def trips_with_quarantine(spark: SparkSession, folder: str, keep=("partition", "offset")):
    """(valid trips, rejected records) over the distinct records of the topic."""
    recs = distinct_records(records(spark, folder), *keep, "value")
    return decode_trips(recs, keep=keep)


def trips(spark: SparkSession, folder: str, keep=("partition", "offset")) -> DataFrame:
    return trips_with_quarantine(spark, folder, keep)[0]


def flagged(spark: SparkSession, folder: str) -> DataFrame:
    return flag_trips(distinct_records(records(spark, folder), "partition", "offset", "value"))


def distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips counted once per line text, with parsed times.

    If the session setting ``pedalflow.trip_table`` names a table that
    ``streaming.trip_table`` keeps, they are read from there. Else the whole
    topic is decoded and its repeats are removed.
    """
    table = spark.conf.get(TRIP_TABLE, None)
    return _kept_trips(spark, table) if table else distinct_trip_lines(records(spark, folder))


def arrived_trips(spark: SparkSession, folder: str) -> DataFrame:
    """As ``distinct_trips``, with ``first_seen``: when a trip's first record reached the topic."""
    table = spark.conf.get(TRIP_TABLE, None)
    return _kept_trips(spark, table, "first_seen") if table else first_arrivals(records(spark, folder))


def _kept_trips(spark: SparkSession, table: str, *more: str) -> DataFrame:
    return read_trips(spark, table).select(*TRIP_COLUMNS, F.col("start_time").alias("start_ts"), F.col("end_time").alias("end_ts"), *more)
