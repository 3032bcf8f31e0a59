"""Reports for the crews that move bikes and plan docks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.config import run_dir, sized_broadcast
from pedalflow.operators import docks, fleet
from pedalflow.plans import feed, reports
from pedalflow.sources.tables import read_table, table_path
from pedalflow.streaming.outages import read_outages, start_outages


def _listed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return sized_broadcast(feed.latest_stations(spark, folder).select("code", *columns), feed.station_lines(spark, folder))


def station_idle_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed station, the unbroken stretches of the season without any departure or arrival."""
    return fleet.idle_stretches(reports.station_net_flow_hourly(spark, folder), _listed(spark, folder))


def station_rebalancing_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Per system and hour, how many bikes to take from which station to which."""
    return fleet.rebalancing_moves(reports.station_net_flow_hourly(spark, folder), _listed(spark, folder, "system_id"))


def station_daily_stock_need(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed station and day, the bikes and docks needed at midnight, and whether its capacity allows them."""
    return fleet.daily_stock_need(feed.distinct_trips(spark, folder), _listed(spark, folder, "capacity"))


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each station had no bikes or no free docks, kept current while its reports stream in."""
    workdir = run_dir(spark, "station_outages")
    start_outages(spark, table_path(folder, "station_status"), workdir + "/table", workdir + "/checkpoint",
                  {"availableNow": True}).awaitTermination()
    return read_outages(spark, workdir + "/table")


def _bike_counts(spark: SparkSession, folder: str) -> DataFrame:
    return docks.bike_counts(read_table(spark, folder, "station_status"), _listed(spark, folder, "station_id"))


def station_stock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes that came or went between two reports of a station without a trip."""
    return docks.unexplained_changes(_bike_counts(spark, folder), feed.distinct_trips(spark, folder))


def station_missed_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Per station that ran out of bikes, for how long, and about how many departures that cost it."""
    return docks.missed_departures(_bike_counts(spark, folder), feed.distinct_trips(spark, folder))


def station_stock_forecast(spark: SparkSession, folder: str, start: str = "2026-09-14 00:00:00") -> DataFrame:
    """The bikes that each station will have three hours after each report since ``start``."""
    return docks.stock_forecast(read_table(spark, folder, "station_status"), start)
