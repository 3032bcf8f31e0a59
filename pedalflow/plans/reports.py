"""Operational reports over the trip topic: counts, flows, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import run_dir, sized_broadcast
from pedalflow.functions.text import utc_day
from pedalflow.operators import metrics, quality, restatement
from pedalflow.plans import feed
from pedalflow.sources.topic import distinct_records
from pedalflow.streaming.tables import utc_date


def departures_per_station_day(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.per_station_day(feed.distinct_trips(spark, folder), "start_station_code", "start")


def departures_restated(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load ``departures_per_station_day`` by the date on which trips arrived, and return what each load changed.

    Trips that arrive late restate the counts of earlier days. The report is kept
    at ``target``/report; called again with the same ``target``, the job goes on
    from its last load. By default each run has its own folder.
    """
    target = target or run_dir(spark, "departures_restated")
    trips = feed.arrived_trips(spark, folder).where(F.col("start_ts").isNotNull())
    arrivals = trips.groupBy(utc_date(F.col("first_seen")).alias("load_day"), "start_station_code",
                             utc_day(F.col("start_date"), F.col("start_ts")).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    path = run_dir(spark, "departures_restated") + "/arrivals"
    arrivals.repartitionByRange("load_day").sortWithinPartitions("load_day").write.parquet(path)
    restatement.load_dates(spark.read.schema(arrivals.schema).parquet(path), f"{target}/report")
    return restatement.restatements(spark, f"{target}/report")


def arrivals_per_station_day(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.per_station_day(feed.distinct_trips(spark, folder), "end_station_code", "end")


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.od_matrix(feed.distinct_trips(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_routes(od_matrix(spark, folder), 20)


def round_trips_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.round_trips(feed.distinct_trips(spark, folder))


def duration_stats_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.duration_stats(feed.distinct_trips(spark, folder))


def member_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.member_share_by_hour(feed.distinct_trips(spark, folder))


def station_net_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.net_flow_hourly(feed.distinct_trips(spark, folder))


def duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.duration_quantiles(feed.distinct_trips(spark, folder))


def distinct_destinations_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_destinations(feed.distinct_trips(spark, folder))


def heavy_hitter_stations_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.heavy_hitters(feed.distinct_trips(spark, folder), 0.01)


def station_capacity_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Daily departures per dock at listed stations with a positive capacity."""
    latest = feed.latest_stations(spark, folder).where(F.col("capacity") > 0).select("code", "capacity")
    days = departures_per_station_day(spark, folder)
    side = sized_broadcast(latest, feed.station_lines(spark, folder))
    return (days.join(side, days.start_station_code == side.code)
            .select("code", "day", F.col("trips").alias("departures"), "capacity",
                    (F.col("trips") / F.col("capacity")).alias("turnover")))


def system_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, member trips and mean duration per (system, UTC day)."""
    trips = feed.distinct_trips(spark, folder).where(F.col("start_ts").isNotNull())
    latest = feed.latest_stations(spark, folder).select("code", "system_id")
    side = sized_broadcast(latest, feed.station_lines(spark, folder))
    joined = trips.join(side, trips.start_station_code == side.code)
    return (joined.groupBy("system_id", utc_day(F.col("start_date"), F.col("start_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum((F.col("is_member") == 1).cast("int")).cast("bigint").alias("members"),
                 F.avg("duration_sec").alias("avg_duration")))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    trips = feed.trips(spark, folder, keep=("partition", "offset", "timestamp"))
    return quality.late_arrivals(trips)


def duration_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duration_consistency(feed.trips(spark, folder))


def record_key_check(spark: SparkSession, folder: str) -> DataFrame:
    recs = distinct_records(feed.records(spark, folder), "partition", "offset", "key", "value")
    return quality.key_mismatches(recs)


def partition_offset_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_stats(distinct_records(feed.records(spark, folder),
                                                    "partition", "offset", "timestamp", "value"))


def enriched_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.field_counts(distinct_records(feed.enriched_records(spark, folder), "partition", "offset", "value"))
