"""Trip analytics over decoded trips.

Most reports count *distinct trips*: producer retries repeat a trip line at
a later offset, so trips are deduplicated by their line text before they
are counted. ``distinct_trip_lines`` does that with one hash aggregate on the
line (no line is hot); the grouped counts after it combine map-side, so the
hot start station costs one partial count per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.text import floor_hour, utc_day, utc_hour_of_day, utc_instant, utf8_text
from pedalflow.operators.decode import with_trip_columns


def distinct_trip_lines(records: DataFrame) -> DataFrame:
    """Valid trips, one per distinct line text, with parsed start and end times."""
    lines = records.select(utf8_text(F.col("value")).alias("_line")).distinct()
    trips = with_trip_columns(lines, "_line").where(F.col("error").isNull()).drop("error", "_line")
    return with_times(trips)


def first_arrivals(records: DataFrame) -> DataFrame:
    """Trips as ``distinct_trip_lines`` has them, and ``first_seen``, when the first record of each reached the topic."""
    lines = records.groupBy(utf8_text(F.col("value")).alias("_line")).agg(F.min("timestamp").alias("first_seen"))
    return with_times(with_trip_columns(lines, "_line").where(F.col("error").isNull()).drop("error", "_line"))


def with_times(trips: DataFrame) -> DataFrame:
    start, end = utc_instant(F.col("start_date")), utc_instant(F.col("end_date"))
    return trips.withColumn("start_ts", start).withColumn("end_ts", end)


def per_station_day(trips: DataFrame, code: str, side: str) -> DataFrame:
    """Trips per (code, UTC day) for the trips whose ``side`` date parses."""
    ts, text = F.col(f"{side}_ts"), F.col(f"{side}_date")
    return (trips.where(ts.isNotNull())
            .groupBy(F.col(code), utc_day(text, ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("trips")))


def od_matrix(trips: DataFrame) -> DataFrame:
    return trips.groupBy("start_station_code", "end_station_code").agg(F.count(F.lit(1)).alias("trips"))


def top_routes(od: DataFrame, n: int = 20) -> DataFrame:
    """The n most travelled routes between two different stations.

    Each task keeps its best n and the driver merges n rows per task: a top-k,
    not a global sort.
    """
    ranked = (od.where(F.col("start_station_code") != F.col("end_station_code"))
              .orderBy(F.desc("trips"), "start_station_code", "end_station_code").limit(n))
    w = Window.orderBy(F.desc("trips"), "start_station_code", "end_station_code")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "start_station_code", "end_station_code", "trips")


def round_trips(trips: DataFrame) -> DataFrame:
    rt = (F.col("start_station_code") == F.col("end_station_code")).cast("int")
    return (trips.groupBy("start_station_code")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(rt).cast("bigint").alias("round_trips"))
            .withColumn("round_trip_share", F.col("round_trips") / F.col("trips")))


def duration_stats(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("start_station_code")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.min("duration_sec").alias("min_duration"),
                 F.max("duration_sec").alias("max_duration"),
                 F.avg("duration_sec").alias("avg_duration")))


def member_share_by_hour(trips: DataFrame) -> DataFrame:
    member = (F.col("is_member") == 1).cast("int")
    return (trips.where(F.col("start_ts").isNotNull())
            .groupBy(utc_hour_of_day(F.col("start_date"), F.col("start_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(member).cast("bigint").alias("members"))
            .withColumn("member_share", F.col("members") / F.col("trips")))


def net_flow_hourly(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (station, UTC hour) and their difference.

    Each trip is expanded into at most two events (start and end) before one
    grouped count, so departures and arrivals come from a single shuffle.
    """
    events = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_code").alias("station_code"),
                 floor_hour(F.col("start_ts")).alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_code").alias("station_code"),
                 floor_hour(F.col("end_ts")).alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*").where(F.col("hour").isNotNull())
    return (events.groupBy("station_code", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start station: exact trip count, approximate median and 90th percentile.

    percentile_approx keeps a mergeable quantile sketch per group (relative
    rank error 1/accuracy) and returns values that occur in the data.
    """
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (trips.groupBy("start_station_code")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("start_station_code", "trips", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def distinct_destinations(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct end stations per start station."""
    return (trips.groupBy("start_station_code")
            .agg(F.approx_count_distinct("end_station_code", rsd).cast("bigint").alias("destinations")))


def heavy_hitters(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Start stations with at least ``min_share`` of all trips.

    Per-station counts combine map-side, so they cost one small aggregate; the
    total is the sum of those counts, taken with a window over the compact
    per-station table rather than a second pass over the trips.
    """
    per = trips.groupBy("start_station_code").agg(F.count(F.lit(1)).alias("trips_est"))
    total = F.sum("trips_est").over(Window.partitionBy(F.lit(0)))
    return (per.withColumn("_total", total)
            .where(F.col("trips_est") >= F.lit(min_share) * F.col("_total"))
            .select("start_station_code", "trips_est",
                    (F.col("trips_est") / F.col("_total")).alias("share_est")))
