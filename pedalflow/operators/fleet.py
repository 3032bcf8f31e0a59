"""Where bikes are missing or idle: quiet hours, suggested moves, daily stock.

All windows run within one station or one system's hour, over rows that are
counted up first, so no task holds more than a season of hours, a day of
seconds or a system of stations.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.text import utc_day

#: First and last hour of the riding season.
SEASON = (datetime(2026, 4, 15, 0, tzinfo=timezone.utc), datetime(2026, 11, 15, 23, tzinfo=timezone.utc))


def idle_stretches(flows: DataFrame, codes: DataFrame, season: tuple[datetime, datetime] = SEASON) -> DataFrame:
    """The longest stretches of hours in ``season`` without a row in ``flows``, for each of ``codes``.

    ``flows`` has (station_code, hour); ``codes`` has distinct values in code.
    A stretch is what lies between two busy hours; the hours just outside the
    season count as busy.
    """
    first, last = (int(t.timestamp()) // 3600 for t in season)
    number = F.floor(F.unix_seconds("hour") / 3600)
    busy = (flows.select("station_code", number.alias("_h")).where(F.col("_h").between(first, last))
            .join(codes, F.col("station_code") == F.col("code"), "left_semi"))
    edges = codes.select(F.col("code").alias("station_code"),
                         F.explode(F.array(*[F.lit(h).cast("bigint") for h in (first - 1, last + 1)])).alias("_h"))
    before = F.lag("_h").over(Window.partitionBy("station_code").orderBy("_h"))
    return (busy.unionByName(edges).withColumn("_before", before).where(F.col("_h") - F.col("_before") > 1)
            .select("station_code", F.timestamp_seconds((F.col("_before") + 1) * 3600).alias("first_hour"),
                    F.timestamp_seconds((F.col("_h") - 1) * 3600).alias("last_hour"),
                    (F.col("_h") - F.col("_before") - 1).alias("hours")))


def rebalancing_moves(flows: DataFrame, systems: DataFrame) -> DataFrame:
    """Bikes to move from stations that gained some in an hour to those of their system that lost some.

    ``flows`` has (station_code, hour, net), ``systems`` (code, system_id). Both
    sides line up, the largest first, and the k-th spare bike fills the k-th
    gap. A station so covers an interval of each line; a move starts wherever
    an interval of either side starts, and ends at the next such point.
    """
    spare = F.col("net") > 0
    hour = ["system_id", "hour"]
    rows = (flows.where("net <> 0").join(systems.where("system_id is not null"), F.col("station_code") == F.col("code"))
            .select(*hour, "code", "net", spare.alias("_gives"), F.abs("net").alias("_n")))
    line = (Window.partitionBy(*hour, "_gives").orderBy(F.desc("_n"), "code")
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_start", F.coalesce(F.sum("_n").over(line), F.lit(0)))
    group = Window.partitionBy(*hour)
    along = group.orderBy("_start")
    so_far = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # ties included
    found = rows.select(
        *hour, "_start", F.lead("_start").over(along).alias("_next"),
        F.last(F.when(spare, F.col("code")), ignorenulls=True).over(so_far).alias("from_code"),
        F.last(F.when(~spare, F.col("code")), ignorenulls=True).over(so_far).alias("to_code"),
        F.least(F.sum(F.when(spare, F.col("_n")).otherwise(0)).over(group),
                F.sum(F.when(spare, 0).otherwise(F.col("_n"))).over(group)).alias("_moved"))
    bikes = F.least("_next", "_moved") - F.col("_start")  # least() passes over the null after the last start
    return found.select(*hour, "from_code", "to_code", bikes.alias("bikes")).where("bikes > 0")


def daily_stock_need(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes and free docks that a station needs at the start of a UTC day to serve all its trips.

    ``trips`` has parsed times, ``stations`` (code, capacity). Moves are summed
    per second before the running level is taken.
    """
    moves = trips.select(F.inline(F.array(*[
        F.struct(F.col(f"{side}_station_code").alias("code"), utc_day(F.col(f"{side}_date"), F.col(f"{side}_ts")).alias("day"),
                 F.col(f"{side}_ts").alias("_at"), F.lit(change).alias("_change"))
        for side, change in (("start", -1), ("end", 1))]))).where(F.col("_at").isNotNull())
    seconds = moves.groupBy("code", "day", "_at").agg(F.sum("_change").alias("_change"))
    level = F.sum("_change").over(Window.partitionBy("code", "day").orderBy("_at")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    need = (seconds.withColumn("_level", level).groupBy("code", "day")
            .agg(F.greatest(F.lit(0), -F.min("_level")).alias("bikes_needed"),
                 F.greatest(F.lit(0), F.max("_level")).alias("docks_needed")))
    return need.join(stations, "code").select(
        "code", "day", "bikes_needed", "docks_needed", "capacity",
        (F.col("bikes_needed") + F.col("docks_needed") <= F.col("capacity")).alias("fits"))
