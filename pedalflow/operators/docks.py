"""Live dock counts: when stations ran out, what they missed, and bikes that no trip explains.

``status`` has the stations' reports (station_id, time, bikes_available,
docks_available). A count holds until the station's next one. Windows run
within one station, over its reports and its trips counted up by second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = {"empty": "bikes_available", "full": "docks_available"}


def judged_counts(status: DataFrame) -> DataFrame:
    """One row per report and kind of outage: station_id, kind, from_time, out, and reports, which is 1.

    Null counts say nothing. Repeated reports count once.
    """
    kinds = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(count).alias("count")) for kind, count in KINDS.items()]))
    return (status.select("station_id", "time", *KINDS.values()).distinct().select("station_id", "time", kinds)
            .where(F.col("count").isNotNull())
            .select("station_id", "kind", F.col("time").alias("from_time"), (F.col("count") <= 0).alias("out"),
                    F.lit(1).cast("long").alias("reports")))


def joined_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring ``runs`` (keys, from_time, out, reports) with the same ``out`` made into one."""
    order = Window.partitionBy(*keys).orderBy("from_time")
    turn = F.coalesce((F.col("out") != F.lag("out").over(order)).cast("int"), F.lit(1))
    return (runs.withColumn("_turn", turn)
            .withColumn("_run", F.sum("_turn").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*keys, "_run", "out").agg(F.min("from_time").alias("from_time"), F.sum("reports").alias("reports"))
            .drop("_run"))


def outages(runs: DataFrame) -> DataFrame:
    """Each outage from its first report to the next report without one, which is null while it lasts."""
    order = Window.partitionBy("station_id", "kind").orderBy("from_time")
    return (joined_runs(runs, "station_id", "kind").withColumn("to_time", F.lead("from_time").over(order)).where("out")
            .select("station_id", "kind", "from_time", "to_time", "reports"))


def bike_counts(status: DataFrame, stations: DataFrame) -> DataFrame:
    """The bikes that each of ``stations`` (code, station_id) reported: code, at (in seconds), bikes."""
    return (status.where(F.col("bikes_available").isNotNull()).select("station_id", "time", "bikes_available").distinct()
            .join(stations.where(F.col("station_id").isNotNull()), "station_id")
            .select("code", F.unix_seconds("time").alias("at"), F.col("bikes_available").cast("long").alias("bikes")))


def moves_by_second(trips: DataFrame, sides: dict[str, int]) -> DataFrame:
    """code, at and change: how many bikes trips brought or took in a second. ``sides`` weighs start and end."""
    ends = F.inline(F.array(*[
        F.struct(F.col(f"{side}_station_code").alias("code"), F.unix_seconds(f"{side}_ts").alias("at"), F.lit(change).alias("change"))
        for side, change in sides.items()]))
    return trips.select(ends).where(F.col("at").isNotNull()).groupBy("code", "at").agg(F.sum("change").alias("change"))


def within_reports(moves: DataFrame, counts: DataFrame) -> DataFrame:
    """The ``moves`` between the first and the last of a station's ``counts``."""
    period = counts.groupBy("code").agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
    return moves.join(period, "code").where(F.col("at").between(F.col("_first"), F.col("_last"))).drop("_first", "_last")


def unexplained_changes(counts: DataFrame, trips: DataFrame) -> DataFrame:
    """Pairs of consecutive counts whose difference is not that of the trips after the first and up to the second."""
    moves = within_reports(moves_by_second(trips, {"start": -1, "end": 1}), counts)
    rows = counts.unionByName(moves, allowMissingColumns=True)
    order = Window.partitionBy("code").orderBy("at", F.col("bikes").asc_nulls_first())  # moves of a second before its count
    so_far = F.coalesce(F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    by_time = Window.partitionBy("code").orderBy("at")
    pairs = (rows.withColumn("_moved", so_far).where(F.col("bikes").isNotNull())
             .select("code", F.lag("at").over(by_time).alias("_from"), F.col("at").alias("_to"),
                     (F.col("bikes") - F.lag("bikes").over(by_time)).alias("change"),
                     (F.col("_moved") - F.lag("_moved").over(by_time)).alias("net")))
    return (pairs.where(F.col("_from").isNotNull() & (F.col("change") != F.col("net")))
            .select("code", F.timestamp_seconds("_from").alias("from_time"), F.timestamp_seconds("_to").alias("to_time"),
                    "change", "net", (F.col("change") - F.col("net")).alias("unexplained")))


def _hour_of_day(second: Column) -> Column:
    return F.pmod(F.floor(second / 3600), F.lit(24))


def missed_departures(counts: DataFrame, trips: DataFrame) -> DataFrame:
    """How many departures stations without bikes missed, by their own rates at the same hour of the day (UTC).

    An hour of the day in which a station had bikes for less than an hour in all has the rate 0.
    """
    ahead = Window.partitionBy("code").orderBy("at")
    stretches = counts.select("code", "at", F.struct((F.col("bikes") <= 0).alias("empty"), F.lead("at").over(ahead).alias("until")).alias("state"))
    leaving = within_reports(moves_by_second(trips, {"start": 1}), counts)
    order = Window.partitionBy("code").orderBy("at", F.col("change").asc_nulls_first())  # a count holds from its own second on
    rows = (stretches.unionByName(leaving, allowMissingColumns=True)
            .withColumn("state", F.last("state", ignorenulls=True).over(order)).where(F.col("state.until").isNotNull()))

    hour = F.floor(F.col("at") / 3600)
    left = rows.where(F.col("change").isNotNull() & ~F.col("state.empty")).select(
        "code", _hour_of_day(F.col("at")).alias("hour"), F.col("change").alias("departures"))
    cut = rows.where(F.col("change").isNull()).select(
        "code", "at", "state.*", F.explode(F.sequence(hour, F.floor((F.col("state.until") - 1) / 3600))).alias("_hour"))
    seconds = F.least("until", (F.col("_hour") + 1) * 3600) - F.greatest("at", F.col("_hour") * 3600)
    spans = cut.select("code", F.pmod("_hour", F.lit(24)).alias("hour"), F.when(F.col("empty"), seconds).alias("empty_s"),
                       F.when(~F.col("empty"), seconds).alias("open_s"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    hours = (spans.unionByName(left, allowMissingColumns=True).groupBy("code", "hour")
             .agg(total("empty_s"), total("open_s"), total("departures")))
    missed = F.when(F.col("open_s") >= 3600, F.col("departures") / F.col("open_s") * F.col("empty_s")).otherwise(0.0)
    return (hours.groupBy("code").agg((F.sum("empty_s") / 3600).alias("empty_hours"), F.sum("departures").alias("departures"),
                                      F.sum(missed).alias("missed"))
            .where(F.col("empty_hours") > 0))


def stock_forecast(status: DataFrame, start: str, hours: int = 3) -> DataFrame:
    """The bikes that a station will have ``hours`` after each of its reports since ``start`` (text of a UTC time).

    A station's count is expected to change as its mean did between the same
    two hours of the day before ``start``, workdays and weekends apart. Where it
    has no reports of one of them, its count is expected to stay.
    """
    begin = F.to_timestamp(F.lit(start + "Z"), "yyyy-MM-dd HH:mm:ssX")
    counts = (status.where(F.col("bikes_available").isNotNull()).select("station_id", "time", "bikes_available").distinct()
              .withColumn("_at", F.unix_seconds("time")))

    def slot(second: Column) -> Column:
        """Hour of the day, from 24 on at weekends. Day 0 was a Thursday."""
        return _hour_of_day(second) + F.when(F.pmod(F.floor(second / 86400), F.lit(7)).isin(2, 3), 24).otherwise(0)

    usual = (counts.where(F.col("time") < begin).groupBy("station_id", slot(F.col("_at")).alias("slot"))
             .agg(F.avg("bikes_available").alias("usual"))
             .groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "usual"))).alias("usual")))  # 48 at most

    def usual_at(second: Column) -> Column:
        return F.try_element_at("usual", slot(second))

    change = usual_at(F.col("_at") + hours * 3600) - usual_at(F.col("_at"))
    return (counts.where(F.col("time") >= begin).join(usual, "station_id", "left")
            .select("station_id", "time", F.greatest(F.lit(0.0), F.col("bikes_available") + F.coalesce(change, F.lit(0.0))).alias("forecast")))
