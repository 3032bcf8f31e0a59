"""Attach station attributes to trips: by code, by row position, at both ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.config import sized_broadcast
from pedalflow.operators.position import dense_position
from pedalflow.operators.stations import with_code
from pedalflow.schemas import STATION_COLUMNS, TRIP_COLUMNS


def by_key(trips: DataFrame, stations: DataFrame, trip_key: str = "start_station_code",
           keep: tuple[str, ...] = ("partition", "offset"), bound: DataFrame | None = None) -> DataFrame:
    """Inner join of trips with every station row whose code equals ``trip_key``.

    A trip with no matching row is dropped; a code held by k rows gives k
    rows. The station side is broadcast after a size check (``bound`` may be a
    cheaper table to count with at least as many rows), so the hot start code
    costs nothing extra; past the limit the join shuffles and adaptive
    execution splits the hot key's partition.
    """
    side = with_code(stations).where(F.col("code").isNotNull()).select(
        F.col("code"), F.col("position").alias("station_position"), *STATION_COLUMNS)
    joined = trips.join(sized_broadcast(side, bound), F.col(trip_key) == F.col("code"), "inner")
    return joined.select(*keep, "station_position", *TRIP_COLUMNS, *STATION_COLUMNS)


def by_position(trips: DataFrame, stations: DataFrame, order: tuple[str, str] = ("partition", "offset"),
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair the k-th trip (in ``order``) with the station row at position k.

    This is the positional enrichment mode: station codes play
    no part, and surplus trips or stations give nothing. Trips are numbered
    with bucketed dense positions, so no single task sorts the whole batch, and
    only as many as there are stations.
    """
    last = stations.agg(F.max("position")).first()[0]
    numbered = dense_position(trips, order[0], order[1], "position", first=0 if last is None else last + 1)
    side = stations.select("position", *STATION_COLUMNS)
    # Neither side has more rows than there are stations, so sorting both is cheap and nothing passes through the driver.
    joined = numbered.join(side.hint("merge"), "position", "inner")
    return joined.select("position", *keep, *TRIP_COLUMNS, *STATION_COLUMNS)


def by_position_in_batches(flagged: DataFrame, stations: DataFrame, batch_size: int) -> DataFrame:
    """Positional pairing inside fixed feeds of ``batch_size`` records.

    ``flagged`` holds every distinct record (partition, offset), valid or not,
    with its trip columns and decode ``error``. Batch b holds record numbers
    b*size..b*size+size-1; within it the k-th valid trip gets station row k.
    Only station rows below ``batch_size`` can ever be used, so only those
    (at most ``batch_size`` rows) are broadcast.
    """
    numbered = dense_position(flagged, "partition", "offset", "_rec")
    trips = (numbered.withColumn("batch_id", F.floor(F.col("_rec") / batch_size).cast("bigint"))
             .where(F.col("error").isNull()))
    in_batch = Window.partitionBy("batch_id").orderBy("_rec")
    trips = trips.withColumn("batch_pos", (F.row_number().over(in_batch) - 1).cast("int"))
    side = stations.where(F.col("position") < batch_size).select(
        F.col("position").cast("int").alias("batch_pos"), *STATION_COLUMNS)
    return (trips.join(F.broadcast(side), "batch_pos", "inner")
            .select("batch_id", "batch_pos", "partition", "offset", *TRIP_COLUMNS, *STATION_COLUMNS))


def both_ends(trips: DataFrame, latest: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
              bound: DataFrame | None = None) -> DataFrame:
    """Left-join the one-row-per-code station table at the start and the end."""
    side = sized_broadcast(latest.select("code", "name", "lat", "lon"), bound)
    start = side.select(F.col("code").alias("_sc"), F.col("name").alias("start_name"),
                        F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"))
    end = side.select(F.col("code").alias("_ec"), F.col("name").alias("end_name"),
                      F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon"))
    out = (trips.join(start, F.col("start_station_code") == F.col("_sc"), "left")
           .join(end, F.col("end_station_code") == F.col("_ec"), "left"))
    return out.select(*keep, *TRIP_COLUMNS, "start_name", "start_lat", "start_lon",
                      "end_name", "end_lat", "end_lon")


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance on a sphere of radius 6371 km (haversine)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
