"""The station network: PageRank, connected components, geographic clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import graph
from pedalflow.operators.metrics import od_matrix
from pedalflow.operators.stations import row_checks
from pedalflow.plans import feed


def station_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by PageRank over trips (weights = trip counts, loops kept)."""
    od = od_matrix(feed.distinct_trips(spark, folder))
    edges = od.select(F.col("start_station_code").alias("src"), F.col("end_station_code").alias("dst"),
                      F.col("trips").cast("double").alias("weight"))
    ranks = graph.pagerank(edges)
    return ranks.select(F.col("node").alias("station_code"), "rank")


def station_components(spark: SparkSession, folder: str) -> DataFrame:
    od = od_matrix(feed.distinct_trips(spark, folder))
    nodes = (od.select(F.col("start_station_code").alias("node"))
             .union(od.select(F.col("end_station_code").alias("node"))).distinct())
    edges = od.select(F.col("start_station_code").alias("a"), F.col("end_station_code").alias("b"))
    labels = graph.connected_components(nodes, edges)
    return labels.select(F.col("node").alias("station_code"), F.col("label").alias("component"))


def station_clusters(spark: SparkSession, folder: str, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means service zones over the coordinates of the current station listings.

    Stations without usable coordinates (missing, out of range or 0,0) get no
    zone. Distances are taken on an equirectangular projection in km, so a
    degree of longitude weighs what it measures at the stations' latitude. If no
    station has coordinates, there are no zones.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    stations = feed.latest_stations(spark, folder)
    ok = row_checks(stations.withColumn("position", F.col("code"))).where("coords_ok").select(
        F.col("position").alias("code"))
    pts = stations.join(ok, "code")
    mid_lat = pts.agg(F.avg("lat")).first()[0]
    if mid_lat is None:
        return pts.select("code", "name", "lat", "lon", F.lit(0).alias("cluster"))
    pts = pts.withColumn("x", F.col("lon") * F.lit(111.32 * math.cos(math.radians(mid_lat)))).withColumn(
        "y", F.col("lat") * F.lit(110.57))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("code", "name", "lat", "lon", F.col("cluster").cast("int"))
