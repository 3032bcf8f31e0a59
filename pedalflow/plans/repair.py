"""Jobs that bring back what decoding or an old station table got wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import run_dir, sized_broadcast
from pedalflow.operators import repair
from pedalflow.operators.decode import flag_trips
from pedalflow.plans import feed
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sources.kept import sort_out
from pedalflow.sources.topic import Topic, distinct_records, write_records


def quarantine_recovery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Trips from rejected topic records whose only fault is their formatting; the others stay in quarantine.

    ``target`` is the folder for both; by default each run has its own.
    """
    records = distinct_records(feed.records(spark, folder), "partition", "offset", "value")
    rejected = (flag_trips(records, keep=("partition", "offset", "value")).where(F.col("error").isNotNull())
                .select("partition", "offset", "value", "error"))
    recovered, _ = sort_out(repair.reread_rejected(rejected), F.col("recovered"),
                            target or run_dir(spark, "quarantine_recovery"))
    return recovered.select("partition", "offset", *TRIP_COLUMNS)


def enriched_topic_correction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Published enriched lines that differ from what the station table gives now, and the right lines.

    The right lines are published as keyless records to ``target``/topic; by
    default each run has its own folder.
    """
    target = target or run_dir(spark, "enriched_topic_correction")
    records = distinct_records(feed.enriched_records(spark, folder), "partition", "offset", "value")
    latest = sized_broadcast(feed.latest_stations(spark, folder), feed.station_lines(spark, folder))
    found = repair.corrected_lines(records, latest)
    found.write.mode("overwrite").parquet(f"{target}/corrections")
    found = spark.read.schema(found.schema).parquet(f"{target}/corrections")
    write_records(found.select(F.col("new_value").alias("value")), Topic(f"{target}/topic"), batch_id=0)
    return found
