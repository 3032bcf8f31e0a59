"""Streaming jobs run over the feed folder's topics until they are drained.

Each call starts the job with a fresh checkpoint below the session's
checkpoint folder, lets it process everything the topic holds, stops it, and
returns what it wrote, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.operators.registry import fetch_schema
from pedalflow.plans import feed
from pedalflow.schemas import ENRICHED_SUBJECT
from pedalflow.sources.tables import table_path
from pedalflow.sources.topic import Topic, distinct_records, read_records, write_records
from pedalflow.streaming import enrichment, progress, tables, trip_table


def trip_topic(folder: str) -> Topic:
    return Topic(table_path(folder, "trip_records"))


def run_keyed_csv(spark: SparkSession, source: Topic, folder: str, workdir: str,
                  trigger: dict | None = None) -> DataFrame:
    """One run of the keyed CSV enrichment over ``source`` with ``workdir`` state."""
    sink = Topic(workdir + "/topic")
    query = enrichment.start(spark, source, feed.stations(spark, folder), sink,
                             workdir + "/checkpoint", workdir + "/quarantine", match="key", trigger=trigger)
    if trigger and trigger.get("availableNow"):
        query.awaitTermination()
        enrichment.release(query)
    else:
        enrichment.run_to_end(query)
    return enrichment.read_published(spark, sink)


def enrich_by_key_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed enrichment of the trip topic, micro-batches every 10 seconds."""
    return run_keyed_csv(spark, trip_topic(folder), folder, run_dir(spark, "enrich_by_key_csv"))


def enriched_topic_publish(spark: SparkSession, folder: str, target: str | None = None,
                           max_records: int | None = None) -> DataFrame:
    """Publish the keyed enrichment as the topic ``enriched_trip`` below ``target`` and read it like any topic.

    Called again with the same ``target``, it resumes from the checkpoint there
    and continues the offsets. By default each run has its own folder.
    ``max_records`` limits what a micro-batch reads.
    """
    target = target or run_dir(spark, "enriched_topic_publish")
    sink = Topic(target + "/enriched_trip")
    query = enrichment.start(spark, trip_topic(folder), feed.stations(spark, folder), sink, target + "/checkpoint",
                             target + "/quarantine", max_records_per_batch=max_records,
                             trigger={"processingTime": "0 seconds"} if max_records else {"availableNow": True})
    if max_records:
        enrichment.run_to_end(query)
    else:
        query.awaitTermination()
        enrichment.release(query)
    return read_records(spark, sink)


def enrich_once_and_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Drain what the topic holds at start (availableNow), then stop gracefully."""
    return run_keyed_csv(spark, trip_topic(folder), folder, run_dir(spark, "enrich_once_and_stop"),
                         trigger={"availableNow": True})


def replay_from_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Two drained runs, each with a new checkpoint: both start at the earliest offsets."""
    runs = []
    for run in (1, 2):
        out = run_keyed_csv(spark, trip_topic(folder), folder, run_dir(spark, "replay_from_earliest"),
                            trigger={"availableNow": True})
        runs.append(out.select(F.lit(run).alias("run"), "value"))
    return runs[0].unionByName(runs[1])


def micro_batch_position_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Positional enrichment left running: pairs are formed afresh in every micro-batch."""
    workdir = run_dir(spark, "micro_batch_position_enrich")
    sink = Topic(workdir + "/topic")
    query = enrichment.start(spark, trip_topic(folder), feed.stations(spark, folder), sink,
                             workdir + "/checkpoint", workdir + "/quarantine", match="position",
                             preview_rows=5, max_files_per_batch=1)
    enrichment.run_to_end(query)
    return spark.read.parquet(sink.location).select("batch", F.col("value").cast("string").alias("value"))


def enrich_by_key_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed enrichment published as framed Avro under version 1 of the subject."""
    schema_id, _, fields = fetch_schema(feed.registry(spark, folder), ENRICHED_SUBJECT, 1)
    workdir = run_dir(spark, "enrich_by_key_avro")
    sink = Topic(workdir + "/topic")
    query = enrichment.start(spark, trip_topic(folder), feed.stations(spark, folder), sink,
                             workdir + "/checkpoint", workdir + "/quarantine", match="key",
                             output=enrichment.Output("avro", fields, schema_id))
    enrichment.run_to_end(query)
    return enrichment.read_published(spark, sink, text=False)


def _positional_batch(spark: SparkSession, folder: str, job: str, output: enrichment.Output) -> DataFrame:
    """The drained backlog as one batch: pair, publish, quarantine, preview."""
    workdir = run_dir(spark, job)
    out, rejected = enrichment.enrich_batch(distinct_records(feed.records(spark, folder)), feed.stations(spark, folder),
                                            "position", output, bound=feed.station_lines(spark, folder))
    out = out.persist()
    write_records(out.select("value"), Topic(workdir + "/topic"))
    rejected.write.mode("overwrite").parquet(workdir + "/quarantine")
    out.orderBy("position").show(5, truncate=False)
    return out.select("position", "value")


def enrich_by_position_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Positional enrichment of the drained backlog: the k-th trip gets the k-th station row."""
    return _positional_batch(spark, folder, "enrich_by_position_csv", enrichment.Output())


def enrich_by_position_avro(spark: SparkSession, folder: str) -> DataFrame:
    schema_id, _, fields = fetch_schema(feed.registry(spark, folder), ENRICHED_SUBJECT, 1)
    return _positional_batch(spark, folder, "enrich_by_position_avro",
                             enrichment.Output("avro", fields, schema_id))


def _drain(query) -> None:
    query.processAllAvailable()
    query.stop()


def trip_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    workdir = run_dir(spark, "trip_topic_archive")
    _drain(tables.start_archive(spark, trip_topic(folder), workdir + "/table", workdir + "/checkpoint"))
    return tables.read_folder_table(spark, workdir + "/table").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "day")


def enriched_topic_load(spark: SparkSession, folder: str) -> DataFrame:
    workdir = run_dir(spark, "enriched_topic_load")
    source = Topic(table_path(folder, "enriched_records"))
    _drain(tables.start_enriched_load(spark, source, workdir + "/table", workdir + "/quarantine",
                                      workdir + "/checkpoint"))
    from pedalflow.schemas import ENRICHED_COLUMNS
    cols = ["partition", "offset"] + ENRICHED_COLUMNS + ["day"]
    return tables.read_folder_table(spark, workdir + "/table").select(*cols)


def _settled(spark: SparkSession, folder: str, job: str, rule: progress.Rule) -> DataFrame:
    """All results of a rule over the trip topic, which ends with what the folder holds."""
    workdir = run_dir(spark, job)
    _drain(progress.start(spark, trip_topic(folder), rule, workdir + "/table", workdir + "/checkpoint"))
    written = spark.read.parquet(workdir + "/table").drop("batch")
    return written.unionByName(progress.unsettled(spark, rule, workdir + "/checkpoint"))


def windowed_departures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final 15-minute counts of trips that reached the topic in time."""
    return _settled(spark, folder, "windowed_departures_stream", tables.WindowedDepartures())


def running_departures_stream(spark: SparkSession, folder: str) -> DataFrame:
    workdir = run_dir(spark, "running_departures_stream")
    _drain(tables.start_running_departures(spark, trip_topic(folder), workdir + "/table", workdir + "/checkpoint"))
    return tables.running_totals(spark, workdir + "/table")


def retry_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic without messages that repeat a value sent within the hour before."""
    return _settled(spark, folder, "retry_dedup_stream", tables.WithoutRetries())


def trip_topic_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the topic's trips into the table kept at ``target``/trips, which reports can read instead of the topic.

    Called again with the same ``target``, it resumes and merges what has
    arrived. By default each run has its own folder.
    """
    target = target or run_dir(spark, "trip_topic_table")
    trip_table.start_trip_table(spark, trip_topic(folder), f"{target}/trips", f"{target}/quarantine", f"{target}/checkpoint",
                                {"availableNow": True}).awaitTermination()
    return trip_table.read_trips(spark, f"{target}/trips").select(*trip_table.COLUMNS)


def trip_topic_by_station(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Republish the trip topic as ``target``/trips_by_station, where a station's trips share a partition.

    Called again with the same ``target``, it resumes and continues the offsets.
    By default each run has its own folder.
    """
    target = target or run_dir(spark, "trip_topic_by_station")
    topic = f"{target}/trips_by_station"
    tables.start_by_station(spark, trip_topic(folder), Topic(topic), f"{target}/quarantine", f"{target}/checkpoint",
                            trigger={"availableNow": True}).awaitTermination()
    return spark.read.parquet(topic).select("source_partition", "source_offset", F.col("key").cast("string").alias("key"), "value",
                                            "topic", "partition", "offset")
