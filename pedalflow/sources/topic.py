"""Topics in Kafka's record layout, offline as Parquet folders or online as Kafka.

A topic source or sink is named by a format and a location. ``parquet`` (the
default) is a folder, or a single file, of records with the columns key,
value, topic, partition, offset and timestamp: the layout an archived topic
has. ``kafka`` uses Spark's Kafka connector with the given options; it needs
the connector on the classpath.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.schemas import RECORD
from pedalflow.sources.files import delete, exists, file_system, move


@dataclass(frozen=True)
class Topic:
    location: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)


def stream_path(spark: SparkSession, path: str) -> str:
    """File stream sources need a folder or a glob; make a file into a glob."""
    fs, jpath = file_system(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_records(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic's records as a batch DataFrame, from the earliest offset."""
    if topic.format == "kafka":
        return (spark.read.format("kafka").options(**topic.options)
                .option("subscribe", topic.location)
                .option("startingOffsets", "earliest").load()
                .select(*RECORD.fieldNames()))
    return spark.read.schema(RECORD).parquet(topic.location).select(*RECORD.fieldNames())


def stream_records(spark: SparkSession, topic: Topic, max_records_per_batch: int | None = None,
                   max_files_per_batch: int | None = None) -> DataFrame:
    """The topic as a stream starting at its earliest offsets.

    ``max_records_per_batch`` caps each micro-batch for Kafka, and
    ``max_files_per_batch`` for a folder; ``offset_feed`` caps a folder's by records.
    """
    if topic.format == "kafka":
        reader = (spark.readStream.format("kafka").options(**topic.options)
                  .option("subscribe", topic.location).option("startingOffsets", "earliest"))
        if max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
        return reader.load().select(*RECORD.fieldNames())
    reader = spark.readStream.schema(RECORD)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(stream_path(spark, topic.location)).select(*RECORD.fieldNames())


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per delivered message.

    An at-least-once archive may hold a message twice; both copies are equal
    in every column, so a plain distinct over the needed columns (which must
    include topic, partition and offset) removes them. It runs as a hash
    aggregate with map-side combining, and no key can be hot because offsets
    are unique within a partition.
    """
    cols = list(columns) or RECORD.fieldNames()
    for needed in ("topic", "partition", "offset"):
        if needed not in cols:
            cols.append(needed)
    return records.select(*cols).distinct()


def as_records(df: DataFrame, name: str, in_order: bool = False) -> DataFrame:
    """Rows with ``value`` (and optional ``key``) as records of the topic ``name``.

    Each writing task fills a partition of its own, with offsets from 0 without
    gaps. ``in_order`` keeps the order of all rows instead: one partition, whose
    offsets follow the tasks and may have gaps.
    """
    number = F.monotonically_increasing_id()
    key = F.col("key") if "key" in df.columns else F.lit(None)
    task = F.lit(0) if in_order else F.spark_partition_id()
    if not in_order:  # the lower 33 bits count the rows of a task
        number = number.bitwiseAND(F.lit((1 << 33) - 1))
    return df.select(key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit(name).alias("topic"), task.alias("partition"), number.alias("offset"),
                     F.current_timestamp().alias("timestamp"),
                     *[c for c in df.columns if c not in RECORD.fieldNames()])


def keyed_records(df: DataFrame, name: str, partitions: int, order: tuple[str, ...], staging: str) -> DataFrame:
    """Rows with ``key`` and ``value`` as records of the topic ``name``; equal keys share one of its ``partitions``.

    In each partition offsets run from 0 without gaps, in the order of ``order``.
    Tasks sort ranges of rows, so a partition can be spread over many; the rows
    are kept in ``staging``, a new folder, and a small table of how many each
    task has of each partition gives the offsets.
    """
    spark, place = df.sparkSession, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    key = F.col("key").cast("binary")
    rows = df.select(key.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(name).alias("topic"),
                     F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
                     F.current_timestamp().alias("timestamp"), *[c for c in df.columns if c not in ("key", "value")])
    (rows.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
     .withColumns({"_task": F.spark_partition_id(), "_place": place}).write.parquet(staging))
    rows = spark.read.parquet(staging)
    parts = rows.groupBy("partition", "_task").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
    return (rows.join(F.broadcast(parts), ["partition", "_task"]).withColumn("offset", F.col("_base") + F.col("_place"))
            .select(*RECORD.fieldNames(), *[c for c in df.columns if c not in RECORD.fieldNames()]))


def write_records(df: DataFrame, topic: Topic, batch_id: int | None = None, in_order: bool = False,
                  keyed: tuple[int, tuple[str, ...]] | None = None) -> None:
    """Publish rows with ``value`` (and optional ``key``) to the topic.

    A folder gets whole records, which other jobs read like any topic. With
    ``batch_id`` readers see all records of the batch or none: they are written to
    a hidden folder, which is then renamed. A batch that was published already is
    left as it is, so its lines keep their offsets. Offsets go on where the batch
    before ended; where that was is kept beside the topic, one row per partition.
    ``keyed``, a number of partitions and the columns that order records, puts
    equal keys into one partition; Kafka does so by itself.
    """
    if topic.format == "kafka":
        if "key" not in df.columns:
            df = df.withColumn("key", F.lit(None).cast("string"))
        (df.select("key", "value").write.format("kafka").options(**topic.options)
         .option("topic", topic.location).save())
        return
    location = topic.location.rstrip("/")
    if batch_id is not None and exists(df.sparkSession, f"{location}/batch={batch_id}"):
        return
    name = location.rsplit("/", 1)[-1]
    if keyed:
        records = keyed_records(df, name, *keyed, run_dir(df.sparkSession, "keyed_records"))
    else:
        records = as_records(df, name, in_order)
    if batch_id is None:
        records.write.mode("append").parquet(location)
        return
    spark, target, ends = df.sparkSession, f"{location}/batch={batch_id}", f"{location}_ends/batch="
    before = None
    if batch_id:
        before = spark.read.schema("partition int, next long").parquet(f"{ends}{batch_id - 1}")
        records = (records.join(F.broadcast(before), "partition", "left")
                   .withColumn("offset", F.col("offset") + F.coalesce("next", F.lit(0))).drop("next"))
    attempt = f"{location}/_attempt-{uuid.uuid4().hex}"
    try:
        records.write.parquet(attempt)
        reached = spark.read.schema(RECORD).parquet(attempt).select("partition", (F.col("offset") + 1).alias("next"))
        if before is not None:
            reached = reached.unionByName(before)
        reached.groupBy("partition").agg(F.max("next").alias("next")).coalesce(1).write.mode("overwrite").parquet(
            f"{ends}{batch_id}")
        move(spark, attempt, target)
    except Exception:
        delete(spark, attempt)
        raise
