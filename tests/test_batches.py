"""Micro-batches of bounded size, the memory of delivered offsets, and batches that fail while they publish."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.plans import core, streams
from pedalflow.sources.files import last_batch
from pedalflow.sources.topic import Topic, read_records, write_records

SCHEMA = "topic string, partition int, offset long"


def drain(query):
    query.processAllAvailable()
    query.stop()


def _numbered(records, size):
    from pedalflow.operators.position import dense_position, fixed_batches
    numbered = dense_position(records.select("partition", "offset").distinct(), "partition", "offset")
    return fixed_batches(numbered, "position", size).collect()


def _records(rows):
    return rows.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                       F.lit(0).cast("timestamp").alias("timestamp"))


def test_a_failed_batch_leaves_nothing_to_read(spark):
    topic = Topic(run_dir(spark, "publish") + "/lines")
    rows = spark.range(0, 40, 1, 4).select(F.concat(F.lit("line "), "id").alias("value"))
    write_records(rows.where("id < 20"), topic, batch_id=0)
    broken = rows.withColumn("value", F.when(F.col("value") == "line 39", F.raise_error(F.lit("made to fail"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="made to fail"):
        write_records(broken, topic, batch_id=1)
    published = {(r.partition, r.offset): bytes(r.value) for r in read_records(spark, topic).collect()}
    assert len(published) == 20 and os.listdir(topic.location) == ["batch=0"]
    write_records(rows.where("id >= 20"), topic, batch_id=1)
    # Tried again after it was published, a batch changes nothing, whatever its tasks would give now.
    both = {(r.partition, r.offset): bytes(r.value) for r in read_records(spark, topic).collect()}
    write_records(rows.where("id >= 20").repartition(2), topic, batch_id=1)
    assert {(r.partition, r.offset): bytes(r.value) for r in read_records(spark, topic).collect()} == both
    assert published.items() <= both.items() and len(both) == 40
    assert last_batch(spark, topic.location) == 1 and last_batch(spark, topic.location, below=1) == 0


def test_enrichment_in_small_feeds_publishes_the_same_lines(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = Counter(r.value for r in core.csv_encode_plain(spark, folder).collect())
    target = run_dir(spark, "small_feeds")
    published = streams.enriched_topic_publish(spark, folder, target, max_records=700)
    assert Counter(bytes(r.value).decode() for r in published.collect()) == want
    assert len(os.listdir(f"{target}/enriched_trip")) == -(-core.row_position(spark, folder).count() // 700)
