"""Stream results that do not depend on how a topic is cut into micro-batches.

Within a partition of a topic, timestamps ascend. So once every partition has
passed a time, no record from before it can still arrive, except copies of
messages that were there already. A rule gathers what it needs to know from
the records, and settles a result only when all partitions have passed it. How
partitions interleave, and how far one runs ahead, makes no difference.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.sources.files import last_batch
from pedalflow.sources.topic import Topic, read_records
from pedalflow.streaming.batches import BatchFolders, start_batches

#: Times, in microseconds, before and after all records.
START, END = -(1 << 62), 1 << 62


class Rule(Protocol):
    """What a stream keeps between micro-batches, and what follows from it."""

    def gather(self, records: DataFrame, passed: int) -> DataFrame:
        """Facts from new records; records that belong to settled results are copies and give none."""

    def merge(self, facts: DataFrame, passed: int) -> DataFrame:
        """Combine new and kept facts, without those that no unsettled result needs."""

    def settle(self, facts: DataFrame, before: int, passed: int) -> DataFrame:
        """Results that became final while the topic's progress went from ``before`` to ``passed``."""


def _passed(latest: dict[int, int], partitions: Collection[int]) -> int:
    return min((latest.get(p, START) for p in {*partitions, *latest}), default=START)


def _load(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[int, int], int]:
    marks = {r.partition: r.latest for r in spark.read.parquet(f"{folder}/progress").collect()}
    return spark.read.parquet(f"{folder}/facts"), marks, marks.pop(-1)


def start(spark: SparkSession, source: Topic, rule: Rule, table: str, checkpoint: str,
          partitions: Collection[int] | None = None, trigger: dict | None = None,
          max_files_per_batch: int | None = None) -> StreamingQuery:
    """Stream the results of ``rule`` into ``table``, each once, when final.

    ``partitions`` are all partitions of the topic; for a folder they are read
    from it when the stream starts. Nothing is settled until each has been
    seen, and a silent partition holds results back. ``unsettled`` tells what
    they would be if nothing more came.
    """
    if partitions is None:
        if source.format == "kafka":
            raise ValueError("name the partitions of a Kafka topic")
        partitions = [r.partition for r in read_records(spark, source).select("partition").distinct().collect()]
    folders = BatchFolders(spark, _state(checkpoint))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        kept, latest, before = None, {}, START
        if batch_id > 0:
            kept, latest, before = _load(spark, folders.of(batch_id - 1))
        # One row per partition of the topic.
        seen = batch.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("latest")).collect()
        for row in seen:
            latest[row.partition] = max(latest.get(row.partition, START), row.latest or START)
        passed = max(before, _passed(latest, partitions))
        facts = rule.gather(batch, before)
        folder = folders.new(batch_id)
        rule.merge(facts if kept is None else facts.unionByName(kept), before).write.mode("overwrite").parquet(
            f"{folder}/facts")
        spark.createDataFrame([*latest.items(), (-1, passed)], "partition int, latest long").coalesce(1).write.mode(
            "overwrite").parquet(f"{folder}/progress")
        rule.settle(spark.read.parquet(f"{folder}/facts"), before, passed).write.mode("overwrite").parquet(
            f"{table}/batch={batch_id}")
        folders.drop_old(batch_id)

    return start_batches(spark, source, run_batch, checkpoint, trigger, max_files=max_files_per_batch)


def unsettled(spark: SparkSession, rule: Rule, checkpoint: str) -> DataFrame | None:
    """The results a stopped stream still holds back, as they are if its input has ended.

    They are not added to the table, so a stream that resumes writes them once.
    """
    last = last_batch(spark, _state(checkpoint))
    if last is None:
        return None
    facts, _, passed = _load(spark, f"{_state(checkpoint)}/batch={last}")
    return rule.settle(facts, passed, END)


def _state(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "_state"
