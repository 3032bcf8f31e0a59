"""Helpers the corpus operators share: stored intermediate tables and running sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.config import run_dir, sized_broadcast

#: White space that separates words: the space and code points 9 to 13.
SPACE = "[\\x20\\x09-\\x0D]+"
#: Rows that one task numbers at a time.
ROWS_PER_BUCKET = 10_000
#: What a Python worker gets at a time.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What follows starts from the written files, so a lost executor never
    repeats the work before this point, and several readers share one pass.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def handing_over_few(spark: SparkSession) -> Iterator[None]:
    """Let jobs that run meanwhile hand texts to Python in batches of ``BATCH_ROWS`` rows and about ``BATCH_BYTES``.

    A batch is held several times over, by the executor and by its worker, and
    Spark's usual 10,000 rows can be much text. The session's own limits are set
    again afterwards.
    """
    limits = {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS, "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, limit in limits.items():
            spark.conf.set(key, str(limit))
        yield
    finally:
        for key, limit in before.items():
            spark.conf.set(key, limit)


def numbered(df: DataFrame, order: Sequence[Column], name: str, job: str) -> DataFrame:
    """Store ``df`` sorted by ``order`` and add ``name``, each row's place from 1.

    Tasks sort a range of rows each. A small table of how many rows each wrote
    gives the number of its first one.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the lower 33 bits count a task's rows
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id()).withColumn("_place", place), job)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    parts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    return rows.join(F.broadcast(parts), "_part").withColumn(name, F.col("_base") + F.col("_place") + 1).drop("_part", "_base", "_place")


def small_side(df: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is small; its row count is read from file footers."""
    return sized_broadcast(df)


def row_key(text: Column) -> Column:
    """A hash of the text that tells rows with the same doc_id apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` (doc_id, text_hash), a stored table, lists."""
    listed = small_side(dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    return docs.join(listed, docs["doc_id"].eqNullSafe(F.col("_id")) & (row_key(docs["text"]) == F.col("_hash")), "left_anti")


def keep_one(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest doc_id, a null id last.

    ``grouped`` has label, doc_id and text_hash for each row of ``docs``. Only the
    rows to leave out are listed and looked up, so texts are not shuffled as
    long as that list is small.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    firsts = grouped.groupBy("label").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = grouped.join(small_side(stored(firsts.select("label", "first.*").toDF("label", "missing", "_id", "_hash"), "groups")), "label")
    first = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    rows = stored(marked.groupBy("doc_id", "text_hash", first.alias("first")).count(), "groups")
    left = without(docs, rows.where(~F.col("first")))
    repeated = rows.where(F.col("first") & (F.col("count") > 1))
    if repeated.isEmpty():
        return left
    again = left.join(small_side(repeated.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))),
                      left["doc_id"].eqNullSafe(F.col("_id")) & (row_key(left["text"]) == F.col("_hash")), "left_semi")
    return without(left, repeated).unionByName(
        again.withColumn("_key", row_key(again["text"])).dropDuplicates(["doc_id", "_key"]).drop("_key"))


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def unit_hash(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns only, evenly spread."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def running_sum(df: DataFrame, by: Sequence[str], along: str, ties: Sequence[str], amount: Column,
                name: str, buckets: int) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over the rows before each row, and ``name_all``, the group's sum.

    Rows are ordered by ``along``, a number in [0, 1) spread about evenly,
    then by ``ties``, within each group of ``by`` (columns without nulls). The
    order is cut into ``buckets``: a small table holds each bucket's sum and
    what lies before it, and a window orders the rows of one bucket only. A
    group with most of the rows is so spread over many tasks.
    """
    cut = df.withColumn("_bucket", F.floor(F.col(along) * F.lit(buckets)))
    keys = [*by, "_bucket"]
    group = Window.partitionBy(*by)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
    bases = sums.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"),
                        F.sum("_sum").over(group).alias(f"{name}_all"))
    inside = Window.partitionBy(*keys).orderBy(along, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(bases, keys)
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_bucket", "_base"))


def bucket_count(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_BUCKET))
