"""The topic's trips without repeats, kept as one typed table that grows with the topic.

The table has a folder for each month of the start date, and in it one for each
micro-batch that brought trips of the month. The newest one holds the whole
month. A batch reads what earlier ones left and writes new folders, so it can
be tried again, and months without new trips are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.functions.text import utc_instant, utf8_text
from pedalflow.operators.decode import with_trip_columns
from pedalflow.schemas import TRIP_COLUMNS, TRIP_FIELDS, ddl
from pedalflow.sources.kept import newest_parts
from pedalflow.sources.topic import Topic
from pedalflow.streaming.batches import Deliveries, start_batches

_SEEN = "first_seen timestamp, last_seen timestamp, records long"
_SCHEMA = f"line string, {ddl(TRIP_FIELDS)}, start_time timestamp, end_time timestamp, {_SEEN}"
COLUMNS = ["line", *TRIP_COLUMNS, "start_time", "end_time", "first_seen", "last_seen", "records"]


def read_trips(spark: SparkSession, table: str, below: int | None = None) -> DataFrame:
    """The table's rows and their ``month``, as of the last batch or of the last one ``below`` a batch id."""
    newest = newest_parts(spark, table, "month", below)
    if not newest:
        return spark.createDataFrame([], _SCHEMA + ", month string")
    rows = (spark.read.schema(_SCHEMA + ", month string, batch long").option("basePath", table)
            .parquet(*newest))
    return rows.withColumn("month", F.coalesce("month", F.lit(""))).drop("batch")


def combine(trips: DataFrame) -> DataFrame:
    """One row for each line: when its records were first and last seen, and how many there are."""
    same = ["line", *TRIP_COLUMNS, "start_time", "end_time", "month"]
    return trips.groupBy(*same).agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                                    F.sum("records").alias("records"))


def start_trip_table(spark: SparkSession, source: Topic, table: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None, max_records: int | None = None,
                     max_files: int | None = None) -> StreamingQuery:
    """Merge the topic's valid trips into ``table``; rejected records go to ``quarantine`` as they came."""
    deliveries = Deliveries(spark, checkpoint.rstrip("/") + "_delivered")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        records = deliveries.first(batch, batch_id).select(
            "partition", "offset", "timestamp", "value", utf8_text(F.col("value")).alias("line"))
        rows = with_trip_columns(records, "line").persist()
        (rows.where(F.col("error").isNotNull()).select("partition", "offset", "value", "error")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        found = rows.where(F.col("error").isNull()).select(
            "line", *TRIP_COLUMNS, utc_instant(F.col("start_date")).alias("start_time"),
            utc_instant(F.col("end_date")).alias("end_time"), F.col("timestamp").alias("first_seen"),
            F.col("timestamp").alias("last_seen"), F.lit(1).cast("long").alias("records"),
            F.substring("start_date", 1, 7).alias("month"))
        kept = read_trips(spark, table, below=batch_id).join(found.select("month").distinct(), "month", "left_semi")
        (combine(found.unionByName(kept)).withColumn("batch", F.lit(batch_id)).hint("rebalance", "month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(table))
        rows.unpersist()

    return start_batches(spark, source, run_batch, checkpoint, trigger, max_records, max_files)
