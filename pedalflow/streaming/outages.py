"""Outages kept current from the stream of dock counts, in whatever order the reports arrive.

Two tables are kept by day and micro-batch: the reports as they came, and each
day's runs of reports with and without an outage. A batch works out anew only
the days that it has reports of, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.docks import joined_runs, judged_counts, outages
from pedalflow.sources.kept import newest_parts
from pedalflow.sources.topic import stream_path
from pedalflow.streaming.tables import utc_date

STATUS = "station_id long, time timestamp, bikes_available int, docks_available int"
_RUNS = "station_id long, kind string, out boolean, from_time timestamp, reports long, day date, batch long"


def read_outages(spark: SparkSession, table: str) -> DataFrame:
    """All outages as of the last micro-batch; those with a null ``to_time`` last."""
    parts = newest_parts(spark, f"{table}/runs", "day")
    runs = spark.read.schema(_RUNS).option("basePath", f"{table}/runs").parquet(*parts) if parts else spark.createDataFrame([], _RUNS)
    return outages(runs.drop("day", "batch"))


def start_outages(spark: SparkSession, status: str, table: str, checkpoint: str, trigger: dict | None = None,
                  max_files: int | None = None) -> StreamingQuery:
    """Keep ``table`` up to date with the reports that arrive in the folder or file ``status``."""

    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{table}/{name}"))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        found = batch.where("station_id is not null and time is not null").withColumn("day", utc_date(F.col("time")))
        write(found, "reports", batch_id)
        kept = spark.read.schema(STATUS + ", day date, batch long").parquet(f"{table}/reports").where(F.col("batch") <= batch_id)
        days = [r.day for r in kept.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        if days:
            judged = judged_counts(kept.where(F.col("day").isin(days))).withColumn("day", utc_date(F.col("from_time")))
            write(joined_runs(judged, "station_id", "kind", "day"), "runs", batch_id)

    reader = spark.readStream.schema(STATUS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return (reader.parquet(stream_path(spark, status)).writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
