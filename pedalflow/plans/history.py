"""Trip history files: load into the topic, into a typed table, and enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.functions.csv import plain_line
from pedalflow.functions.text import utf8_text
from pedalflow.operators import enrich
from pedalflow.operators.decode import decode_trips, with_trip_columns
from pedalflow.plans import feed
from pedalflow.sources.kept import merge_months, sort_out
from pedalflow.sources.topic import Topic, write_records
from pedalflow.schemas import ENRICHED_FIELDS, TRIP_COLUMNS

_LINE_KEYS = ("file_name", "line_no")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Topic records for file lines: key = text before the first comma."""
    return lines.select("file_name", "line_no", F.substring_index("line", ",", 1).alias("key"),
                        F.col("line").alias("value"))


def trip_file_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every history line as a keyed record, lines of a file in order.

    Tasks take ranges of lines and offsets ascend through them, so a large
    file is spread over many tasks and the topic still has its lines in order.
    """
    records = keyed_lines(feed.trip_lines(spark, folder))
    topic = run_dir(spark, "trip_file_to_topic") + "/topic"
    write_records(records.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no"),
                  Topic(topic), in_order=True)
    return spark.read.parquet(topic).select("file_name", "line_no", F.col("key").cast("string").alias("key"),
                                            F.col("value").cast("string").alias("value"))


def first_of_each_line(trips: DataFrame) -> DataFrame:
    """One trip for each text in ``line``, that with the smallest (file_name, line_no)."""
    first = F.min(F.struct(*_LINE_KEYS, *TRIP_COLUMNS)).alias("_r")
    return trips.groupBy("line").agg(first).select("line", "_r.*").withColumn("month", F.substring("start_date", 1, 7))


def load_history(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trips, quarantine) for history lines; trips keep their text in ``line``.

    Lines decode by the trip topic's rules. Identical lines, within or across
    files, are one trip, kept at the smallest (file_name, line_no); the
    deduplication is one aggregate on the line, which no line dominates.
    """
    valid, rejected = decode_trips(lines, text_col="line", keep=_LINE_KEYS, binary=False, with_text=True)
    return first_of_each_line(valid.withColumnRenamed("_text", "line")), rejected.select("file_name", "line_no", "line")


def history_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed trips table, partitioned by month, and the quarantine below ``target``.

    Loading into the same ``target`` again adds the trips that are new, however
    few a file has of a month, and changes no others. By default each run has
    its own folder.
    """
    target = target or run_dir(spark, "history_load")
    trips, rejected = load_history(feed.trip_lines(spark, folder))
    rejected.write.mode("overwrite").parquet(target + "/quarantine")
    table = merge_months(trips, target + "/trips", first_of_each_line, run_dir(spark, "history_load") + "/merged")
    return table.drop("line")


def trip_table_all_feeds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the trips of history files and topic into the one table kept below ``target``, by month.

    A trip is a distinct line of text; in_history and in_topic say where it was
    found. Only months with arriving trips are read and written again, so
    repeating a load changes nothing. Rejected lines and records go to a
    quarantine. By default each run has its own folder.
    """
    target = target or run_dir(spark, "trip_table_all_feeds")
    files = feed.trip_lines(spark, folder).select("line", "file_name", "line_no")
    topic = feed.records(spark, folder).select(
        utf8_text(F.col("value")).alias("line"), "topic", "partition", "offset", "value")
    arrived = files.unionByName(topic, allowMissingColumns=True)
    rows = with_trip_columns(arrived, "line").withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))
    valid, rejected = sort_out(rows, F.col("error").isNull(), run_dir(spark, "trip_table_all_feeds") + "/arrivals")
    # Trips are merged by their text, so only the quarantine has to drop the records that the archive holds twice.
    from_topic = F.col("offset").isNotNull()
    (rejected.where(~from_topic).unionByName(rejected.where(from_topic).distinct())
     .write.mode("overwrite").parquet(target + "/arrivals/outcome=rejected"))
    found = valid.select("line", *TRIP_COLUMNS, F.substring("start_date", 1, 7).alias("month"),
                         F.col("file_name").isNotNull().alias("in_history"), F.col("offset").isNotNull().alias("in_topic"))
    return merge_months(found, target + "/trips", lambda rows: rows.groupBy("line", *TRIP_COLUMNS, "month").agg(
        F.bool_or("in_history").alias("in_history"), F.bool_or("in_topic").alias("in_topic")),
        run_dir(spark, "trip_table_all_feeds") + "/merged")


def enrich_history_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loaded history joined to stations by start code, written as CSV text per month to ``target``."""
    trips, _ = load_history(feed.trip_lines(spark, folder))
    rows = enrich.by_key(trips.withColumnRenamed("month", "_month"), feed.stations(spark, folder),
                         keep=("file_name", "line_no", "_month"), bound=feed.station_lines(spark, folder))
    out = rows.select("file_name", "line_no", "station_position", F.col("_month").alias("month"),
                      plain_line(ENRICHED_FIELDS).alias("value")).persist()
    target = target or run_dir(spark, "enrich_history_files") + "/enriched"
    out.select("month", "value").write.mode("overwrite").partitionBy("month").text(target)
    return out


def trip_history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, distinct valid trip lines in the topic, in the history files, in both, and in one only.

    Both sides are decoded by the same rules and reduced to distinct lines,
    then matched with a full outer join on the line text, which no line
    dominates. month is the first seven characters of start_date.
    """
    def valid_lines(lines: DataFrame) -> DataFrame:
        decoded = with_trip_columns(lines.distinct(), "line")
        return decoded.where(F.col("error").isNull()).select("line", F.substring("start_date", 1, 7).alias("month"))

    topic = valid_lines(feed.records(spark, folder).select(utf8_text(F.col("value")).alias("line")))
    files = valid_lines(feed.trip_lines(spark, folder).select("line"))
    both = (topic.withColumn("_t", F.lit(1)).join(files.withColumn("_f", F.lit(1)), ["line", "month"], "full"))
    in_t, in_f = F.col("_t").isNotNull(), F.col("_f").isNotNull()
    return (both.groupBy("month")
            .agg(F.sum(in_t.cast("int")).cast("bigint").alias("topic_trips"),
                 F.sum(in_f.cast("int")).cast("bigint").alias("file_trips"),
                 F.sum((in_t & in_f).cast("int")).cast("bigint").alias("both"),
                 F.sum((in_t & ~in_f).cast("int")).cast("bigint").alias("only_topic"),
                 F.sum((~in_t & in_f).cast("int")).cast("bigint").alias("only_files")))
