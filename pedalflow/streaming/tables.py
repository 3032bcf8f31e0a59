"""Streams into folder tables: archive, typed loads, windowed and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pedalflow.functions.text import utf8_text, utc_instant
from pedalflow.operators.decode import decode_enriched, with_trip_columns
from pedalflow.sources.topic import Topic, stream_records, write_records
from pedalflow.sources.files import exists, last_batch
from pedalflow.streaming.batches import BatchFolders, Deliveries, start_batches


#: Rows of a written file, about.
_ROWS_PER_FILE = 1_000_000


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str, rows: int) -> None:
    """Add one micro-batch of up to ``rows`` rows to a table partitioned by ``partition_by``.

    Files land under ``<partition>=<v>/batch=<id>``; dynamic partition
    overwrite replaces exactly the folders a retried batch wrote before.
    Tasks take even ranges of (partition value, row hash): a busy day is
    spread over many, and quiet days share one.
    """
    files = max(1, -(-rows // _ROWS_PER_FILE))
    (df.withColumn("_at", F.xxhash64(*df.columns)).repartitionByRange(files, partition_by, "_at").drop("_at")
     .withColumn("batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by, "batch").parquet(path))


def read_folder_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table written by these jobs, without the bookkeeping batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    df = reader.parquet(path)
    return df.drop("batch")


def start_archive(spark: SparkSession, source: Topic, table: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Archive every delivered message once into ``table``, partitioned by UTC day.

    Copies an at-least-once upstream repeated are removed, in whichever batch
    they arrive; values are not decoded or validated.
    """
    deliveries = Deliveries(spark, checkpoint.rstrip("/") + "_delivered")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = deliveries.first(batch, batch_id).persist()
        _write_batch(rows.withColumn("day", utc_date(F.col("timestamp"))), table, batch_id, "day", rows.count())
        rows.unpersist()

    return start_batches(spark, source, run_batch, checkpoint, trigger)


def utc_date(ts: F.Column) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def start_enriched_load(spark: SparkSession, source: Topic, table: str, quarantine: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Load the enriched topic into a typed table partitioned by the record's UTC day.

    Lines that do not decode go to the quarantine table with partition,
    offset and the value as text.
    """
    deliveries = Deliveries(spark, checkpoint.rstrip("/") + "_delivered")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        recs = deliveries.first(batch, batch_id).persist()
        decoded, rejected = decode_enriched(recs, keep=("partition", "offset", "timestamp"))
        decoded = decoded.withColumn("day", utc_date(F.col("timestamp"))).drop("timestamp")
        _write_batch(decoded, table, batch_id, "day", recs.count())
        (rejected.drop("timestamp").withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(quarantine))
        recs.unpersist()

    return start_batches(spark, source, run_batch, checkpoint, trigger)


def start_by_station(spark: SparkSession, source: Topic, sink: Topic, quarantine: str, checkpoint: str,
                     partitions: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Republish valid trip records keyed by start station; a station's trips share a partition of ``sink``, in order.

    Each record says where it came from in source_partition and source_offset.
    Its value is unchanged, and its key is the station code as plain decimal
    text. Rejected records go to ``quarantine`` as they came.
    """
    deliveries = Deliveries(spark, checkpoint.rstrip("/") + "_delivered")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        records = deliveries.first(batch, batch_id)
        rows = with_trip_columns(records.select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "value",
            utf8_text(F.col("value")).alias("line")), "line").persist()
        (rows.where(F.col("error").isNotNull()).select("source_partition", "source_offset", "value", "error")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        trips = rows.where(F.col("error").isNull()).select(
            F.col("start_station_code").cast("string").alias("key"), "value", "source_partition", "source_offset")
        write_records(trips, sink, batch_id, keyed=(partitions, ("source_partition", "source_offset")))
        rows.unpersist()

    return start_batches(spark, source, run_batch, checkpoint, trigger)


def valid_trip_stream(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded valid trips of a record stream, with the line text and start time."""
    lines = records.select(*keep, utf8_text(F.col("value")).alias("line"))
    return (with_trip_columns(lines, "line").where(F.col("error").isNull()).drop("error")
            .withColumn("start_ts", utc_instant(F.col("start_date"))))


class WindowedDepartures:
    """Departures per window of start time and start station, for trips known in time.

    A trip counts when the first record carrying its line reached the topic at
    most ``lateness_sec`` after its window closed. Between micro-batches the
    stream keeps the distinct lines of windows that can still get trips.
    """

    def __init__(self, window_sec: int = 900, lateness_sec: int = 7200):
        self.window_sec, self.lateness_sec = window_sec, lateness_sec
        self._limit = (F.col("closes") + lateness_sec) * 1_000_000

    def gather(self, records: DataFrame, passed: int) -> DataFrame:
        trips = valid_trip_stream(records, keep=("timestamp",)).where(F.col("start_ts").isNotNull())
        start = F.unix_seconds("start_ts")
        return (trips.withColumn("closes", start - F.pmod(start, F.lit(self.window_sec)) + self.window_sec)
                .where(F.unix_micros("timestamp") <= self._limit).where(self._limit >= passed)
                .select("line", "start_station_code", "closes"))

    def merge(self, facts: DataFrame, passed: int) -> DataFrame:
        return facts.where(self._limit >= passed).distinct()

    def settle(self, facts: DataFrame, before: int, passed: int) -> DataFrame:
        return (facts.where((self._limit >= before) & (self._limit < passed))
                .groupBy("closes", "start_station_code").agg(F.count(F.lit(1)).alias("trips"))
                .select(F.timestamp_seconds(F.col("closes") - self.window_sec).alias("window_start"),
                        F.timestamp_seconds("closes").alias("window_end"), "start_station_code", "trips"))


def running_departures(records: DataFrame) -> DataFrame:
    """Distinct trips per start station so far (lines deduplicated for all time)."""
    trips = valid_trip_stream(records).dropDuplicates(["line"])
    return trips.groupBy("start_station_code").agg(F.count(F.lit(1)).alias("trips"))


def start_running_departures(spark: SparkSession, source: Topic, table: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Write the current totals after every micro-batch.

    The result has one row per station, so each batch writes it whole, into a
    folder of its own: a reader of ``running_totals`` always finds a finished
    one. Deduplication state lives in the RocksDB state store.
    """
    folders = BatchFolders(spark, table)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folders.new(batch_id))
        folders.drop_old(batch_id)

    counts = running_departures(stream_records(spark, source))
    return (counts.writeStream.outputMode("complete").foreachBatch(run_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def running_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished totals."""
    last = last_batch(spark, table)
    if last and not exists(spark, f"{table}/batch={last}/_SUCCESS"):
        last -= 1
    return spark.read.parquet(f"{table}/batch={last}")


class WithoutRetries:
    """Records whose value was not sent already within ``window_sec`` before.

    Time is cut into spans of ``window_sec``. Any second record of a value in a
    span is a retry. The first one is a retry if the value's last record in the
    span before is near enough. So a value needs its first and last record per
    span, which combine before the shuffle, however often it is sent.
    """

    def __init__(self, window_sec: int = 3600):
        self._span = window_sec * 1_000_000
        self._end = (F.col("span") + 1) * self._span

    def gather(self, records: DataFrame, passed: int) -> DataFrame:
        time = F.unix_micros("timestamp")
        return (records.where(F.col("value").isNotNull())
                .select("value", F.floor(time / self._span).alias("span"), time.alias("last"),
                        F.struct(time.alias("time"), "partition", "offset").alias("first"))
                .where(self._end > passed))

    def merge(self, facts: DataFrame, passed: int) -> DataFrame:
        # The last settled span decides on the first records of the next one.
        return (facts.where(self._end + self._span > passed).groupBy("value", "span")
                .agg(F.max("last").alias("last"), F.min("first").alias("first")))

    def settle(self, facts: DataFrame, before: int, passed: int) -> DataFrame:
        previous = F.lag("last").over(Window.partitionBy("value").orderBy("span"))
        return (facts.withColumn("_previous", previous)
                .where((self._end > before) & (self._end <= passed))
                .where(F.col("_previous").isNull() | (F.col("first.time") - F.col("_previous") > self._span))
                .select("first.partition", "first.offset", utf8_text(F.col("value")).alias("value")))
