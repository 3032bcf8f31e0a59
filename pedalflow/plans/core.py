"""Decoding, station and enrichment jobs: the trip-to-enriched-topic path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import run_dir, sized_broadcast
from pedalflow.functions.csv import plain_line, quoted_line
from pedalflow.functions.text import utf8_text
from pedalflow.operators import enrich, stations as st
from pedalflow.operators.decode import flag_trips
from pedalflow.operators.position import dense_position, fixed_batches
from pedalflow.operators.quality import reject_reasons
from pedalflow.plans import feed
from pedalflow.schemas import ENRICHED_FIELDS, STATION_FIELDS, TRIP_COLUMNS, ddl
from pedalflow.sources.kept import current_version, keep_version, sort_out
from pedalflow.sources.lines import scan_station_lines
from pedalflow.sources.topic import distinct_records


def _quarantine(df: DataFrame, spark: SparkSession, job: str) -> None:
    df.write.mode("overwrite").parquet(run_dir(spark, job) + "/quarantine")


def trip_topic_decode(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Valid trip records as six typed columns; rejects go to a quarantine, with their bytes as they came.

    Both are written in one pass below ``target``; by default each run has its own folder.
    """
    records = distinct_records(feed.records(spark, folder), "partition", "offset", "value")
    rows = flag_trips(records, keep=("partition", "offset", "value")).withColumn(
        "value", F.when(F.col("error").isNotNull(), F.col("value")))
    valid, _ = sort_out(rows, F.col("error").isNull(), target or run_dir(spark, "trip_topic_decode"))
    return valid.select("partition", "offset", *TRIP_COLUMNS)


def trip_decode_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record, decoded or marked with the first check it fails."""
    return feed.flagged(spark, folder)


def trip_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reject_reasons(feed.flagged(spark, folder))


def record_value(spark: SparkSession, folder: str) -> DataFrame:
    recs = distinct_records(feed.records(spark, folder), "partition", "offset", "value")
    return recs.select("partition", "offset", utf8_text(F.col("value")).alias("value"))


def record_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records(feed.records(spark, folder))


def row_position(spark: SparkSession, folder: str) -> DataFrame:
    recs = distinct_records(feed.records(spark, folder), "partition", "offset")
    return dense_position(recs, "partition", "offset").select("partition", "offset", "position")


def bounded_batches(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Consecutive feeds of at most ``size`` records in (partition, offset) order."""
    pos = row_position(spark, folder)
    return fixed_batches(pos, "position", size).select("partition", "offset", "batch_id")


def station_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feed.stations(spark, folder)


def station_latest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the listings into the one-row-per-code table kept at ``table``; by default a new one."""
    table = table or run_dir(spark, "station_latest")
    kept = current_version(spark, table, f"code int, position long, {ddl(STATION_FIELDS)}")
    return keep_version(st.merge_latest(kept, feed.stations(spark, folder)), table)


def station_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge each station file into the table of listing versions kept at ``table``; by default a new one."""
    table = table or run_dir(spark, "station_history")
    kept = current_version(spark, table, f"code int, valid_from string, valid_to string, {ddl(STATION_FIELDS)}")
    listings = scan_station_lines(feed.station_lines(spark, folder), keep=("file_name",))
    return keep_version(st.merge_deliveries(kept, listings), table)


def duplicate_station_codes(spark: SparkSession, folder: str) -> DataFrame:
    return st.duplicate_codes(feed.stations(spark, folder))


def station_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per station row; invalid rows are also written to a quarantine."""
    stations = feed.stations(spark, folder)
    checks = st.row_checks(stations)
    bad = stations.join(checks.where(~F.col("valid")), "position")
    _quarantine(bad, spark, "station_row_checks")
    return checks


def station_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid trip with every station row holding its start code."""
    return enrich.by_key(feed.trips(spark, folder), feed.stations(spark, folder),
                         bound=feed.station_lines(spark, folder))


def trip_both_ends_join(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.both_ends(feed.trips(spark, folder), feed.latest_stations(spark, folder),
                            bound=feed.station_lines(spark, folder))


def trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    both = trip_both_ends_join(spark, folder).where(
        F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull()
        & F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())
    dist = enrich.haversine_km(F.col("start_lat"), F.col("start_lon"), F.col("end_lat"), F.col("end_lon"))
    speed = F.when(F.col("duration_sec") > 0, F.col("distance_km") / (F.col("duration_sec") / F.lit(3600.0)))
    return both.select("partition", "offset", dist.alias("distance_km"), "duration_sec") \
        .select("partition", "offset", "distance_km", speed.alias("speed_kmh"))


def unknown_station_trips(spark: SparkSession, folder: str) -> DataFrame:
    codes = sized_broadcast(st.station_codes(feed.stations(spark, folder)), feed.station_lines(spark, folder))
    trips = feed.trips(spark, folder)
    out = (trips.join(codes.select(F.col("code").alias("_s")), F.col("start_station_code") == F.col("_s"), "left")
           .join(codes.select(F.col("code").alias("_e")), F.col("end_station_code") == F.col("_e"), "left")
           .select("partition", "offset", "start_station_code", "end_station_code",
                   F.col("_s").isNotNull().alias("start_known"), F.col("_e").isNotNull().alias("end_known")))
    return out.where(~F.col("start_known") | ~F.col("end_known"))


def csv_encode_plain(spark: SparkSession, folder: str) -> DataFrame:
    rows = station_lookup_join(spark, folder)
    return rows.select("partition", "offset", "station_position", plain_line(ENRICHED_FIELDS).alias("value"))


def csv_encode_quoted(spark: SparkSession, folder: str) -> DataFrame:
    rows = station_lookup_join(spark, folder)
    return rows.select("partition", "offset", "station_position", quoted_line(ENRICHED_FIELDS).alias("value"))


def positional_join_batches(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Feeds of ``size`` records; the k-th valid trip of a feed gets station row k."""
    return enrich.by_position_in_batches(feed.flagged(spark, folder), feed.stations(spark, folder), size)


def batch_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    pairs = positional_join_batches(spark, folder)
    return (pairs.where(F.col("batch_pos") < rows)
            .select("batch_id", "batch_pos", plain_line(ENRICHED_FIELDS).alias("value")))


def head_sample(spark: SparkSession, folder: str, rows: int = 100) -> DataFrame:
    """Per history file: skip the header line, keep the next ``rows`` lines."""
    from pedalflow.operators.position import head_per_group
    return head_per_group(feed.trip_lines(spark, folder), "line_no", 2, rows).select(
        "file_name", "line_no", "line")
