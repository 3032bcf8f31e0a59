"""Recovered records, corrected lines and tables kept between runs."""

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import repair, stations
from pedalflow.plans import core, feed, history, repair as jobs, streams
from pedalflow.schemas import STATION_FIELDS, ddl
from pedalflow.sources.kept import merge_months, sort_out
from pedalflow.sources.topic import Topic, read_records, write_records
from tests.conftest import rows_of

# Trip lines corrupted on purpose for the test, and what can be read from them.
REJECTED = [
    ('"2026-05-01 08:00";6001.0;"2026-05-01 08:10"; 6002 ;600;1', ("2026-05-01 08:00", 6001, "2026-05-01 08:10", 6002, 600, 1)),
    ('a, "6001" ,b,\t６００２\r,+600,1.000\n,x', ("a", 6001, "b", 6002, 600, 1)),
    ('"",1,",2,3,4', ("", 1, '"', 2, 3, 4)),
    ("a,,b,6002,600,1", None),
    ("a;1;b;2;3,4", None),
    ("a,1.5,b,2,3,4", None),
    ("a,1.,b,2,3,4", None),
    ('a,""1"",b,2,3,4', None),
    ("a,3000000000.0,b,2,3,4", None),
    ("", None),
    (None, None),
]


def test_reread_rejected(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(REJECTED)], "n int, value string")
    got = repair.reread_rejected(rows.withColumn("value", F.col("value").cast("binary"))).drop("value").collect()
    assert {r.n: tuple(r)[1:7] if r.recovered else None for r in got} == {
        i: want for i, (_, want) in enumerate(REJECTED)}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_recovery_and_decoding_share_no_record(spark, data_root, sub):
    keys = [{tuple(r)[:2] for r in job(spark, f"{data_root}/{sub}").collect()}
            for job in (core.trip_topic_decode, jobs.quarantine_recovery)]
    assert not keys[0] & keys[1]


def test_corrected_lines_need_no_correction(spark, data_root):
    folder = f"{data_root}/odd"
    found = jobs.enriched_topic_correction(spark, folder)
    assert found.count() and not found.where("old_value = new_value").count()
    again = found.select("partition", "offset", F.col("new_value").cast("binary").alias("value"))
    assert repair.corrected_lines(again, feed.latest_stations(spark, folder)).isEmpty()


def test_station_files_merged_one_by_one(spark):
    def listing(file, position, code, name, capacity):
        return file, position, "s", "UTC", 1, name, code, 45.0, -73.0, capacity
    rows = [listing("a", 0, "1", "x", 5), listing("a", 1, "1", "y", 5), listing("a", 2, "2", "z", None),
            listing("b", 3, " 1", "y", 5), listing("b", 4, "2", "z", None), listing("b", 5, "none", "z", 1),
            listing("c", 6, "2", "z", 3), listing("d", 7, "2", "z", None)]
    scanned = spark.createDataFrame(rows, "file_name string, position long, " + ddl(STATION_FIELDS))
    empty = spark.createDataFrame([], f"code int, valid_from string, valid_to string, {ddl(STATION_FIELDS)}")
    whole = stations.merge_deliveries(empty, scanned)
    assert {(r.code, r.valid_from, r.valid_to, r.name, r.capacity) for r in whole.collect()} == {
        (1, "a", "b", "y", 5), (1, "b", None, "y", 5),  # short_name gained a space
        (2, "a", "c", "z", None), (2, "c", "d", "z", 3), (2, "d", None, "z", None)}
    kept = empty
    for file in "abbcd":
        kept = stations.merge_deliveries(kept, scanned.where(F.col("file_name") == file))
    assert rows_of(kept) == rows_of(whole)


def test_kept_tables_stay_the_same_when_a_run_repeats(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    for job in (core.station_latest, core.station_history, history.history_load, history.trip_table_all_feeds):
        target = str(tmp_path / job.__name__)
        first = rows_of(job(spark, folder, target))
        assert first and rows_of(job(spark, folder, target)) == first


def test_all_feeds_hold_each_line_once(spark, data_root):
    folder = f"{data_root}/odd"
    trips = history.trip_table_all_feeds(spark, folder).toPandas()
    assert trips.line.is_unique and trips.month.notna().all() and (trips.in_history | trips.in_topic).all()
    assert trips.in_history.sum() == history.history_load(spark, folder).count()
    assert trips.in_topic.sum() == feed.distinct_trips(spark, folder).count()


def test_a_new_table_is_written_once(spark, tmp_path):
    path, trips = str(tmp_path / "trips"), spark.createDataFrame([("a", "2026-05"), ("a", "2026-05"), ("b", "")], "line string, month string")
    for staging, used in ((tmp_path / "first", False), (tmp_path / "second", True)):
        table = merge_months(trips, path, lambda rows: rows.distinct(), str(staging))
        assert rows_of(table) == [("a", "2026-05"), ("b", "")] and staging.exists() == used


def test_quarantine_holds_each_record_once(spark, data_root, tmp_path):
    records = feed.records(spark, f"{data_root}/sf0.001")
    records.unionByName(records).write.parquet(f"{tmp_path}/trip_records.parquet")
    feed.trip_lines(spark, f"{data_root}/sf0.001").write.parquet(f"{tmp_path}/trip_files.parquet")
    history.trip_table_all_feeds(spark, str(tmp_path), f"{tmp_path}/kept")
    rejected = spark.read.parquet(f"{tmp_path}/kept/arrivals/outcome=rejected").where("offset is not null")
    assert rejected.count() == rejected.distinct().count() > 0


def test_sort_out_rejects_null_conditions(spark, tmp_path):
    rows = spark.createDataFrame([(1, True), (2, False), (3, None)], "n int, ok boolean")
    good, bad = sort_out(rows, F.col("ok"), str(tmp_path / "sorted"))
    assert [r.n for r in good.collect()] == [1] and {r.n for r in bad.collect()} == {2, 3}


def test_published_offsets_continue_across_batches(spark, tmp_path):
    topic = Topic(str(tmp_path / "lines"))
    sizes = (50, 0, 7, 30)
    for batch, rows in enumerate(sizes):
        lines = spark.range(0, rows, 1, 3 + batch).select(F.concat(F.lit(f"{batch}:"), "id").alias("value"))
        for _ in range(2):  # the second attempt replaces the first
            write_records(lines, topic, batch)
    found = read_records(spark, topic).toPandas()
    assert len(found) == found.value.nunique() == sum(sizes)
    for _, part in found.groupby("partition"):
        part = part.sort_values("offset")
        assert list(part.offset) == list(range(len(part))) and part.timestamp.is_monotonic_increasing


def test_published_topic_resumes(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    first = streams.enriched_topic_publish(spark, folder, str(tmp_path / "job"))
    lines = rows_of(first.select(F.col("value").cast("string")))
    assert lines == rows_of(core.csv_encode_plain(spark, folder).select("value"))
    assert {r.topic for r in first.select("topic").distinct().collect()} == {"enriched_trip"}
    again = streams.enriched_topic_publish(spark, folder, str(tmp_path / "job"))
    assert rows_of(again.select(F.col("value").cast("string"))) == lines
