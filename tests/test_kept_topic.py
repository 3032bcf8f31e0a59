"""Tables and topics that are kept up to date from the trip topic, against brute-force readings of it."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.plans import core, feed, history, reports, streams
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sources.lines import read_text_lines
from pedalflow.sources.topic import Topic, distinct_records
from pedalflow.streaming import tables, trip_table

NOW = {"availableNow": True}


def in_two_parts(spark, folder, workdir):
    """A topic folder with half of the records, and the function that adds the other half and some repeats."""
    records = feed.records(spark, folder)
    records.where("offset % 2 = 0").coalesce(2).write.parquet(f"{workdir}/topic")
    return Topic(f"{workdir}/topic"), lambda: records.where("offset % 2 = 1 or offset % 10 = 0").coalesce(2).write.mode(
        "append").parquet(f"{workdir}/topic")


def test_trip_table_is_independent_of_batches(spark, data_root):
    folder = f"{data_root}/sf0.001"
    trips = core.trip_topic_decode(spark, folder)
    texts = distinct_records(feed.records(spark, folder)).select("partition", "offset", "value", "timestamp")
    want = defaultdict(list)
    for r in trips.join(texts, ["partition", "offset"]).collect():
        want[bytes(r.value).decode("utf-8", "replace"), *[r[c] for c in TRIP_COLUMNS]].append(r.timestamp)
    want = {k: (min(v), max(v), len(v)) for k, v in want.items()}

    def found(df):
        rows = df.collect()
        assert len({r.line for r in rows}) == len(rows)
        return {(r.line, *[r[c] for c in TRIP_COLUMNS]): (r.first_seen, r.last_seen, r.records) for r in rows}

    assert found(streams.trip_topic_table(spark, folder)) == want
    workdir = run_dir(spark, "trip_table_test")
    topic, add_rest = in_two_parts(spark, folder, workdir)
    for step in (lambda: None, add_rest, lambda: None):
        step()
        trip_table.start_trip_table(spark, topic, f"{workdir}/trips", f"{workdir}/bad", f"{workdir}/checkpoint", NOW,
                                    max_files=1).awaitTermination()
    assert found(trip_table.read_trips(spark, f"{workdir}/trips")) == want
    rejected = spark.read.parquet(f"{workdir}/bad").count()
    assert rejected + sum(n for *_, n in want.values()) == texts.count()


def test_reports_read_the_kept_table(spark, data_root):
    folder, target = f"{data_root}/sf0.001", run_dir(spark, "trip_table_test")
    jobs = [reports.departures_per_station_day, reports.od_matrix, reports.duration_stats_by_station]
    want = [Counter(map(tuple, job(spark, folder).collect())) for job in jobs]
    streams.trip_topic_table(spark, folder, target)
    spark.conf.set(feed.TRIP_TABLE, f"{target}/trips")
    try:
        assert [Counter(map(tuple, job(spark, folder).collect())) for job in jobs] == want
        plan = reports.od_matrix(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(feed.TRIP_TABLE)
    # One exchange, between the partial and the final count: nothing is shuffled before it is counted.
    assert plan.count("Exchange ") == 1 and plan.index("partial_count") > plan.index("Exchange ")


def test_trips_by_station_keep_their_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = {(r.partition, r.offset): str(r.start_station_code) for r in core.trip_topic_decode(spark, folder).collect()}
    values = {(r.partition, r.offset): r.value for r in feed.records(spark, folder).collect()}
    workdir = run_dir(spark, "by_station_test")
    topic, add_rest = in_two_parts(spark, folder, workdir)
    sink = Topic(f"{workdir}/trips_by_station")
    batches = []
    for step in (lambda: None, add_rest, lambda: None):
        step()
        tables.start_by_station(spark, topic, sink, f"{workdir}/bad", f"{workdir}/checkpoint", trigger=NOW).awaitTermination()
        batches.append(spark.read.parquet(sink.location).count())
    assert batches[0] < batches[1] == batches[2]
    whole = streams.trip_topic_by_station(spark, folder).collect()
    for rows in (whole, spark.read.parquet(sink.location).withColumn("key", F.col("key").cast("string")).collect()):
        assert {(r.source_partition, r.source_offset): r.key for r in rows} == want and len(rows) == len(want)
        assert all(r.value == values[r.source_partition, r.source_offset] for r in rows)
        places, keys = defaultdict(list), defaultdict(set)
        for r in rows:
            places[r.partition].append(r.offset)
            keys[r.key].add(r.partition)
        assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())
        assert all(len(partitions) == 1 for partitions in keys.values()) and 1 < len(places) <= 8
    last = {}
    for r in sorted(whole, key=lambda r: (r.partition, r.offset)):
        assert last.get((r.key, r.source_partition), -1) < r.source_offset
        last[r.key, r.source_partition] = r.source_offset


def test_loading_part_of_a_month_keeps_the_rest(spark, data_root):
    def folder_of(*lines):
        path = run_dir(spark, "history_test")
        spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string"
                              ).write.parquet(f"{path}/trip_files.parquet")
        return path

    october = [f"2026-10-{d:02} 08:00:00,1,2026-10-{d:02} 08:10:00,2,600,1" for d in range(1, 11)]
    later = ["2026-10-31 08:00:00,1,2026-10-31 08:10:00,2,600,1", "2026-11-01 08:00:00,1,2026-11-01 08:10:00,2,600,1", october[3]]
    target = run_dir(spark, "history_test")
    assert history.history_load(spark, folder_of(*october), target).count() == 10
    both = sorted(map(tuple, history.history_load(spark, folder_of(*later), target).collect()))
    assert [r[2] for r in sorted(both, key=lambda r: r[2])] == sorted({line[:19] for line in october + later})
    assert sorted(map(tuple, history.history_load(spark, folder_of(*later), target).collect())) == both


def test_file_names_are_relative_on_any_file_system(spark, tmp_path):
    (tmp_path / "a b+c%20").mkdir()
    (tmp_path / "a b+c%20" / "x é.csv").write_text("1\n\n2")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("fs.viewfs.mounttable.feed.link./data", f"file://{tmp_path}")
    for folder in (str(tmp_path), f"file://{tmp_path}/", "viewfs://feed/data"):
        got = sorted(map(tuple, read_text_lines(spark, folder).collect()))
        assert got == [("a b+c%20/x é.csv", i, line) for i, line in enumerate(("1", "", "2"), 1)]


@pytest.mark.parametrize("job", ["station_pagerank", "station_clusters"])
def test_network_jobs_take_empty_tables(spark, data_root, job):
    from pedalflow.plans import network
    folder = run_dir(spark, "empty")
    for name in ("trip_records", "station_csv"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert getattr(network, job)(spark, folder).count() == 0
