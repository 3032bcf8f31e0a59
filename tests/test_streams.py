"""Streaming jobs drained over the topic equal the batch form of the same rule."""

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.plans import core, reports, streams
from pedalflow.sources.topic import Topic
from pedalflow.streaming import progress, tables

NOW = {"availableNow": True}


def _values(df):
    return Counter(r.value for r in df.select("value").collect())


def test_keyed_stream_equals_batch_lines(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = _values(core.csv_encode_plain(spark, folder))
    assert _values(streams.enrich_by_key_csv(spark, folder)) == want
    assert _values(streams.enrich_once_and_stop(spark, folder)) == want
    replay = streams.replay_from_earliest(spark, folder)
    for run in (1, 2):
        assert _values(replay.where(F.col("run") == run)) == want


def test_archive_keeps_each_message_once(spark, data_root):
    folder = f"{data_root}/odd"
    archived = streams.trip_topic_archive(spark, folder)
    want = core.record_dedup(spark, folder)
    assert archived.count() == want.count() == archived.select("topic", "partition", "offset").distinct().count()
    bad_day = archived.where(F.col("day") != F.to_date("timestamp")).count()
    assert bad_day == 0


def test_running_departures_final_state(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r.start_station_code: r.trips for r in streams.running_departures_stream(spark, folder).collect()}
    want = {r.start_station_code: r.trips for r in reports.duration_stats_by_station(spark, folder).collect()}
    assert got == want


def _distinct_records(spark, folder):
    recs = spark.read.parquet(f"{folder}/trip_records.parquet").distinct().toPandas()
    recs["text"] = recs["value"].map(lambda b: None if b is None else bytes(b).decode("utf-8", "replace"))
    return recs


def test_windowed_departures_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r.window_start, r.start_station_code): r.trips
           for r in streams.windowed_departures_stream(spark, folder).collect()}
    trips = core.trip_topic_decode(spark, folder).toPandas()
    recs = _distinct_records(spark, folder)[["partition", "offset", "timestamp", "text"]]
    trips = trips.merge(recs, on=["partition", "offset"])
    trips["start"] = pd.to_datetime(trips["start_date"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    alt = pd.to_datetime(trips["start_date"], format="%Y-%m-%d %H:%M", errors="coerce")
    trips["start"] = trips["start"].fillna(alt)
    trips = trips.dropna(subset=["start"])
    first = trips.groupby("text").agg(start=("start", "first"), code=("start_station_code", "first"),
                                      ts=("timestamp", "min")).reset_index()
    first["ws"] = first["start"].dt.floor("15min")
    ts = pd.to_datetime(first["ts"])
    if ts.dt.tz is not None:
        ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
    first = first[ts <= first["ws"] + pd.Timedelta(minutes=15) + pd.Timedelta(hours=2)]
    want = Counter((w.to_pydatetime(), c) for w, c in zip(first["ws"], first["code"]))
    assert got == dict(want)


def test_retry_dedup_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = sorted((r.partition, r.offset) for r in streams.retry_dedup_stream(spark, folder).collect())
    recs = _distinct_records(spark, folder).dropna(subset=["value"])
    recs["raw"] = recs["value"].map(bytes)
    recs = recs.sort_values(["timestamp", "partition", "offset"])
    keep, last = [], {}
    for r in recs.itertuples(index=False):
        prev = last.get(r.raw)
        if prev is None or (r.timestamp - prev) > dt.timedelta(hours=1):
            keep.append((r.partition, r.offset))
        last[r.raw] = r.timestamp
    assert got == sorted(keep)


def _delivered_in_files(spark, recs, parts, folder):
    """The records as a topic folder of one file per condition, in the order that a stream reads them."""
    for i, part in enumerate(parts):
        recs.where(part).coalesce(1).write.parquet(f"{folder}/{i}")
        for name in os.listdir(f"{folder}/{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{folder}/{i}/{name}", f"{folder}/f{i}.parquet")
                os.utime(f"{folder}/f{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return Topic(folder)


def _cuts(recs, column):
    low, high = recs.select(column.cast("double").alias("x")).approxQuantile("x", [0.33, 0.66], 0.0)
    return [column <= low, (column > low) & (column <= high), column > high]


@pytest.mark.parametrize("rule", [tables.WithoutRetries, tables.WindowedDepartures])
@pytest.mark.parametrize("delivery", ["by time", "by offset", "by partition"])
def test_results_do_not_depend_on_batches(spark, data_root, rule, delivery):
    folder = f"{data_root}/sf0.001"
    job = streams.retry_dedup_stream if rule is tables.WithoutRetries else streams.windowed_departures_stream
    rule = rule()
    want = sorted(map(tuple, job(spark, folder).collect()))
    recs = spark.read.parquet(f"{folder}/trip_records.parquet")
    parts = {"by time": _cuts(recs, F.unix_micros("timestamp")), "by offset": _cuts(recs, F.col("offset")),
             "by partition": [F.col("partition") == p for p in (2, 0, 3, 1)]}[delivery]
    workdir = run_dir(spark, "delivery_test")
    topic = _delivered_in_files(spark, recs, parts, f"{workdir}/topic")
    query = progress.start(spark, topic, rule, f"{workdir}/table", f"{workdir}/checkpoint", trigger=NOW,
                           max_files_per_batch=1)
    query.awaitTermination()
    written = spark.read.parquet(f"{workdir}/table")
    assert len([n for n in os.listdir(f"{workdir}/table") if n.startswith("batch=")]) == len(parts)
    got = written.drop("batch").unionByName(progress.unsettled(spark, rule, f"{workdir}/checkpoint"))
    assert sorted(map(tuple, got.collect())) == want
    assert len([n for n in os.listdir(f"{workdir}/checkpoint_state") if n.startswith("batch=")]) == 2


def test_messages_repeated_in_later_batches_are_taken_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    workdir = run_dir(spark, "delivery_test")
    recs = core.feed.records(spark, folder).distinct()
    topic = _delivered_in_files(spark, recs, [F.lit(True)], f"{workdir}/topic")
    want = _values(core.csv_encode_plain(spark, folder))

    def archive():
        query = tables.start_archive(spark, topic, f"{workdir}/archive", f"{workdir}/archive_checkpoint", NOW)
        query.awaitTermination()
        return tables.read_folder_table(spark, f"{workdir}/archive").count()

    assert _values(streams.run_keyed_csv(spark, topic, folder, workdir + "/keyed", NOW)) == want
    assert archive() == recs.count()
    recs.where("offset % 3 = 0").coalesce(1).write.mode("append").parquet(f"{workdir}/topic")
    assert _values(streams.run_keyed_csv(spark, topic, folder, workdir + "/keyed", NOW)) == want
    assert archive() == recs.count()


def test_published_lines_load_as_a_topic(spark, data_root):
    folder = f"{data_root}/sf0.001"
    workdir = run_dir(spark, "delivery_test")
    lines = streams.run_keyed_csv(spark, streams.trip_topic(folder), folder, workdir, NOW)
    query = tables.start_enriched_load(spark, Topic(f"{workdir}/topic/*"), f"{workdir}/table", f"{workdir}/rejected",
                                       f"{workdir}/load", NOW)
    query.awaitTermination()
    loaded = tables.read_folder_table(spark, f"{workdir}/table").count()
    assert loaded + spark.read.parquet(f"{workdir}/rejected").count() == lines.count()
    assert loaded > 0
