"""Pairing by row position in all its forms, and conforming to a registered schema, against plain re-statements."""
from pedalflow.operators.position import dense_position
from pedalflow.plans import core, feed, streams
from pedalflow.schemas import ENRICHED_COLUMNS, STATION_COLUMNS, TRIP_COLUMNS


def pairs(spark, folder):
    """The k-th valid trip with station row k, as 14 values."""
    trips = sorted(core.trip_topic_decode(spark, folder).collect(), key=lambda r: (r.partition, r.offset))
    stations = sorted(core.station_csv_scan(spark, folder).collect(), key=lambda r: r.position)
    return [[t[c] for c in TRIP_COLUMNS] + [s[c] for c in STATION_COLUMNS] for t, s in zip(trips, stations, strict=False)]


def line(values):
    return ",".join("null" if v is None else str(v) for v in values)


def test_positional_lines_of_the_whole_topic(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = [line(p) for p in pairs(spark, folder)]
    got = sorted(streams.enrich_by_position_csv(spark, folder).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(len(want))) and [r.value for r in got] == want
    # The feed is one file, hence one micro-batch.
    left_running = streams.micro_batch_position_enrich(spark, folder).collect()
    assert sorted(r.value for r in left_running) == sorted(want) and {r.batch for r in left_running} == {0}


def test_preview_is_the_start_of_each_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = {(r.batch_id, r.batch_pos): line(r[c] for c in ENRICHED_COLUMNS)
            for r in core.positional_join_batches(spark, folder).collect() if r.batch_pos < 5}
    assert {(r.batch_id, r.batch_pos): r.value for r in core.batch_preview(spark, folder).collect()} == want


def test_numbering_only_the_first_rows(spark):
    rows = spark.createDataFrame([(p, 3 * o) for p in (2, 0, 1) for o in range(20)], "major int, minor long")
    want = [tuple(r) for r in dense_position(rows, "major", "minor", span=8).orderBy("position").collect()]
    assert [r[2] for r in want] == list(range(60))
    for first in (0, 1, 25, 60, 99):
        got = dense_position(rows, "major", "minor", span=8, first=first).orderBy("position").collect()
        assert [tuple(r) for r in got] == want[:first]
