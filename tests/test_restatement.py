"""The restated report across loads, against one load of everything."""

import datetime as dt

from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.operators import restatement
from pedalflow.plans import reports
from tests.conftest import rows_of


def day(n):
    return dt.date(2026, 5, n)


def arrivals(spark, *rows):
    return spark.createDataFrame([(day(load), code, day(d), n) for load, code, d, n in rows],
                                 "load_day date, start_station_code int, day date, trips long")


def test_loads_restate_earlier_days_and_can_repeat(spark):
    report = run_dir(spark, "restatement_test")
    restatement.load_dates(arrivals(spark), report)
    assert restatement.restatements(spark, report).count() == 0
    first = [(1, 10, 1, 5), (3, 10, 1, 2), (3, 10, 3, 4), (3, 11, 1, 1)]
    restatement.load_dates(arrivals(spark, *first), report)
    want = [(day(1), 10, day(1), 5, 0), (day(3), 10, day(1), 7, 5), (day(3), 10, day(3), 4, 0), (day(3), 11, day(1), 1, 0)]
    assert rows_of(restatement.restatements(spark, report)) == sorted(want, key=repr)
    restatement.load_dates(arrivals(spark, *first), report)
    assert rows_of(restatement.restatements(spark, report)) == sorted(want, key=repr)
    # More arrives on the last date loaded, and on a later one.
    restatement.load_dates(arrivals(spark, *first[:3], (3, 11, 1, 6), (4, 10, 1, 1)), report)
    want = want[:3] + [(day(3), 11, day(1), 6, 0), (day(4), 10, day(1), 8, 7)]
    assert rows_of(restatement.restatements(spark, report)) == sorted(want, key=repr)
    assert restatement.finished_loads(spark, report) == [day(1), day(3), day(4)]


def test_last_restatements_are_the_report(spark, data_root):
    folder = f"{data_root}/odd"
    changes = reports.departures_restated(spark, folder)
    assert changes.where("trips <= previous").count() == 0
    last = changes.groupBy("start_station_code", "day").agg(F.max_by("trips", "load_day").alias("trips"))
    assert rows_of(last) == rows_of(reports.departures_per_station_day(spark, folder))
