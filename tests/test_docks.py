"""Outages, unexplained bikes and missed departures against plain Python over the same reports and trips."""

from bisect import bisect
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from pedalflow.operators import docks
from pedalflow.plans import feed, fleet as jobs
from pedalflow.sources.tables import read_table
from pedalflow.streaming.outages import STATUS, read_outages, start_outages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def seconds(time):
    return int(time.replace(tzinfo=timezone.utc).timestamp())


def plain_outages(reports):
    want, series = set(), defaultdict(dict)
    for station, time, bikes, free in reports:
        for kind, count in (("empty", bikes), ("full", free)):
            if count is not None:
                series[station, kind][time] = count <= 0
    for key, counts in series.items():
        begun = None
        for time in sorted(counts):
            if counts[time]:
                begun, n = (begun, n + 1) if begun else (time, 1)
            elif begun:
                want.add((*key, begun, time, n))
                begun = None
        if begun:
            want.add((*key, begun, None, n))
    return want


def test_outages(spark, folder):
    want = plain_outages(read_table(spark, folder, "station_status").collect())
    got = [tuple(r) for r in jobs.station_outages(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_outages_stay_current_whatever_the_order(spark, tmp_path):
    start = datetime(2026, 5, 1, 20)
    reports = [(s, start + timedelta(hours=h), (h * s) % 3 - 1, None if h % 4 == 0 else 1 - h // 12) for s in (1, 2) for h in range(20)]
    status, table, checkpoint = (str(tmp_path / name) for name in ("status", "table", "checkpoint"))
    for part in range(3):  # every third report, so that each batch falls between the reports before
        spark.createDataFrame(reports[part::3] + reports[:part], STATUS).coalesce(1).write.mode("append").parquet(status)
        start_outages(spark, status, table, checkpoint, {"availableNow": True}).awaitTermination()
        so_far = [r for k in range(part + 1) for r in reports[k::3]] + reports[:part]
        got = [tuple(r) for r in read_outages(spark, table).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_outages(so_far)


@pytest.fixture(scope="module")
def counts(spark, folder):
    """code -> its reports as (second, bikes), in order."""
    codes = defaultdict(list)
    for r in feed.latest_stations(spark, folder).collect():
        codes[r.station_id].append(r.code)
    found = defaultdict(set)
    for r in read_table(spark, folder, "station_status").collect():
        for code in codes[r.station_id] if r.station_id is not None and r.bikes_available is not None else ():
            found[code].add((seconds(r.time), r.bikes_available))
    return {code: sorted(reports) for code, reports in found.items()}


@pytest.fixture(scope="module")
def moves(spark, folder):
    """code -> (second, -1 or 1) of each departure and arrival."""
    found = defaultdict(list)
    for t in feed.distinct_trips(spark, folder).collect():
        for code, at, change in ((t.start_station_code, t.start_ts, -1), (t.end_station_code, t.end_ts, 1)):
            if at is not None:
                found[code].append((seconds(at), change))
    return found


def test_stock_audit(spark, folder, counts, moves):
    want = set()
    for code, reports in counts.items():
        for (a, before), (b, after) in zip(reports, reports[1:]):
            net = sum(change for at, change in moves[code] if a < at <= b)
            if after - before != net:
                want.add((code, a, b, after - before, net, after - before - net))
    got = [(r.code, seconds(r.from_time), seconds(r.to_time), r.change, r.net, r.unexplained)
           for r in jobs.station_stock_audit(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[4] for r in want)


def test_missed_departures(spark, folder, counts, moves):
    want = {}
    for code, reports in counts.items():
        empty, open_, left = [0] * 24, [0] * 24, [0] * 24
        for (a, bikes), (b, _) in zip(reports, reports[1:]):
            at = a
            while at < b:  # one hour of the day at a time
                end = min(b, (at // 3600 + 1) * 3600)
                (empty if bikes <= 0 else open_)[at // 3600 % 24] += end - at
                at = end
            for at, change in moves[code]:
                if change < 0 and a <= at < b and bikes > 0:
                    left[at // 3600 % 24] += 1
        if sum(empty):
            want[code] = (sum(empty) / 3600, sum(left), sum(n / o * e for n, o, e in zip(left, open_, empty) if o >= 3600))
    got = {r.code: tuple(r)[1:] for r in jobs.station_missed_departures(spark, folder).collect()}
    assert got.keys() == want.keys() and any(w[2] for w in want.values())
    for code, values in want.items():
        assert got[code] == pytest.approx(values)


def test_stock_forecast_beats_an_unchanged_count(spark, folder):
    start = seconds(datetime(2026, 9, 14))
    reports = defaultdict(dict)
    for r in read_table(spark, folder, "station_status").collect():
        if r.bikes_available is not None:
            reports[r.station_id][seconds(r.time)] = r.bikes_available
    got = {(r.station_id, seconds(r.time)): r.forecast for r in jobs.station_stock_forecast(spark, folder).collect()}
    assert got.keys() == {(s, t) for s, counts in reports.items() for t in counts if t >= start} and min(got.values()) >= 0
    last = max(t for counts in reports.values() for t in counts)
    off = unchanged = 0
    for (station, at), forecast in got.items():
        if at + 3 * 3600 <= last:
            times = sorted(reports[station])
            later = reports[station][times[bisect(times, at + 3 * 3600) - 1]]
            off, unchanged = off + abs(later - forecast), unchanged + abs(later - reports[station][at])
    assert off <= 0.65 * unchanged


def test_stock_forecast_by_hand(spark):
    monday, start = datetime(2026, 5, 4, 8), "2026-05-05 00:00:00"
    rows = [(1, monday, 4, 0), (1, monday + timedelta(hours=3), 9, 0), (1, monday + timedelta(days=1), 2, 0), (1, monday + timedelta(days=1), 2, 0),
            (1, monday + timedelta(days=1, hours=1), 7, 0), (2, monday + timedelta(days=1), 3, 0), (2, monday, None, 0)]
    got = docks.stock_forecast(spark.createDataFrame(rows, STATUS), start).collect()
    assert sorted((r.station_id, r.time.hour, r.forecast) for r in got) == [(1, 8, 7.0), (1, 9, 7.0), (2, 8, 3.0)]
