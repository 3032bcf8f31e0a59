"""Fleet reports against plain Python over the same flows and trips."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from pedalflow.operators import fleet
from pedalflow.operators.metrics import with_times
from pedalflow.plans import feed, fleet as jobs, reports

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def listed(spark, folder):
    return {r.code: r for r in feed.latest_stations(spark, folder).collect()}


@pytest.fixture(scope="module")
def flows(spark, folder):
    return reports.station_net_flow_hourly(spark, folder).collect()


def test_idle_stretches(spark, folder, listed, flows):
    busy = defaultdict(set)
    for r in flows:
        busy[r.station_code].add(r.hour)
    first, last = (t.replace(tzinfo=None) for t in fleet.SEASON)
    want = set()
    for code in listed:
        start, hour = None, first
        while hour <= last + HOUR:
            idle = hour <= last and hour not in busy[code]
            if idle and start is None:
                start = hour
            elif not idle and start is not None:
                want.add((code, start, hour - HOUR, (hour - start) // HOUR))
                start = None
            hour += HOUR
    got = [tuple(r) for r in jobs.station_idle_hours(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def _moves(stations):
    """Line up single bikes, as (system, hour) -> [(code, net)]."""
    want = defaultdict(int)
    for key, nets in stations.items():
        give, lack = ([code for code, net in sorted(nets, key=lambda s: (-abs(s[1]), s[0])) if net * sign > 0
                       for _ in range(abs(net))] for sign in (1, -1))
        for a, b in zip(give, lack):
            want[*key, a, b] += 1
    return {(*key, bikes) for key, bikes in want.items()}


def test_rebalancing_moves(spark, folder, listed, flows):
    stations = defaultdict(list)
    for r in flows:
        if r.station_code in listed and listed[r.station_code].system_id is not None:
            stations[listed[r.station_code].system_id, r.hour].append((r.station_code, r.net))
    got = [tuple(r) for r in jobs.station_rebalancing_moves(spark, folder).collect()]
    want = _moves(stations)
    assert len(got) == len(want) and set(got) == want


def test_moves_split_over_several_stations(spark):
    hour = datetime(2026, 5, 1, 8)
    nets = [(1, 5), (2, 5), (3, 1), (4, -4), (5, -4), (6, -1), (7, 0)]
    flows = spark.createDataFrame([(c, hour, n) for c, n in nets], "station_code int, hour timestamp, net long")
    systems = spark.createDataFrame([(c, "a") for c, _ in nets], "code int, system_id string")
    assert {tuple(r) for r in fleet.rebalancing_moves(flows, systems).collect()} == _moves({("a", hour): nets})


def test_daily_stock_need(spark, folder, listed):
    moves = defaultdict(lambda: defaultdict(int))
    for t in feed.distinct_trips(spark, folder).collect():
        for code, at, change in ((t.start_station_code, t.start_ts, -1), (t.end_station_code, t.end_ts, 1)):
            if at is not None and code in listed:
                moves[code, at.date()][at] += change
    want = set()
    for (code, day), changes in moves.items():
        level = low = high = 0
        for at in sorted(changes):
            level += changes[at]
            low, high = min(low, level), max(high, level)
        capacity = listed[code].capacity
        want.add((code, day, -low, high, capacity, None if capacity is None else high - low <= capacity))
    got = [tuple(r) for r in jobs.station_daily_stock_need(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
