"""Approximate reports, graph jobs and models against exact or baseline results."""

import math

import numpy as np
import pandas as pd
import pytest

from pedalflow.plans import network, reports
from pedalflow.plans.feed import distinct_trips


@pytest.fixture(scope="module")
def exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return folder, distinct_trips(spark, folder).select(
        "start_station_code", "end_station_code", "duration_sec").toPandas()


def test_duration_quantiles_within_rank_error(spark, exact):
    folder, trips = exact
    got = reports.duration_quantiles_approx(spark, folder).toPandas().set_index("start_station_code")
    for code, grp in trips.groupby("start_station_code"):
        vals = np.sort(grp["duration_sec"].to_numpy())
        n = len(vals)
        row = got.loc[code]
        assert row.trips == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in set(vals)
            assert abs(np.sum(vals <= v) - q * n) <= 0.01 * n + 1


def test_distinct_destinations_within_error(spark, exact):
    folder, trips = exact
    got = reports.distinct_destinations_approx(spark, folder).toPandas().set_index("start_station_code")
    want = trips.groupby("start_station_code")["end_station_code"].nunique()
    for code, n in want.items():
        assert abs(got.loc[code, "destinations"] - n) <= max(0.05 * n, 2)


def test_heavy_hitters(spark, exact):
    folder, trips = exact
    got = reports.heavy_hitter_stations_approx(spark, folder).toPandas().set_index("start_station_code")
    counts = trips.groupby("start_station_code").size()
    total = counts.sum()
    assert set(counts[counts >= 0.01 * total].index) <= set(got.index)
    assert not set(got.index) & set(counts[counts < 0.009 * total].index)
    assert 6100 in got.index
    for code in got.index:
        assert abs(got.loc[code, "trips_est"] - counts[code]) <= 0.001 * total


def test_pagerank_solves_the_linear_system(spark, exact):
    folder, trips = exact
    got = network.station_pagerank(spark, folder).toPandas().set_index("station_code")["rank"]
    nodes = sorted(set(trips.start_station_code) | set(trips.end_station_code))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, e in zip(trips.start_station_code, trips.end_station_code):
        w[idx[s], idx[e]] += 1
    out = w.sum(1)
    p = np.full((n, n), 1.0 / n)
    p[out > 0] = w[out > 0] / out[out > 0, None]
    x = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    x /= x.sum()
    assert len(got) == n
    assert np.max(np.abs(got.reindex(nodes).to_numpy() - x) / x) < 1e-6


def test_components_equal_union_find(spark, exact):
    folder, trips = exact
    got = network.station_components(spark, folder).toPandas().set_index("station_code")["component"]
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s, e in zip(trips.start_station_code, trips.end_station_code):
        ra, rb = find(s), find(e)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    assert got.to_dict() == want


def test_station_clusters(spark, exact):
    folder, _ = exact
    got = network.station_clusters(spark, folder).toPandas()
    assert got["code"].is_unique and got["cluster"].between(0, 7).all()
