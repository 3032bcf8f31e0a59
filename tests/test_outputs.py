"""Station checks, distances, schema listings and published formats on the feed tables."""

import csv
import io
import json
import math

import pytest
from pedalflow.plans import core


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_station_row_checks_by_hand(spark, odd):
    rows = {r.position: r for r in core.station_csv_scan(spark, odd).collect()}
    checks = {r.position: r for r in core.station_row_checks(spark, odd).collect()}
    assert rows.keys() == checks.keys()
    for pos, r in rows.items():
        c = checks[pos]
        code = (r.short_name or "").strip(" \t\n\r\f\v")
        body = code[1:] if code[:1] in "+-" else code
        has_code = bool(body) and body.isascii() and body.isdigit() and -2**31 <= int(code) < 2**31
        coords = (r.lat is not None and r.lon is not None and -90 <= r.lat <= 90 and -180 <= r.lon <= 180
                  and not (r.lat == 0 and r.lon == 0))
        cap = r.capacity is not None and r.capacity > 0
        name = r.name is not None and r.name != "" and r.name == r.name.strip(" \t\n\r\f\v")
        assert (c.has_code, c.has_station_id, c.coords_ok, c.capacity_ok, c.name_ok) == (
            has_code, r.station_id is not None, coords, cap, name), pos
        assert c.valid == all([has_code, r.station_id is not None, coords, cap, name])


def test_trip_distance_haversine(spark, odd):
    ends = {(r.partition, r.offset): r for r in core.trip_both_ends_join(spark, odd).collect()}
    dist = core.trip_distance(spark, odd).collect()
    assert len(dist) == sum(1 for r in ends.values()
                            if None not in (r.start_lat, r.start_lon, r.end_lat, r.end_lon))
    for d in dist:
        r = ends[(d.partition, d.offset)]
        p1, p2 = math.radians(r.start_lat), math.radians(r.end_lat)
        a = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(r.end_lon - r.start_lon) / 2) ** 2)
        km = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
        assert d.distance_km == pytest.approx(km, rel=1e-9, abs=1e-9)
        if r.duration_sec > 0:
            assert d.speed_kmh == pytest.approx(km / (r.duration_sec / 3600), rel=1e-9, abs=1e-9)
        else:
            assert d.speed_kmh is None


def test_quoted_lines_read_back_into_fourteen_fields(spark, odd):
    quoted = {(r.partition, r.offset, r.station_position): r.value for r in core.csv_encode_quoted(spark, odd).collect()}
    rows = core.station_lookup_join(spark, odd).collect()
    assert len(rows) == len(quoted)
    for r in rows:
        fields = next(csv.reader(io.StringIO(quoted[(r.partition, r.offset, r.station_position)], newline="")))
        assert len(fields) == 14
        assert fields[9] == (r.name or "") and fields[0] == r.start_date


def test_quoted_field_of_any_length(spark):
    from pyspark.sql import functions as F

    from pedalflow.functions.csv import split_quoted
    name = 'x""y,' * 200_000
    line = spark.createDataFrame([(f'1,"{name}",,z',)], "line string")
    assert line.select(split_quoted(F.col("line"))).first()[0] == ["1", name.replace('""', '"'), "", "z"]
