"""Trip lines, station rows and CSV rendering on small hand-made rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.csv import plain_line, quoted_line
from pedalflow.operators.decode import decode_enriched, flag_trips
from pedalflow.schemas import ENRICHED_FIELDS, struct
from pedalflow.sources.lines import scan_station_lines

# (line, accepted?) - the parsing rules of a trip line; the lines, many of them
# deliberately malformed, are made up for the test.
TRIP_LINES = [
    ("2019-10-01 00:00:08,6001,2019-10-01 00:10:08,6002,600,1", True),
    ("s,1,e,2,3,1,extra", True),
    (",1,,2,3,1", True),
    ("s,+7,e,007,-3,5", True),
    ("s,1,e,2,3", False),
    ("s,1,e,2,3,", False),
    ("s, 1,e,2,3,1", False),
    ("s,1.5,e,2,3,1", False),
    ("s,2147483648,e,2,3,1", False),
    ("s,-2147483648,e,2147483647,3,1", True),
    ('"s,t",1,e,2,3,1', False),
    ("start_date,start_station_code,end_date,end_station_code,duration_sec,is_member", False),
    (",,", False),
    ("", False),
    ("s,1,e,2,3,1\r", False),
    ("s,1,e,2,3,１", False),  # full-width digit
    ("s;1;e;2;3;1", False),
    (None, False),
]


def test_trip_line_rules(spark):
    df = spark.createDataFrame([(i, i, None if l is None else bytearray(l.encode())) for i, (l, _) in
                                enumerate(TRIP_LINES)], "partition int, offset long, value binary")
    got = {r.offset: r for r in flag_trips(df).collect()}
    for i, (line, ok) in enumerate(TRIP_LINES):
        assert (got[i].error is None) == ok, line
    assert got[3].start_station_code == 7 and got[3].end_station_code == 7 and got[3].duration_sec == -3
    assert got[2].start_date == "" and got[2].end_date == ""
    assert got[17].error == "null_value"
    assert got[4].error == "too_few_fields"
    assert got[6].error == "bad_start_station_code"
    assert got[5].error == "bad_is_member"


def test_station_rows(spark):
    lines = [
        ("a/part-0.csv", 1, "system_id,timezone,station_id,name,short_name,lat,lon,capacity"),
        ("a/part-0.csv", 2, 'm,tz,1,"A, B",6001,45.5,-73.5,31'),
        ("a/part-0.csv", 3, ""),
        ("a/part-0.csv", 4, "m,tz,x,C,6002,45.5,-73.5,"),
        ("a/part-1.csv", 1, "m,tz,3"),
        ("a/part-1.csv", 2, 'm,,n/a,"say ""hi"" ",  06123 ,0.0,0.0,7,extra'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r.position: r for r in scan_station_lines(df).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert rows[0].station_id is None and rows[0].name == "name"
    assert rows[1].name == "A, B" and rows[1].capacity == 31 and rows[1].lat == 45.5
    assert rows[2].station_id is None and rows[2].capacity is None and rows[2].short_name == "6002"
    assert rows[3].station_id == 3 and rows[3].name is None and rows[3].capacity is None
    assert rows[4].timezone is None and rows[4].name == 'say "hi" ' and rows[4].short_name == "  06123 "
    assert rows[4].capacity == 7


ENRICHED = struct(ENRICHED_FIELDS)


def _enriched(spark, rows):
    return spark.createDataFrame(rows, ENRICHED)


def test_plain_csv(spark):
    df = _enriched(spark, [("2019-10-01 00:00:08", 6001, "2019-10-01 00:10:08", 6002, 600, 1, "sys",
                            "America/Montreal", 1, "Métro A, B", "6001", 45.5, -73.58, 31),
                           ("s", 1, "e", 2, 3, 1, None, None, None, None, None, 0.0, 1e-4, None)])
    got = [r.v for r in df.select(plain_line(ENRICHED_FIELDS).alias("v")).collect()]
    assert got[0] == ("2019-10-01 00:00:08,6001,2019-10-01 00:10:08,6002,600,1,sys,America/Montreal,1,"
                      "Métro A, B,6001,45.5,-73.58,31")
    assert got[1] == "s,1,e,2,3,1,null,null,null,null,null,0.0,0.0001,null"


def test_quoted_csv_reads_back_into_14_fields(spark):
    import csv
    import io
    rows = [("a,b", 1, 'he said "x"', 2, 3, 1, " pad ", "line\nbreak", None, "cr\rx", "", 1.5, -2.25, None)]
    line = _enriched(spark, rows).select(quoted_line(ENRICHED_FIELDS).alias("v")).first().v
    fields = next(csv.reader(io.StringIO(line, newline="")))
    assert len(fields) == 14
    assert fields[0] == "a,b" and fields[2] == 'he said "x"' and fields[6] == " pad "
    assert fields[7] == "line\nbreak" and fields[8] == "" and fields[9] == "cr\rx"


def test_enriched_decode_inverts_plain_csv(spark):
    rows = [("2026-05-01 10:00:00", 6100, "2026-05-01 10:20:00", 6200, 1200, 0, "velo", "America/Montreal", 77,
             "Parc X", "6100", 45.51, -73.6, 20)]
    lines = _enriched(spark, rows).select(F.lit(0).alias("partition"), F.lit(1).cast("long").alias("offset"),
                                          F.encode(plain_line(ENRICHED_FIELDS), "UTF-8").alias("value"))
    decoded, rejected = decode_enriched(lines)
    got = decoded.first()
    assert rejected.count() == 0
    assert tuple(got)[2:] == rows[0][:10] + (6100,) + rows[0][11:]


@pytest.mark.parametrize("line,ok", [
    ("s,1,e,2,3,1,sys,tz,4,n,5,1.5,-2.5,9", True),
    ("s,1,e,2,3,1,sys,tz,4,n,5,1.5,-2.5,9,extra", True),
    ("s,1,e,2,3,1,sys,tz,null,n,5,1.5,-2.5,9", False),
    ("s,1,e,2,3,1,sys,tz,4,n,x5,1.5,-2.5,9", False),
    ("s,1,e,2,3,1,sys,tz,4,n,5,1.5E3,-2.5,9", False),
    ("s,1,e,2,3,1,sys,tz,4,n,5,1.5,-2.5", False),
])
def test_enriched_line_rules(spark, line, ok):
    df = spark.createDataFrame([(0, 1, bytearray(line.encode()))], "partition int, offset long, value binary")
    decoded, rejected = decode_enriched(df)
    assert decoded.count() == (1 if ok else 0)
    assert rejected.count() == (0 if ok else 1)


def test_strict_decoding_stops_at_a_bad_line(spark):
    from pedalflow.operators.decode import decode_trips
    good = spark.createDataFrame([(0, 1, bytearray(b"s,1,e,2,3,1"))], "partition int, offset long, value binary")
    valid, _ = decode_trips(good, on_error="fail")
    assert valid.count() == 1
    bad = spark.createDataFrame([(0, 2, bytearray(b"s,1,e,2,3"))], "partition int, offset long, value binary")
    valid, _ = decode_trips(bad, on_error="fail")
    with pytest.raises(Exception, match="too_few_fields"):
        valid.collect()
