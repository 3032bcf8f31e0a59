"""History file loading against a brute-force reading of the same lines."""

import pandas as pd

from pedalflow.plans import history
from pedalflow.sources.tables import read_table


def _valid(line):
    parts = line.split(",")
    if len(parts) < 6:
        return None
    out = [parts[0], None, parts[2], None, None, None]
    for i in (1, 3, 4, 5):
        f = parts[i]
        body = f[1:] if f[:1] in "+-" else f
        if not body or not all("0" <= ch <= "9" for ch in body):
            return None
        v = int(f)
        if not -2**31 <= v < 2**31:
            return None
        out[i] = v
    return out


def test_history_load_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = sorted(map(tuple, history.history_load(spark, folder).collect()))
    lines = read_table(spark, folder, "trip_files").toPandas().sort_values(["file_name", "line_no"])
    seen, want = set(), []
    for r in lines.itertuples(index=False):
        trip = _valid(r.line)
        if trip is None or r.line in seen:
            continue
        seen.add(r.line)
        want.append((r.file_name, r.line_no, *trip, trip[0][:7]))
    assert got == sorted(want)


def test_trip_file_to_topic_keeps_every_line(spark, data_root):
    folder = f"{data_root}/odd"
    got = history.trip_file_to_topic(spark, folder).toPandas()
    lines = read_table(spark, folder, "trip_files").toPandas()
    assert len(got) == len(lines)
    assert all(v.startswith(k) for k, v in zip(got.key, got.value))
    merged = got.merge(lines, on=["file_name", "line_no"])
    assert (merged.value == merged.line).all()
    assert (merged.key == merged.line.str.split(",").str[0]).all()
