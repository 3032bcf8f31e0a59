"""Each report against its reference SQL, run in DuckDB over the same tables."""

import duckdb
import pytest

from pedalflow.plans import core, history, reference_sql as R, reports
from tests.conftest import duck_rows, rows_of

TABLES = ["trip_records", "trip_files", "station_csv", "registry_schemas", "enriched_records"]

CASES = [
    (core.trip_topic_decode, R.TRIP_TOPIC_DECODE_SQL),
    (core.trip_decode_flagged, R.TRIP_DECODE_FLAGGED_SQL),
    (core.trip_reject_reasons, R.TRIP_REJECT_REASONS_SQL),
    (core.record_value, R.RECORD_VALUE_SQL),
    (core.row_position, R.ROW_POSITION_SQL),
    (core.bounded_batches, R.BOUNDED_BATCHES_SQL),
    (core.station_csv_scan, R.STATION_CSV_SCAN_SQL),
    (core.station_latest, R.STATION_LATEST_SQL),
    (core.duplicate_station_codes, R.DUPLICATE_STATION_CODES_SQL),
    (core.station_lookup_join, R.STATION_LOOKUP_JOIN_SQL),
    (core.trip_both_ends_join, R.TRIP_BOTH_ENDS_JOIN_SQL),
    (core.unknown_station_trips, R.UNKNOWN_STATION_TRIPS_SQL),
    (core.positional_join_batches, R.POSITIONAL_JOIN_BATCHES_SQL),
    (core.head_sample, R.HEAD_SAMPLE_SQL),
    (reports.departures_per_station_day, R.DEPARTURES_PER_STATION_DAY_SQL),
    (reports.departures_restated, R.DEPARTURES_RESTATED_SQL),
    (reports.arrivals_per_station_day, R.ARRIVALS_PER_STATION_DAY_SQL),
    (reports.od_matrix, R.OD_MATRIX_SQL),
    (reports.top_routes, R.TOP_ROUTES_SQL),
    (reports.round_trips_by_station, R.ROUND_TRIPS_BY_STATION_SQL),
    (reports.duration_stats_by_station, R.DURATION_STATS_BY_STATION_SQL),
    (reports.member_share_by_hour, R.MEMBER_SHARE_BY_HOUR_SQL),
    (reports.station_net_flow_hourly, R.STATION_NET_FLOW_HOURLY_SQL),
    (reports.system_daily_summary, R.SYSTEM_DAILY_SUMMARY_SQL),
    (reports.station_capacity_pressure, R.STATION_CAPACITY_PRESSURE_SQL),
    (reports.late_arrivals, R.LATE_ARRIVALS_SQL),
    (reports.duration_consistency, R.DURATION_CONSISTENCY_SQL),
    (reports.record_key_check, R.RECORD_KEY_CHECK_SQL),
    (reports.partition_offset_stats, R.PARTITION_OFFSET_STATS_SQL),
    (reports.enriched_field_counts, R.ENRICHED_FIELD_COUNTS_SQL),
    (history.trip_history_reconcile, R.TRIP_HISTORY_RECONCILE_SQL),
]


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("subdir", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, subdir, job, sql):
    folder = f"{data_root}/{subdir}"
    got = rows_of(job(spark, folder))
    want = duck_rows(_con(folder), sql)
    assert len(got) == len(want)
    assert got == want
