"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over the feed tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
Spark jobs' output with them. They restate the rules of the jobs in plain
SQL: the same parsing rules, but no shared code.
"""


def _int32(f: str) -> str:
    """SQL condition: ``f`` is a signed ASCII integer within 32 bits."""
    return (f"(regexp_full_match({f}, '[+-]?[0-9]+') AND "
            f"TRY_CAST({f} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)")


def _as_int(f: str) -> str:
    return f"CAST(TRY_CAST({f} AS HUGEINT) AS INTEGER)"


def _ts(s: str) -> str:
    """SQL: a date-time text parsed as a (UTC) timestamp, or NULL."""
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({s}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({s}, '%Y-%m-%d %H:%M') END")


def _dec(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({f} AS DOUBLE) END"


# Valid trip records, one per distinct (topic, partition, offset).
_TRIPS = f"""
recs AS (SELECT DISTINCT topic, "partition", "offset", value FROM trip_records),
parts AS (SELECT "partition", "offset", decode(value) AS line, string_split(decode(value), ',') AS p
          FROM recs WHERE value IS NOT NULL),
trips AS (
  SELECT "partition", "offset", line, p[1] AS start_date, {_as_int("p[2]")} AS start_station_code,
         p[3] AS end_date, {_as_int("p[4]")} AS end_station_code, {_as_int("p[5]")} AS duration_sec,
         {_as_int("p[6]")} AS is_member
  FROM parts
  WHERE len(p) >= 6 AND {_int32("p[2]")} AND {_int32("p[4]")} AND {_int32("p[5]")} AND {_int32("p[6]")})"""

# Valid trips counted once per line text, with parsed start and end times.
_DISTINCT_TRIPS = _TRIPS + f""",
dtrips AS (
  SELECT line, start_date, start_station_code, end_date, end_station_code, duration_sec, is_member,
         {_ts("start_date")} AS start_ts, {_ts("end_date")} AS end_ts
  FROM (SELECT DISTINCT line, start_date, start_station_code, end_date, end_station_code, duration_sec, is_member
        FROM trips) d)"""

_WS = "[\\t\\n\\v\\f\\r ]"

# Station rows in file order with their fields; code from short_name.
_STATIONS = f"""
slines AS (SELECT file_name, line_no, line FROM station_csv WHERE line <> ''),
sfields AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS position,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                                  THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM slines),
sraw AS (SELECT position, NULLIF(f[1], '') AS a1, NULLIF(f[2], '') AS a2, NULLIF(f[3], '') AS a3,
                NULLIF(f[4], '') AS a4, NULLIF(f[5], '') AS a5, NULLIF(f[6], '') AS a6,
                NULLIF(f[7], '') AS a7, NULLIF(f[8], '') AS a8 FROM sfields),
stations AS (
  SELECT position, a1 AS system_id, a2 AS timezone,
         CASE WHEN {_int32("a3")} THEN {_as_int("a3")} END AS station_id, a4 AS name, a5 AS short_name,
         {_dec("a6")} AS lat, {_dec("a7")} AS lon,
         CASE WHEN {_int32("a8")} THEN {_as_int("a8")} END AS capacity,
         CASE WHEN {_int32(f"regexp_replace(a5, '^{_WS}+|{_WS}+$', '', 'g')")}
              THEN {_as_int(f"regexp_replace(a5, '^{_WS}+|{_WS}+$', '', 'g')")} END AS code
  FROM sraw),
latest AS (
  SELECT * FROM stations WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY position DESC) = 1)"""

TRIP_TOPIC_DECODE_SQL = f"""WITH {_TRIPS}
SELECT "partition", "offset", start_date, start_station_code, end_date, end_station_code, duration_sec, is_member
FROM trips"""

_INT_FIELD_CHECKS = [("p[2]", "bad_start_station_code"), ("p[4]", "bad_end_station_code"),
                     ("p[5]", "bad_duration_sec"), ("p[6]", "bad_is_member")]

TRIP_DECODE_FLAGGED_SQL = f"""WITH
recs AS (SELECT DISTINCT topic, "partition", "offset", value FROM trip_records),
parts AS (SELECT "partition", "offset", value, string_split(decode(value), ',') AS p FROM recs),
flag AS (
  SELECT "partition", "offset", p,
         CASE WHEN value IS NULL THEN 'null_value' WHEN len(p) < 6 THEN 'too_few_fields'
              {" ".join(f"WHEN NOT coalesce({_int32(f)}, false) THEN '{r}'" for f, r in _INT_FIELD_CHECKS)}
         END AS error
  FROM parts)
SELECT "partition", "offset",
       CASE WHEN error IS NULL THEN p[1] END AS start_date,
       CASE WHEN error IS NULL THEN {_as_int("p[2]")} END AS start_station_code,
       CASE WHEN error IS NULL THEN p[3] END AS end_date,
       CASE WHEN error IS NULL THEN {_as_int("p[4]")} END AS end_station_code,
       CASE WHEN error IS NULL THEN {_as_int("p[5]")} END AS duration_sec,
       CASE WHEN error IS NULL THEN {_as_int("p[6]")} END AS is_member,
       error
FROM flag"""

TRIP_REJECT_REASONS_SQL = f"""WITH f AS ({TRIP_DECODE_FLAGGED_SQL})
SELECT error, count(*) AS records FROM f WHERE error IS NOT NULL GROUP BY error"""

RECORD_VALUE_SQL = """SELECT DISTINCT "partition", "offset", decode(value) AS value FROM trip_records"""

ROW_POSITION_SQL = """SELECT "partition", "offset", row_number() OVER (ORDER BY "partition", "offset") - 1 AS position
FROM (SELECT DISTINCT "partition", "offset" FROM trip_records) r"""

BOUNDED_BATCHES_SQL = f"""SELECT "partition", "offset", CAST(floor(position / 10) AS BIGINT) AS batch_id
FROM ({ROW_POSITION_SQL}) p"""

STATION_CSV_SCAN_SQL = f"""WITH {_STATIONS}
SELECT position, system_id, timezone, station_id, name, short_name, lat, lon, capacity FROM stations"""

STATION_LATEST_SQL = f"""WITH {_STATIONS}
SELECT code, position, system_id, timezone, station_id, name, short_name, lat, lon, capacity FROM latest"""

DUPLICATE_STATION_CODES_SQL = f"""WITH {_STATIONS}
SELECT code, count(*) AS rows, list_sort(list(position)) AS positions, count(DISTINCT capacity) AS capacities
FROM stations WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2"""

STATION_LOOKUP_JOIN_SQL = f"""WITH {_TRIPS}, {_STATIONS}
SELECT t."partition", t."offset", s.position AS station_position, t.start_date, t.start_station_code, t.end_date,
       t.end_station_code, t.duration_sec, t.is_member, s.system_id, s.timezone, s.station_id, s.name,
       s.short_name, s.lat, s.lon, s.capacity
FROM trips t JOIN stations s ON t.start_station_code = s.code"""

TRIP_BOTH_ENDS_JOIN_SQL = f"""WITH {_TRIPS}, {_STATIONS}
SELECT t."partition", t."offset", t.start_date, t.start_station_code, t.end_date, t.end_station_code,
       t.duration_sec, t.is_member, a.name AS start_name, a.lat AS start_lat, a.lon AS start_lon,
       b.name AS end_name, b.lat AS end_lat, b.lon AS end_lon
FROM trips t LEFT JOIN latest a ON t.start_station_code = a.code LEFT JOIN latest b ON t.end_station_code = b.code"""

UNKNOWN_STATION_TRIPS_SQL = f"""WITH {_TRIPS}, {_STATIONS},
codes AS (SELECT DISTINCT code FROM stations WHERE code IS NOT NULL)
SELECT "partition", "offset", start_station_code, end_station_code,
       start_station_code IN (SELECT code FROM codes) AS start_known,
       end_station_code IN (SELECT code FROM codes) AS end_known
FROM trips
WHERE start_station_code NOT IN (SELECT code FROM codes) OR end_station_code NOT IN (SELECT code FROM codes)"""

DEPARTURES_PER_STATION_DAY_SQL = f"""WITH {_DISTINCT_TRIPS}
SELECT start_station_code, CAST(start_ts AS DATE) AS day, count(*) AS trips
FROM dtrips WHERE start_ts IS NOT NULL GROUP BY 1, 2"""

DEPARTURES_RESTATED_SQL = f"""WITH {_DISTINCT_TRIPS},
seen AS (SELECT decode(value) AS line, DATE '1970-01-01' + CAST(floor(epoch(min(timestamp)) / 86400) AS INTEGER) AS load_day
         FROM trip_records WHERE value IS NOT NULL GROUP BY 1),
arrived AS (SELECT load_day, start_station_code, CAST(start_ts AS DATE) AS day, count(*) AS n
            FROM dtrips JOIN seen USING (line) WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3),
summed AS (SELECT *, CAST(sum(n) OVER (PARTITION BY start_station_code, day ORDER BY load_day) AS BIGINT) AS trips FROM arrived)
SELECT load_day, start_station_code, day, trips, trips - n AS previous FROM summed"""

ARRIVALS_PER_STATION_DAY_SQL = f"""WITH {_DISTINCT_TRIPS}
SELECT end_station_code, CAST(end_ts AS DATE) AS day, count(*) AS trips
FROM dtrips WHERE end_ts IS NOT NULL GROUP BY 1, 2"""

OD_MATRIX_SQL = f"""WITH {_DISTINCT_TRIPS}
SELECT start_station_code, end_station_code, count(*) AS trips FROM dtrips GROUP BY 1, 2"""

TOP_ROUTES_SQL = f"""WITH {_DISTINCT_TRIPS},
od AS (SELECT start_station_code, end_station_code, count(*) AS trips FROM dtrips
       WHERE start_station_code <> end_station_code GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_code, end_station_code) AS INTEGER) AS rank,
       start_station_code, end_station_code, trips
FROM od ORDER BY rank LIMIT 20"""

ROUND_TRIPS_BY_STATION_SQL = f"""WITH {_DISTINCT_TRIPS}
SELECT start_station_code, count(*) AS trips,
       sum(CASE WHEN start_station_code = end_station_code THEN 1 ELSE 0 END) AS round_trips,
       sum(CASE WHEN start_station_code = end_station_code THEN 1 ELSE 0 END) / count(*) AS round_trip_share
FROM dtrips GROUP BY 1"""

DURATION_STATS_BY_STATION_SQL = f"""WITH {_DISTINCT_TRIPS}
SELECT start_station_code, count(*) AS trips, min(duration_sec) AS min_duration,
       max(duration_sec) AS max_duration, avg(duration_sec) AS avg_duration
FROM dtrips GROUP BY 1"""

MEMBER_SHARE_BY_HOUR_SQL = f"""WITH {_DISTINCT_TRIPS}
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS trips,
       sum(CASE WHEN is_member = 1 THEN 1 ELSE 0 END) AS members,
       sum(CASE WHEN is_member = 1 THEN 1 ELSE 0 END) / count(*) AS member_share
FROM dtrips WHERE start_ts IS NOT NULL GROUP BY 1"""

STATION_NET_FLOW_HOURLY_SQL = f"""WITH {_DISTINCT_TRIPS},
ev AS (SELECT start_station_code AS station_code, date_trunc('hour', start_ts) AS hour, 1 AS dep, 0 AS arr
       FROM dtrips WHERE start_ts IS NOT NULL
       UNION ALL
       SELECT end_station_code, date_trunc('hour', end_ts), 0, 1 FROM dtrips WHERE end_ts IS NOT NULL)
SELECT station_code, hour, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM ev GROUP BY 1, 2"""

SYSTEM_DAILY_SUMMARY_SQL = f"""WITH {_DISTINCT_TRIPS}, {_STATIONS}
SELECT l.system_id, CAST(t.start_ts AS DATE) AS day, count(*) AS trips,
       sum(CASE WHEN t.is_member = 1 THEN 1 ELSE 0 END) AS members, avg(t.duration_sec) AS avg_duration
FROM dtrips t JOIN latest l ON t.start_station_code = l.code
WHERE t.start_ts IS NOT NULL GROUP BY 1, 2"""

STATION_CAPACITY_PRESSURE_SQL = f"""WITH {_DISTINCT_TRIPS}, {_STATIONS},
d AS (SELECT start_station_code, CAST(start_ts AS DATE) AS day, count(*) AS trips
      FROM dtrips WHERE start_ts IS NOT NULL GROUP BY 1, 2)
SELECT l.code, d.day, d.trips AS departures, l.capacity, d.trips / l.capacity AS turnover
FROM d JOIN latest l ON d.start_station_code = l.code WHERE l.capacity > 0"""

LATE_ARRIVALS_SQL = f"""WITH {_TRIPS},
withts AS (SELECT t."partition", t."offset", t.end_date, r."timestamp" AS ts, {_ts("t.end_date")} AS end_ts
           FROM trips t JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM trip_records) r
             ON t."partition" = r."partition" AND t."offset" = r."offset")
SELECT "partition", "offset", end_date,
       CAST(floor((epoch_us(ts) - epoch_us(end_ts)) / 1000000) AS BIGINT) AS delay_sec
FROM withts WHERE end_ts IS NOT NULL AND floor((epoch_us(ts) - epoch_us(end_ts)) / 1000000) > 3600"""

DURATION_CONSISTENCY_SQL = f"""WITH {_TRIPS},
g AS (SELECT "partition", "offset", duration_sec,
             CAST(epoch({_ts("end_date")}) - epoch({_ts("start_date")}) AS BIGINT) AS gap_sec FROM trips)
SELECT "partition", "offset", duration_sec, gap_sec,
       CASE WHEN duration_sec <= 0 THEN 'nonpositive' ELSE 'mismatch' END AS reason
FROM g WHERE gap_sec IS NOT NULL AND (duration_sec <= 0 OR abs(duration_sec - gap_sec) > 60)"""

RECORD_KEY_CHECK_SQL = """WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM trip_records WHERE value IS NOT NULL),
k AS (SELECT "partition", "offset", decode(key) AS key, split_part(decode(value), ',', 1) AS expected_key FROM r)
SELECT "partition", "offset", key, expected_key FROM k WHERE key IS NULL OR key <> expected_key"""

PARTITION_OFFSET_STATS_SQL = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM trip_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_values
FROM r GROUP BY 1, 2"""

ENRICHED_FIELD_COUNTS_SQL = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM enriched_records)
SELECT CAST(len(string_split(decode(value), ',')) AS INTEGER) AS field_count, count(*) AS records
FROM r GROUP BY 1"""

HEAD_SAMPLE_SQL = """SELECT file_name, line_no, line FROM trip_files WHERE line_no BETWEEN 2 AND 101"""

POSITIONAL_JOIN_BATCHES_SQL = f"""WITH
recs AS (SELECT DISTINCT "partition", "offset", value FROM trip_records),
numbered AS (SELECT *, row_number() OVER (ORDER BY "partition", "offset") - 1 AS rec FROM recs),
parts AS (SELECT "partition", "offset", rec, string_split(decode(value), ',') AS p FROM numbered WHERE value IS NOT NULL),
trips AS (
  SELECT "partition", "offset", CAST(floor(rec / 10) AS BIGINT) AS batch_id, rec, p[1] AS start_date,
         {_as_int("p[2]")} AS start_station_code, p[3] AS end_date, {_as_int("p[4]")} AS end_station_code,
         {_as_int("p[5]")} AS duration_sec, {_as_int("p[6]")} AS is_member
  FROM parts
  WHERE len(p) >= 6 AND {_int32("p[2]")} AND {_int32("p[4]")} AND {_int32("p[5]")} AND {_int32("p[6]")}),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY rec) - 1 AS INTEGER) AS batch_pos FROM trips),
{_STATIONS}
SELECT k.batch_id, k.batch_pos, k."partition", k."offset", k.start_date, k.start_station_code, k.end_date,
       k.end_station_code, k.duration_sec, k.is_member, s.system_id, s.timezone, s.station_id, s.name,
       s.short_name, s.lat, s.lon, s.capacity
FROM k JOIN stations s ON s.position = k.batch_pos"""

TRIP_HISTORY_RECONCILE_SQL = f"""WITH
tl AS (SELECT DISTINCT decode(value) AS line FROM trip_records WHERE value IS NOT NULL
       UNION SELECT line FROM trip_files),
tp AS (SELECT DISTINCT decode(value) AS line FROM trip_records WHERE value IS NOT NULL),
fl AS (SELECT DISTINCT line FROM trip_files),
parts AS (SELECT line, string_split(line, ',') AS p FROM tl),
valid AS (SELECT line, substr(p[1], 1, 7) AS month FROM parts
          WHERE len(p) >= 6 AND {_int32("p[2]")} AND {_int32("p[4]")} AND {_int32("p[5]")} AND {_int32("p[6]")})
SELECT v.month,
       sum(CASE WHEN tp.line IS NOT NULL THEN 1 ELSE 0 END) AS topic_trips,
       sum(CASE WHEN fl.line IS NOT NULL THEN 1 ELSE 0 END) AS file_trips,
       sum(CASE WHEN tp.line IS NOT NULL AND fl.line IS NOT NULL THEN 1 ELSE 0 END) AS both,
       sum(CASE WHEN tp.line IS NOT NULL AND fl.line IS NULL THEN 1 ELSE 0 END) AS only_topic,
       sum(CASE WHEN tp.line IS NULL AND fl.line IS NOT NULL THEN 1 ELSE 0 END) AS only_files
FROM valid v LEFT JOIN tp ON v.line = tp.line LEFT JOIN fl ON v.line = fl.line
GROUP BY v.month"""
