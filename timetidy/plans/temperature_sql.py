"""DuckDB statements stating what the telemetry jobs in :mod:`timetidy.plans.temperature` return."""

from __future__ import annotations

from .sql_text import md5_unit


def _half_even_tenths(x: str) -> str:
    """``x`` taken as a two-decimal number, rounded to one decimal with ties to even."""
    t = f"(CAST({x} AS DECIMAL(18,2)) * 10)"
    return (
        f"CAST((CASE WHEN {t} - floor({t}) > 0.5 THEN floor({t}) + 1 WHEN {t} - floor({t}) < 0.5 THEN floor({t}) "
        f"WHEN floor({t}) % 2 = 0 THEN floor({t}) ELSE floor({t}) + 1 END) / 10 AS DOUBLE)"
    )


def _iso(ts: str, sep: str) -> str:
    base = f"strftime({ts}, '%Y-%m-%d{sep}%H:%M:%S')"
    return f"CASE WHEN {ts} IS NULL THEN '' WHEN strftime({ts}, '%f') = '000000' THEN {base} ELSE {base} || '.' || strftime({ts}, '%f') END"


_DISTINCT = (
    "SELECT reading_id, min(sensor_id) AS sensor_id, min(ts) AS ts, min(temp) AS temp "
    "FROM temperature_readings GROUP BY reading_id"
)
_GOOD = (
    f"SELECT r.*, s.lo_temp, s.hi_temp FROM ({_DISTINCT}) r JOIN temperature_sensors s USING (sensor_id) "
    "WHERE r.temp IS NOT NULL AND r.temp BETWEEN s.lo_temp AND s.hi_temp"
)

CLAMPED_READINGS_SQL = (
    "SELECT reading_id, sensor_id, temp, CASE WHEN temp IS NULL THEN NULL ELSE least(hi_temp, greatest(lo_temp, temp)) END "
    "AS clamped FROM temperature_readings JOIN temperature_sensors USING (sensor_id)"
)

ROUNDED_READINGS_SQL = f"SELECT reading_id, temp, {_half_even_tenths('temp')} AS rounded FROM temperature_readings"

_READING_KEY = "'42:' || CAST(reading_id AS VARCHAR)"
_SENSOR_KEY = "'42:' || CAST(sensor_id AS VARCHAR)"

READING_DRAWS_SQL = (
    f"SELECT reading_id, -2 + 4 * {md5_unit(_READING_KEY)} AS u "
    "FROM (SELECT DISTINCT reading_id FROM temperature_readings)"
)

READING_TIMESTAMPS_ISO_SQL = (
    f"SELECT reading_id, {_iso('ts', 'T')} AS ts_iso, {_iso('ts', ' ')} AS ts_space FROM temperature_readings"
)

_N = (
    "CASE WHEN date_diff('microsecond', active_from, active_until) > 0 THEN "
    "CAST(ceil(date_diff('microsecond', active_from, active_until) / (step_seconds * 1000000.0)) AS BIGINT) ELSE 0 END"
)

SENSOR_GRIDS_SQL = (
    "SELECT sensor_id, k, active_from + to_seconds(k * step_seconds) AS t FROM ("
    f"SELECT sensor_id, active_from, step_seconds, unnest(range(0, {_N})) AS k FROM temperature_sensors)"
)

_DRAWN = f"round_even(lo_temp + (hi_temp - lo_temp) * {md5_unit(_SENSOR_KEY)}, 2)"

SENSOR_UNIFORM_STARTS_SQL = (
    f"SELECT sensor_id, coalesce(initial_temp, {_DRAWN}) AS start_temp, initial_temp IS NULL AS drawn "
    "FROM temperature_sensors"
)

_LATEST_DELTAS = (
    "SELECT sensor_id, seq, ts, delta FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, seq "
    "ORDER BY received_at DESC, delta DESC NULLS LAST) AS _r FROM temperature_deltas) WHERE _r = 1"
)


def _walk(params: str, start: str, lo: str, hi: str, select: str) -> str:
    return (
        f"WITH RECURSIVE p AS ({params}), s AS (SELECT d.sensor_id, d.seq, d.ts, "
        "CAST(coalesce(round(d.delta * 100), 0) AS BIGINT) AS d, "
        f"row_number() OVER (PARTITION BY d.sensor_id ORDER BY d.seq) AS rn, {start} AS x0, {lo} AS lo, {hi} AS hi "
        f"FROM ({_LATEST_DELTAS}) d JOIN p USING (sensor_id)), "
        "walk AS (SELECT sensor_id, seq, ts, rn, d, lo, hi, x0 AS level FROM s WHERE rn = 1 UNION ALL "
        "SELECT s.sensor_id, s.seq, s.ts, s.rn, s.d, s.lo, s.hi, least(w.hi, greatest(w.lo, w.level + w.d)) "
        f"FROM walk w JOIN s ON s.sensor_id = w.sensor_id AND s.rn = w.rn + 1) {select}"
    )


BOUNDED_DELTA_LEVELS_SQL = _walk(
    "SELECT DISTINCT sensor_id FROM temperature_deltas",
    "CAST(2000 AS BIGINT)", "CAST(1500 AS BIGINT)", "CAST(2500 AS BIGINT)",
    "SELECT sensor_id, seq, level FROM walk",
)

TEMPERATURE_FROM_DELTAS_SQL = _walk(
    f"SELECT sensor_id, CAST(round(coalesce(initial_temp, {_DRAWN}) * 100) AS BIGINT) AS x0, "
    "CAST(round(lo_temp * 100) AS BIGINT) AS lo_h, CAST(round(hi_temp * 100) AS BIGINT) AS hi_h "
    "FROM temperature_sensors WHERE encoding = 'delta'",
    "p.x0", "p.lo_h", "p.hi_h",
    "SELECT sensor_id, seq, ts, CAST(level / 100.0 AS DECIMAL(10,2)) AS temp FROM walk",
)

READING_DEDUP_SQL = (
    "SELECT reading_id, min(sensor_id) AS sensor_id, min(ts) AS ts, min(temp) AS temp, "
    "min(received_at) AS first_received_at, count(*) AS copies FROM temperature_readings GROUP BY reading_id"
)

LATE_READINGS_SQL = (
    "SELECT reading_id, sensor_id, ts, received_at, "
    "CAST(floor(date_diff('microsecond', ts, received_at) / 1000000.0) AS BIGINT) AS lateness_seconds "
    "FROM temperature_readings WHERE date_diff('microsecond', ts, received_at) > 600000000"
)

OUT_OF_RANGE_READINGS_SQL = (
    f"SELECT reading_id, r.sensor_id, ts, temp, lo_temp, hi_temp FROM ({_DISTINCT}) r JOIN temperature_sensors "
    "USING (sensor_id) WHERE temp IS NOT NULL AND (temp < lo_temp OR temp > hi_temp)"
)

TEMPERATURE_MINUTE_STATS_SQL = (
    "SELECT sensor_id, date_trunc('minute', ts) AS minute_start, count(*) AS n, min(temp) AS min_temp, "
    f"max(temp) AS max_temp, avg(temp) AS avg_temp FROM ({_GOOD}) GROUP BY ALL"
)

TEMPERATURE_JUMP_FLAGS_SQL = (
    "SELECT sensor_id, reading_id, ts, prev_ts, temp, prev_temp FROM (SELECT sensor_id, reading_id, ts, temp, "
    "lag(ts) OVER w AS prev_ts, lag(temp) OVER w AS prev_temp FROM ("
    f"{_GOOD}) WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id)) "
    "WHERE prev_temp IS NOT NULL AND abs(CAST(temp AS DECIMAL(12,2)) - CAST(prev_temp AS DECIMAL(12,2))) > 2.0"
)

_WINDOWS = (
    f"SELECT sensor_id, active_from, step_seconds, lo_temp, hi_temp, {_N} AS n FROM temperature_sensors "
    "WHERE encoding = 'absolute'"
)
_GRID = (
    "SELECT sensor_id, k, active_from + to_seconds(k * step_seconds) AS t, step_seconds, active_from FROM ("
    f"SELECT *, unnest(range(0, n)) AS k FROM ({_WINDOWS}))"
)
_ON_GRID = (
    "SELECT r.*, w.n, w.lo_temp, w.hi_temp, w.step_seconds, w.active_from, "
    "date_diff('second', w.active_from, date_trunc('second', r.ts)) AS _off FROM temperature_readings r "
    f"JOIN ({_WINDOWS}) w USING (sensor_id)"
)
_PRESENT = (
    "SELECT *, _off // step_seconds AS k FROM (" + _ON_GRID + ") "
    "WHERE active_from + to_seconds(_off) = date_trunc('second', ts) AND _off % step_seconds = 0 "
    "AND _off // step_seconds BETWEEN 0 AND n - 1"
)

READING_GAPS_SQL = (
    "WITH g AS (" + _GRID + "), p AS (SELECT DISTINCT sensor_id, k FROM (" + _PRESENT + ")), "
    "m AS (SELECT g.* FROM g LEFT JOIN p USING (sensor_id, k) WHERE p.k IS NULL), "
    "i AS (SELECT *, k - row_number() OVER (PARTITION BY sensor_id ORDER BY k) AS island FROM m) "
    "SELECT sensor_id, min(t) AS gap_start, max(t) + to_seconds(max(step_seconds)) AS gap_end, count(*) AS missing_points "
    "FROM i GROUP BY sensor_id, island"
)

READING_GRID_FILL_SQL = (
    "WITH g AS (" + _GRID + "), good AS (SELECT sensor_id, k, temp, row_number() OVER (PARTITION BY sensor_id, k "
    "ORDER BY received_at DESC, reading_id DESC) AS _r FROM (" + _PRESENT + ") WHERE temp IS NOT NULL AND temp BETWEEN lo_temp "
    "AND hi_temp), b AS (SELECT * FROM good WHERE _r = 1) "
    "SELECT sensor_id, t, last_value(b.temp IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY k ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND CURRENT ROW) AS temp, b.temp IS NULL AS filled FROM g LEFT JOIN b USING (sensor_id, k)"
)

DELTA_SEQ_GAPS_SQL = (
    "WITH e AS (SELECT sensor_id, active_from, step_seconds, "
    "CAST(floor(date_diff('microsecond', active_from, active_until) / (step_seconds * 1000000.0)) AS BIGINT) AS n "
    "FROM temperature_sensors WHERE encoding = 'delta'), "
    "g AS (SELECT sensor_id, active_from, step_seconds, unnest(range(0, n)) AS k FROM e), "
    "p AS (SELECT DISTINCT sensor_id, seq AS k FROM temperature_deltas), "
    "m AS (SELECT g.* FROM g LEFT JOIN p USING (sensor_id, k) WHERE p.k IS NULL), "
    "i AS (SELECT *, k - row_number() OVER (PARTITION BY sensor_id ORDER BY k) AS island FROM m) "
    "SELECT sensor_id, min(k) AS first_seq, max(k) AS last_seq, max(k) - min(k) + 1 AS missing, "
    "min(active_from) + to_seconds(min(k) * min(step_seconds)) AS from_ts FROM i GROUP BY sensor_id, island"
)

TEMPERATURE_DAILY_SUMMARY_SQL = (
    "WITH g AS (" + _GRID + "), gd AS (SELECT sensor_id, CAST(t AS DATE) AS day, count(*) AS grid_points FROM g GROUP BY ALL), "
    "p AS (SELECT DISTINCT sensor_id, k, CAST(active_from + to_seconds(k * step_seconds) AS DATE) AS day FROM (" + _PRESENT + ")), "
    "pd AS (SELECT sensor_id, day, count(*) AS present FROM p GROUP BY ALL), "
    f"gr AS (SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n_good, min(temp) AS min_temp, max(temp) AS max_temp, "
    f"avg(temp) AS avg_temp FROM ({_GOOD}) GROUP BY ALL) "
    "SELECT sensor_id, day, coalesce(n_good, 0) AS n_good, min_temp, max_temp, avg_temp, "
    "coalesce(present, 0) / grid_points AS coverage FROM gd LEFT JOIN pd USING (sensor_id, day) "
    "LEFT JOIN gr USING (sensor_id, day)"
)

TEMPERATURE_EXPORT_ROWS_SQL = (
    f"SELECT sensor_id, {_iso('ts', ' ')} AS timestamp, {_half_even_tenths('temp')} AS temp FROM ("
    "SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY received_at DESC, reading_id DESC, temp DESC) AS _r "
    "FROM temperature_readings WHERE temp IS NOT NULL) WHERE _r = 1"
)

_SITE_LEVELS = TEMPERATURE_FROM_DELTAS_SQL.replace("temperature_deltas", "site_deltas").replace(
    "temperature_sensors", "site_sensors"
)


def _minute_means(rows: str) -> str:
    """Mean temp per site and minute in thousandths, rounded half-even by integer arithmetic."""
    return (
        "SELECT site_id, minute_start, s // n + CASE WHEN 2 * (s % n) > n OR (2 * (s % n) = n AND (s // n) % 2 = 1) "
        "THEN 1 ELSE 0 END AS m FROM (SELECT site_id, date_trunc('minute', ts) AS minute_start, "
        "CAST(sum(CAST(round(temp * 100) AS BIGINT)) * 10 AS BIGINT) AS s, count(*) AS n "
        f"FROM ({rows}) JOIN (SELECT sensor_id, site_id FROM site_sensors) USING (sensor_id) GROUP BY ALL)"
    )


SITE_SENSOR_AGREEMENT_SQL = (
    "SELECT site_id, minute_start, CAST(d.m / 1000.0 AS DECIMAL(10,3)) AS delta_temp, "
    "CAST(a.m / 1000.0 AS DECIMAL(10,3)) AS absolute_temp, CAST((d.m - a.m) / 1000.0 AS DECIMAL(10,3)) AS difference "
    f"FROM ({_minute_means(_SITE_LEVELS)}) d JOIN ("
    + _minute_means(
        "SELECT DISTINCT reading_id, r.sensor_id, ts, temp FROM site_readings r JOIN site_sensors USING (sensor_id) "
        "WHERE encoding = 'absolute' AND temp BETWEEN lo_temp AND hi_temp"
    )
    + ") a USING (site_id, minute_start)"
)

READING_DELTA_LEVELS_SQL = (
    f"WITH l AS ({_SITE_LEVELS}), r AS (SELECT DISTINCT reading_id, r.sensor_id, site_id, ts, temp FROM site_readings r "
    "JOIN site_sensors USING (sensor_id) WHERE encoding = 'absolute' AND temp BETWEEN lo_temp AND hi_temp), "
    "q AS (SELECT r.*, s.sensor_id AS delta_sensor_id FROM r JOIN site_sensors s USING (site_id) "
    "WHERE s.encoding = 'delta' AND s.active_from <= r.ts AND r.ts < s.active_until) "
    "SELECT q.reading_id, q.sensor_id, q.ts, q.temp, delta_sensor_id, l.ts AS level_ts, l.temp AS level "
    "FROM q ASOF JOIN l ON l.sensor_id = q.delta_sensor_id AND l.ts <= q.ts"
)
