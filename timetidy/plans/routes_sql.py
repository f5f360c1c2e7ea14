"""DuckDB statements stating what the route, airline and aircraft jobs return."""

from __future__ import annotations

from .sql_text import (
    CLOCKS,
    airport_key,
    clock_ts,
    converts,
    figure,
    flight_date,
    latest_flights,
    pint,
    valid_hhmm,
)

_FLOWN = (
    f"SELECT *, {figure('ARRIVAL_DELAY')} AS _delay FROM ({latest_flights()}) "
    f"WHERE CANCELLED = '0' AND DIVERTED = '0' AND {figure('ARRIVAL_DELAY')} IS NOT NULL"
)


def _coded(source: str, inner: bool = False) -> str:
    """``source`` with origin and destination codes (sequence ids replaced)."""
    how = "JOIN" if inner else "LEFT JOIN"
    pick = "o.airport_code" if inner else "coalesce(o.airport_code, f.ORIGIN_AIRPORT)"
    pick_d = "d.airport_code" if inner else "coalesce(d.airport_code, f.DESTINATION_AIRPORT)"
    return (
        f"SELECT f.*, {pick} AS origin, {pick_d} AS destination FROM ({source}) f "
        f"{how} ({airport_key()}) o ON f.ORIGIN_AIRPORT = o.key {how} ({airport_key()}) d ON f.DESTINATION_AIRPORT = d.key"
    )


ON_TIME_RATE_SQL = (
    "SELECT AIRLINE, MONTH AS month, count(*) AS flights, count(*) FILTER (WHERE _delay < 15) AS on_time, "
    f"count(*) FILTER (WHERE _delay < 15) / count(*) AS on_time_rate FROM ({_FLOWN}) GROUP BY ALL"
)

TOP_DELAYED_ROUTES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, origin, destination) AS INTEGER) AS rank, origin, destination, "
    "flights, mean_delay FROM (SELECT origin, destination, count(*) AS flights, avg(_delay) AS mean_delay "
    f"FROM ({_coded(_FLOWN)}) GROUP BY ALL HAVING count(*) >= 20) ORDER BY mean_delay DESC, origin, destination LIMIT 20"
)

DAILY_AIRLINE_COUNTS_SQL = (
    "SELECT AIRLINE, flight_date, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = '1') AS cancelled, "
    "count(*) FILTER (WHERE DIVERTED = '1') AS diverted FROM ("
    "SELECT *, " + flight_date("CAST(YEAR AS VARCHAR)", "CAST(MONTH AS VARCHAR)", "CAST(DAY AS VARCHAR)")
    + f" AS flight_date FROM ({latest_flights()})) WHERE flight_date IS NOT NULL GROUP BY ALL"
)

HOURLY_DEPARTURES_GRID_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM flight_records), "
    f"c AS (SELECT o.airport_code, CAST(substr(SCHEDULED_DEPARTURE, 1, 2) AS INTEGER) AS hour FROM r "
    f"JOIN ({airport_key()}) o ON r.ORIGIN_AIRPORT = o.key WHERE {valid_hhmm('SCHEDULED_DEPARTURE')}), "
    "n AS (SELECT airport_code, hour, count(*) AS departures FROM c GROUP BY ALL), "
    "g AS (SELECT airport_code, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM airports) "
    "SELECT airport_code, hour, coalesce(departures, 0) AS departures FROM g LEFT JOIN n USING (airport_code, hour)"
)

FREQUENT_ROUTES_SQL = (
    "SELECT origin, destination, est_rows FROM (SELECT origin, destination, count(*) AS est_rows, "
    f"sum(count(*)) OVER () AS total FROM ({_coded('SELECT * FROM flight_records')}) GROUP BY ALL) "
    "WHERE est_rows >= 0.01 * total"
)

_FLOWN_ROWS = "SELECT * FROM flight_records WHERE CANCELLED = '0'"

ROUTE_REACHABILITY_SQL = (
    f"WITH RECURSIVE rows AS ({_coded(_FLOWN_ROWS, inner=True)}), "
    "start AS (SELECT origin FROM rows GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1), "
    "e AS (SELECT DISTINCT origin, destination FROM rows), "
    "walk(airport_code, legs) AS (SELECT origin, 0 FROM start UNION "
    "SELECT e.destination, w.legs + 1 FROM walk w JOIN e ON e.origin = w.airport_code WHERE w.legs < 4) "
    "SELECT airport_code, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY airport_code"
)

AIRPORT_COMPONENTS_SQL = (
    f"WITH RECURSIVE rows AS ({_coded('SELECT * FROM flight_records', inner=True)}), "
    "e AS (SELECT origin AS a, destination AS b FROM rows WHERE origin <> destination "
    "UNION SELECT destination, origin FROM rows WHERE origin <> destination), "
    "reach(a, b) AS (SELECT a, a FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b) "
    "SELECT a AS airport_code, min(b) AS component FROM reach GROUP BY a"
)


def _roll(x: str, ref: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR {ref} IS NULL THEN {x} ELSE {x} + "
        f"to_days(CAST(greatest(0, ceil(date_diff('minute', {x}, {ref}) / 1440.0)) AS INTEGER)) END)"
    )


def _typed(source: str) -> str:
    """The typed table over ``source`` (flight rows with text date columns)."""
    dated = f"SELECT *, {flight_date()} AS _date FROM ({source})"
    conv = f"SELECT * FROM ({dated}) WHERE {' AND '.join(converts(c) for c in CLOCKS)}"
    ts = (
        f"SELECT *, {clock_ts('SCHEDULED_DEPARTURE')} AS sd, {clock_ts('DEPARTURE_TIME')} AS dep, "
        f"{clock_ts('WHEELS_OFF')} AS wo0, {clock_ts('WHEELS_ON')} AS won0, {clock_ts('SCHEDULED_ARRIVAL')} AS sa0, "
        f"{clock_ts('ARRIVAL_TIME')} AS arr0 FROM ({conv})"
    )
    s1 = f"SELECT *, {_roll('wo0', 'dep')} AS wo, {_roll('sa0', 'sd')} AS sa FROM ({ts})"
    s2 = f"SELECT *, {_roll('won0', 'coalesce(wo, dep)')} AS won FROM ({s1})"
    s3 = f"SELECT *, {_roll('arr0', 'coalesce(won, wo, dep)')} AS arr FROM ({s2})"
    return (
        "SELECT source_file, source_line, _date AS flight_date, AIRLINE AS airline, "
        f"TRY_CAST({pint('FLIGHT_NUMBER')} AS INTEGER) AS flight_number, "
        "CASE WHEN trim(TAIL_NUMBER) <> '' THEN trim(TAIL_NUMBER) END AS tail_number, origin, destination, "
        "sd AS scheduled_departure, dep AS departure, wo AS wheels_off, won AS wheels_on, sa AS scheduled_arrival, "
        f"arr AS arrival, TRY_CAST({pint('DEPARTURE_DELAY')} AS INTEGER) AS departure_delay, "
        f"TRY_CAST({pint('ARRIVAL_DELAY')} AS INTEGER) AS arrival_delay, TRY_CAST({pint('DISTANCE')} AS INTEGER) AS distance, "
        "coalesce(CANCELLED = '1', false) AS cancelled, coalesce(DIVERTED = '1', false) AS diverted "
        f"FROM ({_coded(s3)})"
    )


FLIGHT_TYPED_TABLE_SQL = _typed("SELECT * FROM flight_records")

_LATEST_AS_TEXT = (
    "SELECT * REPLACE (CAST(YEAR AS VARCHAR) AS YEAR, CAST(MONTH AS VARCHAR) AS MONTH, CAST(DAY AS VARCHAR) AS DAY) "
    f"FROM ({latest_flights()})"
)

TAIL_TURNAROUNDS_SQL = (
    "SELECT tail_number, flight_date, origin, departure, next_origin, next_departure, "
    "date_diff('minute', arrival, next_departure) AS ground_minutes, destination = next_origin AS matched FROM ("
    "SELECT *, lead(origin) OVER w AS next_origin, lead(departure) OVER w AS next_departure FROM ("
    f"{_typed(_LATEST_AS_TEXT)}) WHERE tail_number IS NOT NULL AND NOT cancelled AND NOT diverted "
    "AND departure IS NOT NULL AND arrival IS NOT NULL "
    "WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY departure, origin)) WHERE next_departure IS NOT NULL"
)

TAXI_TIME_PROFILE_SQL = (
    "SELECT origin, CAST(substr(SCHEDULED_DEPARTURE, 1, 2) AS INTEGER) AS hour, count(*) AS flights, "
    f"avg({figure('TAXI_OUT')}) AS avg_taxi_out, avg({figure('TAXI_IN')}) AS avg_taxi_in FROM ("
    + _coded(f"SELECT * FROM ({latest_flights()}) WHERE CANCELLED = '0' AND DIVERTED = '0' AND {valid_hhmm('SCHEDULED_DEPARTURE')}")
    + ") GROUP BY ALL"
)

DELAY_CHAINS_SQL = (
    "WITH f AS (SELECT *, coalesce(departure_delay >= 15, false) AS late, row_number() OVER (PARTITION BY tail_number, "
    "flight_date ORDER BY scheduled_departure, origin, airline, flight_number, source_file, source_line) AS n FROM ("
    f"{_typed(_LATEST_AS_TEXT)}) WHERE NOT cancelled AND tail_number IS NOT NULL AND flight_date IS NOT NULL "
    "AND scheduled_departure IS NOT NULL), b AS (SELECT *, late AND NOT coalesce(lag(late) OVER w AND "
    "lag(destination) OVER w = origin, false) AS begins FROM f WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY n)), "
    "c AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY tail_number, flight_date ORDER BY n) AS chain FROM b) "
    "SELECT tail_number, flight_date, arg_min(airline, n) AS airline, arg_min(flight_number, n) AS flight_number, "
    "arg_min(origin, n) AS origin, min(scheduled_departure) AS scheduled_departure, count(*) AS flights, "
    "arg_min(departure_delay, n) AS first_delay, CAST(sum(departure_delay) AS BIGINT) AS total_delay, "
    "arg_max(destination, n) AS last_destination FROM c WHERE late GROUP BY tail_number, flight_date, chain"
)

MISSED_CONNECTIONS_SQL = (
    f"WITH f AS (SELECT * FROM ({_typed(_LATEST_AS_TEXT)}) WHERE NOT cancelled AND NOT diverted) "
    "SELECT i.destination AS airport, CAST(i.scheduled_arrival AS DATE) AS arrival_date, count(*) AS connections, "
    "count(*) FILTER (o.scheduled_departure + to_minutes(o.departure_delay) < "
    "i.scheduled_arrival + to_minutes(i.arrival_delay + 45)) AS missed FROM f i JOIN f o ON o.origin = i.destination "
    "AND o.scheduled_departure BETWEEN i.scheduled_arrival + INTERVAL 45 MINUTE AND i.scheduled_arrival + INTERVAL 240 MINUTE "
    "WHERE i.arrival_delay IS NOT NULL AND o.departure_delay IS NOT NULL GROUP BY ALL"
)

# The peak of a day is reached where a stay begins, so each such minute's stays are counted.
PEAK_PARKED_AIRCRAFT_SQL = (
    f"WITH f AS (SELECT * FROM ({_typed(_LATEST_AS_TEXT)}) WHERE tail_number IS NOT NULL AND NOT cancelled AND NOT diverted "
    "AND departure IS NOT NULL AND arrival IS NOT NULL), s AS (SELECT destination AS airport, arrival AS a, next AS b FROM (SELECT *, "
    "lead(departure) OVER w AS next, lead(origin) OVER w AS next_origin FROM f WINDOW w AS (PARTITION BY tail_number "
    "ORDER BY departure, origin, airline, flight_number, flight_date)) WHERE next_origin = destination AND next > arrival), "
    "d AS (SELECT airport, CAST(day AS DATE) AS day, greatest(a, day) AS a, b FROM (SELECT *, unnest(generate_series("
    "date_trunc('day', a), b - INTERVAL 1 MINUTE, INTERVAL 1 DAY)) AS day FROM s)), "
    "n AS (SELECT x.airport, x.day, x.a, count(*) AS n FROM (SELECT DISTINCT airport, day, a FROM d) x "
    "JOIN d y ON y.airport = x.airport AND y.day = x.day AND y.a <= x.a AND x.a < y.b GROUP BY ALL) "
    "SELECT airport, day, n AS peak, a AS peak_from FROM n QUALIFY row_number() OVER (PARTITION BY airport, day ORDER BY n DESC, a) = 1"
)

# All journeys from the hub, told apart by where, when and after how many flights they end.
EARLIEST_ARRIVALS_SQL = (
    f"WITH RECURSIVE f AS MATERIALIZED (SELECT DISTINCT CAST(scheduled_departure AS DATE) AS d, origin, destination, scheduled_departure AS dep, "
    f"scheduled_arrival AS arr FROM ({_typed(_LATEST_AS_TEXT)}) WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL), "
    f"h AS MATERIALIZED (SELECT origin FROM ({_typed(_LATEST_AS_TEXT)}) WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL "
    "GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1), "
    "j AS (SELECT d, destination AS airport, arr, 1 AS flights FROM f WHERE origin = (SELECT origin FROM h) UNION "
    "SELECT f.d, f.destination, f.arr, flights + 1 FROM j JOIN f ON f.d = j.d AND f.origin = j.airport AND f.dep >= j.arr + INTERVAL 45 MINUTE) "
    "SELECT d AS travel_date, airport, arr AS arrival, flights FROM j WHERE airport <> (SELECT origin FROM h) "
    "QUALIFY row_number() OVER (PARTITION BY d, airport ORDER BY arr, flights) = 1"
)
