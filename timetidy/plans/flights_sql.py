"""DuckDB statements stating what the flight jobs in :mod:`timetidy.plans.flights` return.

They run over the same tables registered as views under their names, and the tests compare
each job with its statement row for row.
"""

from __future__ import annotations

from .sql_text import (
    CLOCKS,
    blank,
    clock_ts,
    converts,
    figure,
    flight_date,
    four_digits,
    latest_flights,
    md5_bucket,
    minutes,
    pint,
    sentinel,
    strict_minutes,
    valid_hhmm,
)

_FILE_REST = (
    "DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, "
    "{SCHEDULED_DEPARTURE}, {DEPARTURE_TIME}, DEPARTURE_DELAY, TAXI_OUT, {WHEELS_OFF}, SCHEDULED_TIME, "
    "ELAPSED_TIME, AIR_TIME, DISTANCE, {WHEELS_ON}, TAXI_IN, {SCHEDULED_ARRIVAL}, {ARRIVAL_TIME}, "
    "ARRIVAL_DELAY, DIVERTED, CANCELLED, CANCELLATION_REASON, REMARKS, source_file, source_line, delivered_at"
)

_DATED = f"SELECT *, {flight_date()} AS _date FROM flight_records"


def _iso(c: str) -> str:
    return f"CASE WHEN {blank(c)} THEN '' ELSE strftime({clock_ts(c)}, '%Y-%m-%dT%H:%M:%S') END AS {c}"


FLIGHT_TIMESTAMPS_SQL = (
    f"SELECT {_FILE_REST.format(**{c: _iso(c) for c in CLOCKS})} FROM ({_DATED}) "
    f"WHERE {' AND '.join(converts(c) for c in CLOCKS)}"
)


def _hhmm(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN '' WHEN {sentinel(c)} THEN {c} "
        f"WHEN {valid_hhmm(c)} THEN substr({c}, 1, 2) || ':' || substr({c}, 3, 2) ELSE {c} END"
    )


def _hhmm_fails(c: str) -> str:
    return f"({four_digits(c)} AND NOT {sentinel(c)} AND NOT {valid_hhmm(c)})"


FLIGHT_CLOCKS_SQL = (
    "SELECT YEAR, MONTH, DAY, "
    + _FILE_REST.format(**{c: f"{_hhmm(c)} AS {c}" for c in CLOCKS})
    + " FROM flight_records WHERE NOT ("
    + " OR ".join(_hhmm_fails(c) for c in CLOCKS)
    + ")"
)

DROP_LEADING_COLUMNS_SQL = f"SELECT {_FILE_REST.format(**{c: c for c in CLOCKS})} FROM flight_records"

REVERSED_CLOCKS_SQL = "SELECT * REPLACE (" + ", ".join(f"reverse({c}) AS {c}" for c in CLOCKS) + ") FROM flight_records"

_CELLS = " UNION ALL ".join(
    f"SELECT source_file, source_line, '{c}' AS clock_column, {c} AS value, YEAR, MONTH, DAY FROM flight_records"
    for c in CLOCKS
)

CLOCK_CELL_FLAGS_SQL = (
    f"SELECT source_file, source_line, clock_column, value, {blank('value')} AS is_blank, "
    f"{sentinel('value')} AS is_sentinel, {four_digits('value')} AS is_four_digits FROM ({_CELLS})"
)

FLIGHT_RECORDS_AS_JSON_SQL = (
    "SELECT source_file, source_line, CAST(json_object("
    + ", ".join(
        f"'{c}', coalesce({c}, '')"
        for c in (
            "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
            "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "DEPARTURE_DELAY", "TAXI_OUT",
            "WHEELS_OFF", "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "WHEELS_ON", "TAXI_IN",
            "SCHEDULED_ARRIVAL", "ARRIVAL_TIME", "ARRIVAL_DELAY", "DIVERTED", "CANCELLED", "CANCELLATION_REASON",
            "REMARKS",
        )
    )
    + ") AS VARCHAR) AS record FROM flight_records"
)

FLIGHT_DATE_PARTS_SQL = (
    f"SELECT YEAR, MONTH, DAY, {flight_date()} AS flight_date, {flight_date()} IS NOT NULL AS valid "
    "FROM (SELECT DISTINCT YEAR, MONTH, DAY FROM flight_records)"
)

_VALUES = " UNION ".join(f"SELECT {c} AS value FROM flight_records WHERE {c} IS NOT NULL" for c in CLOCKS)

CLOCK_VALUE_MINUTES_SQL = f"SELECT value, CAST({minutes('value')} AS INTEGER) AS minutes FROM ({_VALUES})"

DEPARTURE_TIMESTAMPS_SQL = (
    f"SELECT source_file, source_line, DEPARTURE_TIME, {clock_ts('DEPARTURE_TIME')} AS departure_ts, "
    f"({blank('DEPARTURE_TIME')} OR {clock_ts('DEPARTURE_TIME')} IS NOT NULL) AS ok FROM ({_DATED})"
)

CLOCK_VALUE_FORMATS_SQL = (
    f"SELECT value, CASE WHEN {_hhmm_fails('value')} THEN NULL ELSE {_hhmm('value')} END AS formatted, "
    f"NOT {_hhmm_fails('value')} AS valid FROM ({_VALUES})"
)

CLOCK_VALUE_SPLITS_SQL = f"SELECT value, substr(value, 1, 2) || ':' || substr(value, 3) AS split FROM ({_VALUES})"

FILE_PREVIEWS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY source_line) AS _rn "
    "FROM flight_records) WHERE _rn = 1"
)


def _reason(c: str) -> str:
    return (
        f"CASE WHEN {blank(c)} THEN NULL WHEN _date IS NULL THEN 'bad_date' WHEN length({c}) < 3 THEN 'too_short' "
        f"WHEN {minutes(c)} IS NULL THEN 'not_integer' END"
    )


FLIGHT_CLOCK_VALIDATION_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT source_file, source_line, '{c}' AS clock_column, {c} AS value, {_reason(c)} AS reason FROM ({_DATED})"
        for c in CLOCKS
    )
    + ") WHERE reason IS NOT NULL"
)

CLOCK_SHAPE_PROFILE_SQL = (
    "SELECT clock_column, source_file, shape, count(*) AS n FROM ("
    "SELECT clock_column, source_file, CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'blank' "
    f"WHEN {sentinel('value')} THEN 'sentinel' WHEN {valid_hhmm('value')} THEN 'hhmm' "
    f"WHEN {four_digits('value')} THEN 'bad_hhmm' ELSE 'other' END AS shape FROM ({_CELLS})) "
    "GROUP BY ALL"
)

INVALID_FLIGHT_DATES_SQL = (
    "SELECT source_file, source_line, YEAR, MONTH, DAY, "
    + "(" + " OR ".join(f"NOT {blank(c)}" for c in CLOCKS) + ") AS has_clock "
    + f"FROM ({_DATED}) WHERE _date IS NULL"
)

FLIGHT_EXACT_DUPLICATES_SQL = (
    "SELECT source_file, source_line, count(*) AS copies FROM flight_records GROUP BY "
    "YEAR, MONTH, DAY, DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, "
    "SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, TAXI_OUT, WHEELS_OFF, SCHEDULED_TIME, ELAPSED_TIME, "
    "AIR_TIME, DISTANCE, WHEELS_ON, TAXI_IN, SCHEDULED_ARRIVAL, ARRIVAL_TIME, ARRIVAL_DELAY, DIVERTED, CANCELLED, "
    "CANCELLATION_REASON, REMARKS, source_file, source_line, delivered_at HAVING count(*) > 1"
)

_BOTH = (
    f"SELECT *, {clock_ts('DEPARTURE_TIME')} AS _dep, {clock_ts('ARRIVAL_TIME')} AS _arr FROM ({_DATED}) "
    f"WHERE {clock_ts('DEPARTURE_TIME')} IS NOT NULL AND {clock_ts('ARRIVAL_TIME')} IS NOT NULL"
)

OVERNIGHT_ARRIVALS_SQL = (
    f"SELECT AIRLINE, count(*) AS n_flights, count(*) FILTER (WHERE _arr < _dep) AS n_backwards FROM ({_BOTH}) "
    "GROUP BY AIRLINE"
)

OVERNIGHT_CORRECTED_ARRIVALS_SQL = (
    "SELECT source_file, source_line, _dep AS departure_ts, "
    "_arr + to_days(CAST(greatest(0, ceil(date_diff('minute', _arr, _dep) / 1440.0)) AS INTEGER)) AS arrival_ts "
    f"FROM ({_BOTH})"
)

_CHECKS = (
    ("departure_delay", "DEPARTURE_TIME", "SCHEDULED_DEPARTURE", "DEPARTURE_DELAY"),
    ("taxi_out", "WHEELS_OFF", "DEPARTURE_TIME", "TAXI_OUT"),
    ("air_time", "WHEELS_ON", "WHEELS_OFF", "AIR_TIME"),
    ("taxi_in", "ARRIVAL_TIME", "WHEELS_ON", "TAXI_IN"),
    ("arrival_delay", "ARRIVAL_TIME", "SCHEDULED_ARRIVAL", "ARRIVAL_DELAY"),
    ("scheduled_time", "SCHEDULED_ARRIVAL", "SCHEDULED_DEPARTURE", "SCHEDULED_TIME"),
)

FLIGHT_TIME_CONSISTENCY_SQL = (
    "SELECT AIRLINE, \"check\", count(*) AS n_checked, count(*) FILTER (WHERE ((diff - fig) % 1440 + 1440) % 1440 <> 0) "
    "AS n_mismatch FROM ("
    + " UNION ALL ".join(
        f"SELECT AIRLINE, '{name}' AS \"check\", {strict_minutes(a)} - {strict_minutes(b)} AS diff, {figure(f)} AS fig "
        "FROM flight_records"
        for name, a, b, f in _CHECKS
    )
    + ") WHERE diff IS NOT NULL AND fig IS NOT NULL GROUP BY ALL"
)

# Per clock: what each other clock of the airport implies for it, and its text at midnight.
_DD, _TO, _TI, _AD = (f"({figure(f)} % 1440)" for f in ("DEPARTURE_DELAY", "TAXI_OUT", "TAXI_IN", "ARRIVAL_DELAY"))
_SD, _DT, _WO, _WN, _SA, _AT = (
    strict_minutes(c)
    for c in ("SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "WHEELS_OFF", "WHEELS_ON", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME")
)
_IMPLIED = (
    ("SCHEDULED_DEPARTURE", _SD, f"{_DT} - {_DD}", f"{_WO} - {_TO} - {_DD}", "0000"),
    ("DEPARTURE_TIME", _DT, f"{_SD} + {_DD}", f"{_WO} - {_TO}", "2400"),
    ("WHEELS_OFF", _WO, f"{_DT} + {_TO}", f"{_SD} + {_DD} + {_TO}", "2400"),
    ("WHEELS_ON", _WN, f"{_AT} - {_TI}", f"{_SA} + {_AD} - {_TI}", "2400"),
    ("SCHEDULED_ARRIVAL", _SA, f"{_AT} - {_AD}", f"{_WN} + {_TI} - {_AD}", "0000"),
    ("ARRIVAL_TIME", _AT, f"{_WN} + {_TI}", f"{_SA} + {_AD}", "2400"),
)

FLIGHT_CLOCK_REPAIR_SQL = (
    "SELECT source_file, source_line, clock_column, value, CASE WHEN a <> b THEN NULL WHEN coalesce(a, b) = 0 THEN midnight "
    "ELSE printf('%02d%02d', coalesce(a, b) // 60, coalesce(a, b) % 60) END AS repaired FROM ("
    + " UNION ALL ".join(
        f"SELECT source_file, source_line, '{c}' AS clock_column, {c} AS value, (({a}) % 1440 + 1440) % 1440 AS a, "
        f"(({b}) % 1440 + 1440) % 1440 AS b, '{midnight}' AS midnight FROM flight_records WHERE {own} IS NULL"
        for c, own, a, b, midnight in _IMPLIED
    )
    + ") WHERE a IS NOT NULL OR b IS NOT NULL"
)

CANCELLATION_CONSISTENCY_SQL = (
    "SELECT AIRLINE, count(*) AS n_rows, count(*) FILTER (WHERE CANCELLED = '1') AS n_cancelled, "
    f"count(*) FILTER (WHERE CANCELLED = '1' AND NOT {blank('ARRIVAL_TIME')}) AS n_cancelled_with_arrival, "
    f"count(*) FILTER (WHERE CANCELLED = '1' AND {blank('CANCELLATION_REASON')}) AS n_reason_missing, "
    f"count(*) FILTER (WHERE CANCELLED = '0' AND NOT {blank('CANCELLATION_REASON')}) AS n_reason_unexpected, "
    "count(*) FILTER (WHERE DIVERTED = '1') AS n_diverted FROM flight_records GROUP BY AIRLINE"
)

FLIGHT_LATEST_RECORDS_SQL = latest_flights()

_FILES = (
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "DEPARTURE_DELAY", "TAXI_OUT", "WHEELS_OFF",
    "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "WHEELS_ON", "TAXI_IN", "SCHEDULED_ARRIVAL",
    "ARRIVAL_TIME", "ARRIVAL_DELAY", "DIVERTED", "CANCELLED", "CANCELLATION_REASON", "REMARKS",
)

FLIGHT_REVISION_DIFFS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM flight_records), k0 AS (SELECT "
    f"CAST({pint('YEAR')} AS INTEGER) AS k_y, CAST({pint('MONTH')} AS INTEGER) AS k_m, CAST({pint('DAY')} AS INTEGER) AS k_d, "
    "trim(AIRLINE) AS k_a, trim(FLIGHT_NUMBER) AS k_f, trim(ORIGIN_AIRPORT) AS k_o, * FROM d), k AS (SELECT *, "
    "row_number() OVER (PARTITION BY k_y, k_m, k_d, k_a, k_f, k_o ORDER BY delivered_at, source_file, source_line) AS rn "
    "FROM k0), p AS (SELECT a.*, "
    + ", ".join(f"b.{c} AS old_{c}" for c in _FILES)
    + ", b.source_file AS old_file FROM k a JOIN k b ON a.k_y IS NOT DISTINCT FROM b.k_y AND a.k_m IS NOT DISTINCT FROM b.k_m "
    "AND a.k_d IS NOT DISTINCT FROM b.k_d AND a.k_a = b.k_a AND a.k_f = b.k_f AND a.k_o = b.k_o AND b.rn = a.rn - 1) "
    + " UNION ALL ".join(
        f"SELECT k_y AS YEAR, k_m AS MONTH, k_d AS DAY, k_a AS AIRLINE, k_f AS FLIGHT_NUMBER, k_o AS ORIGIN_AIRPORT, "
        f"'{c}' AS \"column\", old_{c} AS old_value, {c} AS new_value, old_file, source_file AS new_file FROM p "
        f"WHERE old_{c} IS DISTINCT FROM {c}"
        for c in _FILES
    )
)

_SAMPLE_TEXT = (
    "'42:' || concat_ws('|', "
    + ", ".join(f"coalesce(CAST({pint(c)} AS VARCHAR), trim({c}))" for c in ("YEAR", "MONTH", "DAY"))
    + ", trim(AIRLINE), trim(FLIGHT_NUMBER), trim(ORIGIN_AIRPORT))"
)

FLIGHT_SAMPLE_SQL = f"SELECT * FROM flight_records WHERE {md5_bucket(_SAMPLE_TEXT)} < 42949673"

FLIGHT_FILE_AUDIT_SQL = (
    f"WITH r AS (SELECT *, NOT ({' AND '.join(converts(c) for c in CLOCKS)}) AS failing, "
    f"{pint('YEAR')} AS k_y, {pint('MONTH')} AS k_m, {pint('DAY')} AS k_d FROM ({_DATED})), "
    "per AS (SELECT source_file, max(delivered_at) AS delivered_at, count(*) AS rows, "
    "count(*) FILTER (WHERE failing) AS failing_rows, min(source_line) AS first_line, max(source_line) AS last_line "
    "FROM r GROUP BY source_file), "
    "dis AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (failing, _date, k_y, k_m, k_d) FROM r) GROUP BY source_file), "
    "kf AS (SELECT k_y, k_m, k_d, trim(AIRLINE) AS a, trim(FLIGHT_NUMBER) AS f, trim(ORIGIN_AIRPORT) AS o, source_file, "
    "max(delivered_at) AS first_at FROM r GROUP BY ALL), "
    "kr AS (SELECT source_file, first_at > min(first_at) OVER (PARTITION BY k_y, k_m, k_d, a, f, o) AS restated FROM kf), "
    "ks AS (SELECT source_file, count(*) AS flights, count(*) FILTER (WHERE restated) AS restated FROM kr GROUP BY source_file) "
    "SELECT per.source_file, delivered_at, rows, distinct_rows, rows - distinct_rows AS repeated_rows, flights, restated, "
    "failing_rows, first_line, last_line FROM per JOIN dis USING (source_file) JOIN ks USING (source_file)"
)

DELIVERY_LAG_SQL = (
    f"SELECT source_file, max(delivered_at) AS delivered_at, count(*) AS rows, min(_date) AS first_flight_date, "
    f"max(_date) AS last_flight_date, CAST(date_diff('day', max(_date), CAST(max(delivered_at) AS DATE)) AS INTEGER) "
    f"AS lag_days FROM ({_DATED}) GROUP BY source_file"
)

_VERSION_WINNERS = latest_flights().replace("PARTITION BY", "PARTITION BY delivered_at,")

FLIGHT_HISTORY_SQL = (
    "SELECT *, delivered_at AS valid_from, lead(delivered_at) OVER (PARTITION BY YEAR, MONTH, DAY, AIRLINE, "
    f"FLIGHT_NUMBER, ORIGIN_AIRPORT ORDER BY delivered_at) AS valid_to FROM ({_VERSION_WINNERS})"
)
