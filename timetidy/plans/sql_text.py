"""Building blocks for the DuckDB statements that state what the jobs return.

Each function returns SQL text for one expression, mirroring a column function of the
library: integers read strictly (outer whitespace, a sign, ASCII digits), dates validated,
clock cells read as minute offsets. DuckDB's own casts are more lenient (they accept '1.0',
'1e3', '0x10', '1_0'), so every cast is guarded by a full-match pattern.
"""

from __future__ import annotations

CLOCKS = (
    "SCHEDULED_DEPARTURE",
    "DEPARTURE_TIME",
    "WHEELS_OFF",
    "WHEELS_ON",
    "SCHEDULED_ARRIVAL",
    "ARRIVAL_TIME",
)


def pint(x: str) -> str:
    """Integer in a text, or NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({x} AS BIGINT) END)"


def flight_date(y: str = "YEAR", m: str = "MONTH", d: str = "DAY") -> str:
    """The calendar date of three integer texts, or NULL."""
    py, pm, pd = pint(y), pint(m), pint(d)
    return (
        f"(CASE WHEN {py} BETWEEN 1 AND 9999 AND {pm} BETWEEN 1 AND 12 AND {pd} BETWEEN 1 AND 31 "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {py}, {pm}, {pd}) AS DATE) END)"
    )


def minutes(c: str) -> str:
    """Minute offset of a clock cell: first two characters as hours, the rest as minutes."""
    return f"({pint(f'substr({c}, 1, 2)')} * 60 + {pint(f'substr({c}, 3)')})"


def clock_ts(c: str, date: str = "_date") -> str:
    """Midnight of ``date`` plus the clock's minutes, or NULL."""
    return f"(CAST({date} AS TIMESTAMP) + to_minutes({minutes(c)}))"


def blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def converts(c: str, date: str = "_date") -> str:
    """A clock cell the timestamp conversion accepts."""
    return f"({blank(c)} OR ({date} IS NOT NULL AND {minutes(c)} IS NOT NULL))"


def valid_hhmm(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '([01][0-9]|2[0-3])[0-5][0-9]'), false)"


def four_digits(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[0-9]{{4}}'), false)"


def sentinel(c: str) -> str:
    return f"coalesce({c} IN ('2400', '0000'), false)"


def figure(c: str) -> str:
    """A stated figure: optional '-' then ASCII digits."""
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def strict_minutes(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '([01][0-9]|2[0-4])[0-5][0-9]') "
        f"THEN CAST(substr({c}, 1, 2) AS INTEGER) * 60 + CAST(substr({c}, 3, 2) AS INTEGER) END)"
    )


def md5_unit(text: str) -> str:
    """First eight hex digits of MD5(text) as an unsigned integer, over 2^32."""
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT) / 4294967296.0)"


def md5_bucket(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


def latest_flights() -> str:
    """The current row per natural key (SELECT over flight_records), key columns normalised."""
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT CAST({pint('YEAR')} AS INTEGER) AS YEAR, CAST({pint('MONTH')} AS INTEGER) AS MONTH,
         CAST({pint('DAY')} AS INTEGER) AS DAY, DAY_OF_WEEK, trim(AIRLINE) AS AIRLINE,
         trim(FLIGHT_NUMBER) AS FLIGHT_NUMBER, TAIL_NUMBER, trim(ORIGIN_AIRPORT) AS ORIGIN_AIRPORT,
         DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, TAXI_OUT, WHEELS_OFF,
         SCHEDULED_TIME, ELAPSED_TIME, AIR_TIME, DISTANCE, WHEELS_ON, TAXI_IN, SCHEDULED_ARRIVAL,
         ARRIVAL_TIME, ARRIVAL_DELAY, DIVERTED, CANCELLED, CANCELLATION_REASON, REMARKS,
         source_file, source_line, delivered_at,
         row_number() OVER (
           PARTITION BY {pint('YEAR')}, {pint('MONTH')}, {pint('DAY')}, trim(AIRLINE), trim(FLIGHT_NUMBER),
                        trim(ORIGIN_AIRPORT)
           ORDER BY delivered_at DESC, source_file DESC, source_line DESC) AS _rn
  FROM flight_records) WHERE _rn = 1"""


def airport_key() -> str:
    """(key, airport_code, tz_name) for codes and sequence ids."""
    return (
        "SELECT airport_code AS key, airport_code, tz_name FROM airports "
        "UNION SELECT airport_seq_id AS key, airport_code, tz_name FROM airports"
    )
