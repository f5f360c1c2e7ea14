"""DuckDB statements stating what the export round trips in :mod:`timetidy.plans.exports` read back."""

from __future__ import annotations

from .flights_sql import FLIGHT_CLOCKS_SQL, FLIGHT_TIMESTAMPS_SQL
from .sql_text import pint

FILE_COLUMNS = (
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "DEPARTURE_DELAY", "TAXI_OUT", "WHEELS_OFF",
    "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "WHEELS_ON", "TAXI_IN", "SCHEDULED_ARRIVAL",
    "ARRIVAL_TIME", "ARRIVAL_DELAY", "DIVERTED", "CANCELLED", "CANCELLATION_REASON", "REMARKS",
)
_TEXT = ", ".join(f"coalesce({c}, '') AS {c}" for c in FILE_COLUMNS)

FLIGHT_FILE_COLUMNS_AS_TEXT_SQL = f"SELECT {_TEXT} FROM flight_records"

FLIGHT_JSON_ROUND_TRIP_SQL = (
    "SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY source_line) - 1 AS position, "
    f"{_TEXT} FROM flight_records"
)

FLIGHT_FORMAT_ROUND_TRIP_SQL = (
    f"SELECT 'csv' AS format, {_TEXT} FROM flight_records UNION ALL SELECT 'json' AS format, {_TEXT} FROM flight_records"
)

_CLOCK_TEXT = (
    ", ".join(f"coalesce({c}, '') AS {c}" for c in FILE_COLUMNS)
    + ", source_file, CAST(source_line AS VARCHAR) AS source_line, strftime(delivered_at, '%Y-%m-%d %H:%M:%S') AS delivered_at"
)

FLIGHT_CLOCKS_DUAL_EXPORT_SQL = (
    f"SELECT 'csv' AS format, {_CLOCK_TEXT} FROM ({FLIGHT_CLOCKS_SQL}) "
    f"UNION ALL SELECT 'json' AS format, {_CLOCK_TEXT} FROM ({FLIGHT_CLOCKS_SQL})"
)

FLIGHT_JSON_BY_ORIGIN_SQL = (
    "SELECT ORIGIN_AIRPORT AS origin, row_number() OVER (PARTITION BY ORIGIN_AIRPORT ORDER BY source_file, source_line) - 1 "
    "AS position, source_file, CAST(source_line AS VARCHAR) AS source_line, DEPARTURE_TIME FROM ("
    + FLIGHT_TIMESTAMPS_SQL.replace("SELECT DAY_OF_WEEK,", "SELECT YEAR AS _y, MONTH AS _m, DAY_OF_WEEK,", 1)
    + ")"
)

FLIGHT_PARTITIONED_WRITE_SQL = (
    "SELECT * EXCLUDE (_y, _m), CAST(" + pint("_y") + " AS INTEGER) AS part_year, CAST(" + pint("_m")
    + " AS INTEGER) AS part_month FROM ("
    + FLIGHT_TIMESTAMPS_SQL.replace("SELECT DAY_OF_WEEK,", "SELECT YEAR AS _y, MONTH AS _m, DAY_OF_WEEK,", 1)
    + ")"
)
