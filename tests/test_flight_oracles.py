"""Flight jobs compared row for row with DuckDB statements over the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from timetidy.operators.clock_repair import repaired_clocks
from timetidy.plans import flights
from timetidy.plans import flights_sql as S

from .oracle import assert_same

CASES = [
    (flights.flight_timestamps, S.FLIGHT_TIMESTAMPS_SQL),
    (flights.flight_clocks, S.FLIGHT_CLOCKS_SQL),
    (flights.drop_date_columns, S.DROP_LEADING_COLUMNS_SQL),
    (flights.reversed_clocks, S.REVERSED_CLOCKS_SQL),
    (flights.clock_cell_flags, S.CLOCK_CELL_FLAGS_SQL),
    (flights.flight_date_parts, S.FLIGHT_DATE_PARTS_SQL),
    (flights.clock_value_minutes, S.CLOCK_VALUE_MINUTES_SQL),
    (flights.departure_timestamps, S.DEPARTURE_TIMESTAMPS_SQL),
    (flights.clock_value_formats, S.CLOCK_VALUE_FORMATS_SQL),
    (flights.clock_value_splits, S.CLOCK_VALUE_SPLITS_SQL),
    (flights.file_previews, S.FILE_PREVIEWS_SQL),
    (flights.flight_clock_validation, S.FLIGHT_CLOCK_VALIDATION_SQL),
    (flights.clock_shape_profile, S.CLOCK_SHAPE_PROFILE_SQL),
    (flights.invalid_flight_dates, S.INVALID_FLIGHT_DATES_SQL),
    (flights.flight_exact_duplicates, S.FLIGHT_EXACT_DUPLICATES_SQL),
    (flights.overnight_arrivals, S.OVERNIGHT_ARRIVALS_SQL),
    (flights.overnight_corrected_arrivals, S.OVERNIGHT_CORRECTED_ARRIVALS_SQL),
    (flights.flight_time_consistency, S.FLIGHT_TIME_CONSISTENCY_SQL),
    (flights.flight_clock_repair, S.FLIGHT_CLOCK_REPAIR_SQL),
    (flights.cancellation_consistency, S.CANCELLATION_CONSISTENCY_SQL),
    (flights.flight_latest_records, S.FLIGHT_LATEST_RECORDS_SQL),
    (flights.flight_revision_diffs, S.FLIGHT_REVISION_DIFFS_SQL),
    (flights.flight_sample, S.FLIGHT_SAMPLE_SQL),
    (flights.flight_file_audit, S.FLIGHT_FILE_AUDIT_SQL),
    (flights.delivery_lag, S.DELIVERY_LAG_SQL),
    (flights.flight_history, S.FLIGHT_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)


def test_repaired_rows_differ_only_in_agreed_clocks(spark):
    names = ["SCHEDULED_DEPARTURE", "DEPARTURE_DELAY", "DEPARTURE_TIME", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN",
             "ARRIVAL_TIME", "ARRIVAL_DELAY", "SCHEDULED_ARRIVAL", "REMARKS"]
    # Made-up rows: midnight on both sides, a repair by way of an unusable clock, a contradiction, and nothing to go by.
    rows = [
        ("2350", "10", None, "5", "0005", "2350", "10", "2400", "0", "x", "a"),
        ("0930", "-5", "?", "12", "", "1100", "", "", "99999999999999999999", None, None),
        ("0930", "0", "", "10", "1000", None, None, None, None, None, "c"),
    ]
    found = repaired_clocks(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))).collect()
    assert [tuple(r) for r in found] == [
        ("2350", "10", "2400", "5", "0005", "2350", "10", "2400", "0", "0000", "a"),
        ("0930", "-5", "0925", "12", "0937", "1100", "", "", "99999999999999999999", None, None),
        ("0930", "0", "", "10", "1000", None, None, None, None, None, "c"),
    ]
