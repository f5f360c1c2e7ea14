"""Telemetry jobs compared row for row with DuckDB statements over the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from timetidy.plans import temperature as T
from timetidy.plans import temperature_sql as S

from .oracle import assert_same

CASES = [
    (T.clamped_readings, S.CLAMPED_READINGS_SQL),
    (T.rounded_readings, S.ROUNDED_READINGS_SQL),
    (T.reading_draws, S.READING_DRAWS_SQL),
    (T.reading_timestamps_iso, S.READING_TIMESTAMPS_ISO_SQL),
    (T.sensor_grids, S.SENSOR_GRIDS_SQL),
    (T.sensor_uniform_starts, S.SENSOR_UNIFORM_STARTS_SQL),
    (T.site_sensor_agreement, S.SITE_SENSOR_AGREEMENT_SQL),
    (T.reading_delta_levels, S.READING_DELTA_LEVELS_SQL),
    (T.bounded_delta_levels, S.BOUNDED_DELTA_LEVELS_SQL),
    (T.temperature_from_deltas, S.TEMPERATURE_FROM_DELTAS_SQL),
    (T.reading_dedup, S.READING_DEDUP_SQL),
    (T.late_readings, S.LATE_READINGS_SQL),
    (T.out_of_range_readings, S.OUT_OF_RANGE_READINGS_SQL),
    (T.temperature_minute_stats, S.TEMPERATURE_MINUTE_STATS_SQL),
    (T.temperature_jump_flags, S.TEMPERATURE_JUMP_FLAGS_SQL),
    (T.reading_gaps, S.READING_GAPS_SQL),
    (T.reading_grid_fill, S.READING_GRID_FILL_SQL),
    (T.delta_seq_gaps, S.DELTA_SEQ_GAPS_SQL),
    (T.temperature_daily_summary, S.TEMPERATURE_DAILY_SUMMARY_SQL),
    (T.temperature_export_rows, S.TEMPERATURE_EXPORT_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_temperature_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)
