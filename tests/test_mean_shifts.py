"""Lasting shifts in mean temperature, compared with trying every cut."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from timetidy.plans.mean_shifts import mean_shifts, sensor_mean_shifts

START, MARGIN = dt.datetime(2025, 1, 1), dt.timedelta(hours=6)
READINGS = "sensor_id bigint, ts timestamp_ntz, temp double"


def stretches(points):
    """The final stretches of one sensor's sorted (ts, temp) pairs."""
    sums = [(0, 0)]
    for _, temp in points:
        sums.append((sums[-1][0] + temp, sums[-1][1] + temp * temp))
    spread = lambda a, b: sums[b][1] - sums[a][1] - (sums[b][0] - sums[a][0]) ** 2 / (b - a)
    mean = lambda a, b: (sums[b][0] - sums[a][0]) / (b - a)
    cuts = [
        (spread(0, k) + spread(k, len(points)), k)
        for k in range(1, len(points))
        if points[k - 1][0] < points[k][0] and points[0][0] + MARGIN <= points[k][0] <= points[-1][0] - MARGIN
    ]
    if cuts and abs(mean(0, min(cuts)[1]) - mean(min(cuts)[1], len(points))) >= 1:
        k = min(cuts)[1]
        return stretches(points[:k]) + stretches(points[k:])
    return [(points[0][0], mean(0, len(points)))]


def expected(series):
    found = {}
    for sensor, points in series.items():
        parts = stretches(sorted(points))
        found |= {(sensor, b[0]): pytest.approx((a[1], b[1]), abs=1e-6) for a, b in zip(parts, parts[1:])}
    return found


def as_dict(df):
    rows = df.collect()
    found = {(r["sensor_id"], r["shift_at"]): (r["mean_before"], r["mean_after"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_shifts_equal_trying_every_cut(spark):
    draw, series = random.Random(3), {}
    for sensor, levels in enumerate([[20, 23, 20], [20], [18, 18.4], [15, 19, 24, 24, 17]]):
        times = [(START + dt.timedelta(minutes=draw.randrange(24 * 60 * len(levels)))) for _ in range(150 * len(levels))]
        series[sensor] = [(t, round(levels[(t - START).days] + draw.gauss(0, 0.5), 2)) for t in times]
    series[10] = [(START, 20.0)]
    series[11] = [(START, 10.0), (START + dt.timedelta(hours=11), 30.0)]
    series[12] = [(START, 10.0), (START + MARGIN, 30.0), (START + 2 * MARGIN, 30.0)]
    rows = [(sensor, t, temp) for sensor, points in series.items() for t, temp in points]
    found = as_dict(mean_shifts(spark.createDataFrame(rows, READINGS), block_seconds=3_600))
    assert found == expected(series) and (12, START + MARGIN) in found
    assert mean_shifts(spark.createDataFrame([], READINGS)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shifts_of_the_tables_equal_trying_every_cut(spark, data_root, scale):
    tables, series = os.path.join(data_root, scale), {}
    for sensor, t, temp in duckdb.sql(f"""
        SELECT sensor_id, ts, temp FROM (SELECT DISTINCT reading_id, sensor_id, ts, temp FROM '{tables}/temperature_readings.parquet')
        JOIN '{tables}/temperature_sensors.parquet' USING (sensor_id) WHERE encoding = 'absolute' AND temp BETWEEN lo_temp AND hi_temp
    """).fetchall():
        series.setdefault(sensor, []).append((t, temp))
    assert as_dict(sensor_mean_shifts(spark, tables)) == expected(series)
