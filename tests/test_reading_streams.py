"""Reading streams that stop and go on: nothing lost, nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from timetidy.streaming.reading_gaps import start_reading_gap_stream
from timetidy.streaming.readings import start_reading_minute_streams

START = dt.datetime(2025, 2, 25)
SCHEMA = "reading_id long, sensor_id long, ts timestamp_ntz, temp double, received_at timestamp_ntz"
ALLOWED = dt.timedelta(minutes=10)


def _readings():
    """Made-up readings of three sensors over two hours, one every 20 seconds, some lost or late."""
    draw, rows = random.Random(5), []
    for sensor in (1, 2, 3):
        for k in range(360):
            if draw.random() < 0.2 or 100 < k < 130:
                continue
            ts = START + dt.timedelta(seconds=20 * k, milliseconds=draw.choice([0, 0, 400]))
            late = draw.choice([1, 5, 200, 590, 601, 3000])
            rows += [(len(rows), sensor, ts, draw.choice([20.5, None]), ts + dt.timedelta(seconds=late))] * draw.choice([1, 1, 2])
    return sorted(rows, key=lambda r: (r[4], r[0]))


def _land(spark, rows, folder, name):
    """One file per call, written in order of arrival."""
    staged = folder / name
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(staged))
    (folder / "landing").mkdir(exist_ok=True)
    part = next(staged.glob("part-*"))
    at = 1_000_000_000 + 10 * len(list((folder / "landing").iterdir()))
    os.utime(part, (at, at))
    part.rename(folder / "landing" / f"{name}.parquet")


@pytest.mark.parametrize("batches", [2, 7])
def test_gaps_and_minutes_after_a_restart(spark, tmp_path, batches):
    rows = _readings()
    silent = 4
    sensors = spark.createDataFrame(
        [(i, "absolute", START, START + dt.timedelta(hours=2), 20) for i in (1, 2, 3, silent)] + [(9, "delta", START, START + dt.timedelta(hours=2), 20)],
        "sensor_id long, encoding string, active_from timestamp_ntz, active_until timestamp_ntz, step_seconds int",
    )
    end = START + dt.timedelta(days=1)
    schema = spark.createDataFrame([], SCHEMA).schema
    path = lambda name: str(tmp_path / name)
    cuts = [len(rows) * k // batches for k in range(batches + 1)]
    pieces = [rows[a:b] for a, b in zip(cuts, cuts[1:])] + [[(None, i, end, None, end) for i in (1, 2, 3, silent)]]
    for half in (pieces[: batches // 2], pieces[batches // 2 :]):
        for piece in half:
            _land(spark, piece, tmp_path, f"{piece[0][0]}-{piece[0][4]:%d%H%M%S}")
        queries = [
            start_reading_gap_stream(spark, path("landing"), schema, sensors, path("gaps"), path("gap-state")),
            *start_reading_minute_streams(spark, path("landing"), schema, path("minutes"), path("late"), path("minute-state")),
        ]
        for q in queries:
            q.awaitTermination()

    present, minutes, late = defaultdict(set), defaultdict(set), defaultdict(int)
    for reading, sensor, ts, _, received in rows:
        if received - ts > ALLOWED:
            late[sensor] += 1
            continue
        present[sensor].add((ts.replace(microsecond=0) - START) // dt.timedelta(seconds=20))
        minutes[sensor, ts.replace(second=0, microsecond=0)].add(reading)
    gaps = []
    for sensor in (1, 2, 3, silent):
        ends = [-1, *sorted(present[sensor]), 360]
        gaps += [(sensor, START + dt.timedelta(seconds=20 * (a + 1)), START + dt.timedelta(seconds=20 * b), b - a - 1) for a, b in zip(ends, ends[1:]) if b - a > 1]
    assert sorted(map(tuple, spark.read.parquet(path("gaps")).collect())) == sorted(gaps)
    found = spark.read.parquet(path("minutes")).select("sensor_id", "minute_start", "n_readings").collect()
    assert sorted(map(tuple, found)) == sorted((*k, len(v)) for k, v in minutes.items())
    assert dict(map(tuple, spark.read.parquet(path("late")).collect())) == dict(late)
