"""How many files the delta stream keeps."""

from __future__ import annotations

import glob
from collections import Counter
from os.path import dirname

from timetidy.streaming.deltas import start_delta_level_stream


def test_a_batch_adds_one_file_to_each_segment(spark, tmp_path):
    at = "timestamp_ntz'2025-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS"
    deltas = spark.range(0, 4000, 1, 8).selectExpr("id % 2 AS sensor_id", "id AS seq", f"{at} ts", "0.1D AS delta", f"{at} received_at")
    deltas.write.parquet(str(tmp_path / "landing"))
    sensors = spark.createDataFrame(
        [(k, "delta", 20.0, 10.0, 30.0) for k in (0, 1)],
        "sensor_id long, encoding string, initial_temp double, lo_temp double, hi_temp double",
    )
    state = str(tmp_path / "state")
    start_delta_level_stream(
        spark, str(tmp_path / "landing"), deltas.schema, sensors, state, str(tmp_path / "checkpoint"), files_per_batch=8
    ).awaitTermination()
    for table in ("messages", "levels"):
        files = glob.glob(f"{state}/{table}/*/*/*.parquet")
        assert list(Counter(map(dirname, files)).values()) == [1, 1]
