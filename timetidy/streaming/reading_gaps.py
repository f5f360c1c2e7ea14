"""Gaps in the reporting of absolute sensors, found while their readings stream in.

A reading counts when it arrives at most ten minutes after it was taken. As the stream comes in order
of arrival, no reading older than that can follow: the watermark on the arrival time, ten minutes
back, divides a sensor's grid into points that are settled and points that may still be filled. Per
sensor the state holds the end of the last settled run of readings and the points seen beyond the
watermark, which are those of a few minutes. A gap is written once, when its last point is settled
and its end is known; a timer does this for sensors that have fallen silent.

Rows with a NULL reading_id are heartbeats: they are never counted, but move time forward. A sensor
that has not reported at all is known from its first heartbeat on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.series import grid_position, grid_size
from .readings import ALLOWANCE, ALLOWANCE_MICROS, event_time, wall_clock

SECOND_MS = 1000


def settled_gaps(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The runs of absent grid points that one sensor's readings can no longer fill.

    ``key`` is (sensor_id, start in milliseconds, step in seconds, number of grid points).
    """
    sensor_id, start, step, points = key
    begin, waiting = state.get if state.exists else (0, b"")
    seen = np.unique(np.concatenate([np.frombuffer(waiting, np.int64), *(f["k"].dropna().to_numpy(np.int64) for f in frames)]))
    seen = seen[seen >= begin]
    # A reading belongs to the grid point of its whole second, so that second must have passed too.
    passed = (state.getCurrentWatermarkMs() - start - SECOND_MS) // (step * SECOND_MS) + 1
    passed = min(max(passed, 0), points)
    settled = np.concatenate([[begin - 1], seen[seen < passed]])
    if passed == points:
        settled = np.append(settled, points)
    seen = seen[seen >= passed]
    begin = int(settled[-1]) + 1
    state.update((begin, seen.tobytes()))
    if passed < points:
        state.setTimeoutTimestamp(int(start + (seen[0] if len(seen) else points - 1) * step * SECOND_MS + SECOND_MS))
    gaps = np.flatnonzero(np.diff(settled) > 1)
    if len(gaps):
        yield pd.DataFrame({"sensor_id": sensor_id, "start": start, "step": step, "first": settled[gaps] + 1, "next": settled[gaps + 1]})


def start_reading_gap_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    sensors: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; gaps are appended to ``output_dir``: sensor_id, gap_start, gap_end, missing_points."""
    windows = sensors.where(F.col("encoding") == "absolute").select(
        "sensor_id", "active_from", F.col("step_seconds").cast("long").alias("step_seconds"),
        grid_size(F.col("active_from"), F.col("active_until"), F.col("step_seconds")).alias("points"),
    ).where("points > 0")
    source = (
        spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", files_per_batch).load(landing_dir)
        .select("reading_id", "sensor_id", "ts", "received_at")
        .withColumn("arrived", event_time(F.col("received_at"))).withWatermark("arrived", ALLOWANCE)
    )
    heartbeat = F.col("reading_id").isNull()
    in_time = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) <= ALLOWANCE_MICROS
    k = F.when(~heartbeat, grid_position(F.col("ts")))
    placed = (
        source.where(heartbeat | in_time).join(windows, "sensor_id")
        .select("sensor_id", F.unix_millis(event_time(F.col("active_from"))).alias("start"), "step_seconds", "points", k.alias("k"), "arrived", heartbeat.alias("heartbeat"))
        .where(F.col("heartbeat") | F.col("k").between(F.lit(0), F.col("points") - 1))
    )
    gaps = placed.groupBy("sensor_id", "start", "step_seconds", "points").applyInPandasWithState(
        settled_gaps, "sensor_id long, start long, step long, first long, next long", "begin long, waiting binary",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    at = lambda point: wall_clock(F.timestamp_millis(F.col("start") + F.col(point) * F.col("step") * SECOND_MS))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        gaps.select("sensor_id", at("first").alias("gap_start"), at("next").alias("gap_end"), (F.col("next") - F.col("first")).alias("missing_points"))
        .writeStream.format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
