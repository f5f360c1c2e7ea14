"""Absolute readings as a stream: per-sensor one-minute statistics with a ten-minute allowance.

A reading counts when it arrives at most ten minutes after it was taken; later ones are set
aside and counted per sensor in a side output. Counted readings are de-duplicated by
(reading_id, ts) under a ten-minute watermark on ts, then aggregated per sensor and minute in
append mode: a minute is written once, when the watermark passes its end, and its state is
dropped. Because the stream arrives in received_at order, the watermark never overtakes a
counted reading, so the lateness rule alone decides what counts.

Rows with a NULL reading_id are heartbeats: they move event time forward (closing minutes on
an idle source) and are never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ALLOWANCE = "10 minutes"
ALLOWANCE_MICROS = 10 * 60 * 1_000_000


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(ts) -> F.Column:
    """A watermarkable TIMESTAMP for a TIMESTAMP_NTZ: its wall clock read as UTC (zone-free)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts))


def wall_clock(event) -> F.Column:
    """Back from :func:`event_time` to the TIMESTAMP_NTZ wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(event), _epoch())


def _lateness(df: DataFrame):
    return F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))


def start_reading_minute_streams(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    output_dir: str,
    late_counts_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the minute-statistics stream and the late-readings side stream."""
    source = (
        spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", files_per_batch).load(landing_dir)
        .select(*schema.fieldNames())
    )
    on_time = source.where(F.col("reading_id").isNull() | (_lateness(source) <= ALLOWANCE_MICROS))
    minutes = (
        on_time.withColumn("_event", event_time(F.col("ts")))
        .withWatermark("_event", ALLOWANCE)
        .dropDuplicates(["reading_id", "_event"])
        .where(F.col("reading_id").isNotNull())
        .groupBy("sensor_id", F.window("_event", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("temp").alias("n_temp"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.avg("temp").alias("avg_temp"),
        )
        .select(
            "sensor_id",
            wall_clock(F.col("w.start")).alias("minute_start"),
            "n_readings", "n_temp", "min_temp", "max_temp", "avg_temp",
        )
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q_minutes = (
        minutes.writeStream.format("parquet").outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/minutes")
        .trigger(**trigger)
        .start()
    )
    late = source.where(F.col("reading_id").isNotNull() & (_lateness(source) > ALLOWANCE_MICROS))
    late_counts = late.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("late_readings"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(late_counts_dir)

    q_late = (
        late_counts.writeStream.outputMode("complete")
        .foreachBatch(write_counts)
        .option("checkpointLocation", f"{checkpoint_dir}/late")
        .trigger(**trigger)
        .start()
    )
    return q_minutes, q_late


def heartbeat_row(spark: SparkSession, schema: T.StructType, at) -> DataFrame:
    """A single heartbeat row (NULL reading_id) taken and received at ``at``."""
    values = {f.name: None for f in schema.fields}
    values.update(ts=at, received_at=at)
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)
