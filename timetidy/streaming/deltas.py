"""Delta messages as a stream: each delta sensor's clamped running temperature, kept current.

State lives in three tables under ``state_dir``, all keyed by sensor and *segment* (a run of
``SEGMENT`` consecutive sequence numbers):

- ``messages``: every message received, partitioned by (sensor_id, segment). A batch appends
  its rows; a replayed batch appends exact copies, which change nothing because the latest
  copy per (sensor_id, seq) is chosen by received_at and then delta.
- ``levels``: the rebuilt series, partitioned by (sensor_id, segment).
- ``ends``: one row per (sensor_id, segment): the state after the segment's last row,
  partitioned by both and replaced together with the segment's levels, so it holds one row
  per segment however long the stream runs.

A micro-batch rebuilds, for each sensor it touches, only the segments from the earliest one it
touches onwards: their start is the recorded end state of the sensor's previous segment (or
the sensor's start), the rebuild is the blocked bounded running sum, and the rebuilt
partitions replace the old ones (dynamic partition overwrite). Rows come together by segment before
they are written, so a batch adds one file to each segment, however many tasks it has. A message arriving after later
sequence numbers therefore revises every level after it, a resent message changes nothing,
and the work per batch is bounded by how far back messages arrive, not by a sensor's history.
Joins on the partition columns let Spark prune the partitions a batch does not need.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.numeric import hash_unit
from ..operators.series import bounded_running_sum
from ..plans.temperature import START_SEED

SEGMENT = 65_536

MESSAGES_SCHEMA = "seq bigint, ts timestamp_ntz, delta double, received_at timestamp_ntz, sensor_id bigint, segment bigint"
LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temp", T.DecimalType(10, 2)),
        T.StructField("_level", T.LongType()),
        T.StructField("_d", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("segment", T.LongType()),
    ]
)
ENDS_SCHEMA = "batch bigint, end_state bigint, sensor_id bigint, segment bigint"


def sensor_parameters(sensors: DataFrame) -> DataFrame:
    """Start and bounds of each delta sensor, in integer hundredths."""
    s = sensors.where(F.col("encoding") == "delta")
    drawn = F.bround(F.col("lo_temp") + (F.col("hi_temp") - F.col("lo_temp")) * hash_unit("sensor_id", START_SEED), 2)
    start = F.coalesce(F.col("initial_temp"), drawn)
    return s.select(
        "sensor_id",
        F.round(start * 100).cast("bigint").alias("_x0"),
        F.round(F.col("lo_temp") * 100).cast("bigint").alias("_lo"),
        F.round(F.col("hi_temp") * 100).cast("bigint").alias("_hi"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest_ends(spark: SparkSession, ends_dir: str) -> DataFrame:
    ends = spark.read.schema(ENDS_SCHEMA).parquet(ends_dir)
    return ends.groupBy("sensor_id", "segment").agg(F.max_by("end_state", "batch").alias("end_state"))


def rebuild_from(spark: SparkSession, state_dir: str, touched: DataFrame, batch_id: int) -> None:
    """Rebuild the levels of each touched sensor from its first touched segment onwards.

    ``touched`` holds (sensor_id, first_segment, last_segment, _x0, _lo, _hi), one row per
    sensor, with last_segment the sensor's highest segment so far.
    """
    messages_dir, levels_dir, ends_dir = (f"{state_dir}/{n}" for n in ("messages", "levels", "ends"))
    touched = F.broadcast(touched)
    if _exists(spark, ends_dir):
        before = _latest_ends(spark, ends_dir).join(touched, "sensor_id").where(F.col("segment") < F.col("first_segment"))
        prior = before.groupBy("sensor_id").agg(F.max_by("end_state", "segment").alias("_prior"))
        starts = touched.join(prior, "sensor_id", "left").withColumn("_start", F.coalesce("_prior", "_x0"))
    else:
        starts = touched.withColumn("_start", F.col("_x0"))
    wanted = starts.select(
        "sensor_id", "_start", "_lo", "_hi",
        F.explode(F.sequence("first_segment", "last_segment")).alias("segment"),
    )
    stored = spark.read.schema(MESSAGES_SCHEMA).parquet(messages_dir)
    mine = stored.join(F.broadcast(wanted.select("sensor_id", "segment")), ["sensor_id", "segment"])
    latest = mine.groupBy("sensor_id", "seq").agg(
        F.max_by(F.struct("ts", "delta"), F.struct("received_at", "delta")).alias("_w")
    ).select("sensor_id", "seq", "_w.ts", "_w.delta")
    params = starts.select("sensor_id", "_start", "_lo", "_hi")
    rows = latest.join(F.broadcast(params), "sensor_id").withColumn(
        "step", F.coalesce(F.round(F.col("delta") * 100).cast("bigint"), F.lit(0))
    )
    levels = bounded_running_sum(rows, ["sensor_id"], "seq", "step", "_start", "_lo", "_hi", out="_level", carry=["ts", "step"])
    levels = levels.join(F.broadcast(params.select("sensor_id", "_lo", "_hi")), "sensor_id").select(
        "seq", "ts",
        (F.col("_level").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("temp"),
        "_level", F.col("step").alias("_d"), "sensor_id",
        F.floor(F.col("seq") / SEGMENT).cast("bigint").alias("segment"),
        F.least("_hi", F.greatest("_lo", F.col("_level") + F.col("step"))).alias("_after"),
    ).repartition("sensor_id", "segment").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            levels.drop("_after").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sensor_id", "segment")
            .parquet(levels_dir)
        )
        ends = levels.groupBy("sensor_id", "segment").agg(F.max_by("_after", "seq").alias("end_state"))
        (
            ends.select(F.lit(batch_id).cast("bigint").alias("batch"), "end_state", "sensor_id", "segment")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sensor_id", "segment")
            .parquet(ends_dir)
        )
    finally:
        levels.unpersist()


def start_delta_level_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    sensors: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream. ``sensors`` is the static sensor table (one row per sensor)."""
    params = sensor_parameters(sensors).persist(StorageLevel.MEMORY_AND_DISK)
    messages_dir, ends_dir = f"{state_dir}/messages", f"{state_dir}/ends"
    stream = (
        spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", files_per_batch).load(landing_dir)
        .select(*schema.fieldNames())
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select(
            "sensor_id", "seq", "ts", "delta", "received_at",
            F.floor(F.col("seq") / SEGMENT).cast("bigint").alias("segment"),
        ).repartition("sensor_id", "segment").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept.write.mode("append").partitionBy("sensor_id", "segment").parquet(messages_dir)
            span = kept.groupBy("sensor_id").agg(F.min("segment").alias("first_segment"), F.max("segment").alias("_top"))
            if _exists(spark, ends_dir):
                known = _latest_ends(spark, ends_dir).groupBy("sensor_id").agg(F.max("segment").alias("_known"))
                span = span.join(known, "sensor_id", "left")
            else:
                span = span.withColumn("_known", F.lit(None).cast("bigint"))
            touched = span.select(
                "sensor_id", "first_segment", F.greatest("_top", F.coalesce("_known", "_top")).alias("last_segment")
            ).join(F.broadcast(params), "sensor_id")
            rebuild_from(spark, state_dir, touched, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_levels(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current levels table: (sensor_id, seq, ts, temp)."""
    return spark.read.schema(LEVELS_SCHEMA).parquet(f"{state_dir}/levels").select("sensor_id", "seq", "ts", "temp")
