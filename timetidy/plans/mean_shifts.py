"""Lasting shifts in a sensor's mean temperature, such as failing cooling or a moved sensor.

A sensor's readings are cut where two means describe them best, and each part is cut again until
the means of its best cut lie close together. Sums of all earlier readings are kept beside every
time, so that a cut is judged from one row, and a long series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.series import running_sum, time_block
from ..sources.tables import new_output_dir, read_table

UNITS_PER_DEGREE = 1_000_000  # whole units add up alike in every order
STRETCH = ["sensor_id", "start_at", "end_at"]


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that no later round repeats its work."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mean_shifts(readings: DataFrame, least_hours: int = 6, least_shift: float = 1.0, block_seconds: int = 86_400) -> DataFrame:
    """Times at which the mean of ``readings`` (sensor_id, ts, temp; none null) shifts lastingly.

    A cut stays ``least_hours`` away from both ends of its stretch and leaves the smallest sum of
    squared differences from the two means; of equal cuts the earliest counts. It stands if the
    means differ by ``least_shift`` or more. Returns sensor_id, shift_at, and the means of the
    stretches before and after. Sensors without a shift, and an empty table, give no rows.
    """
    points = readings.groupBy("sensor_id", "ts").agg(
        F.count("*").alias("n"), F.sum(F.round(F.col("temp") * UNITS_PER_DEGREE).cast("bigint")).alias("total")
    )
    for value in ("n", "total"):
        points = running_sum(points, ["sensor_id"], "ts", time_block("ts", block_seconds), value, f"{value}_before", inclusive=False)
    points = _kept(points, "reading-sums")

    open_ones = points.groupBy("sensor_id").agg(F.min("ts").alias("start_at")).withColumn("end_at", F.lit(None).cast(points.schema["ts"].dataType))
    final = None
    while True:
        within = (F.col("ts") >= F.col("start_at")) & (F.col("end_at").isNull() | (F.col("ts") < F.col("end_at")))
        whole = points.join(open_ones, "sensor_id").where(within).groupBy(*STRETCH).agg(
            F.max("ts").alias("last_at"), F.sum("n").alias("all_n"), F.sum("total").alias("all_total"),
            F.min("n_before").alias("base_n"), F.min_by("total_before", "ts").alias("base_total"),
        )
        whole = _kept(whole, "stretches")
        margin = F.make_dt_interval(hours=F.lit(least_hours))
        left_n, left_total = F.col("n_before") - F.col("base_n"), F.col("total_before") - F.col("base_total")
        before, after = left_total / left_n, (F.col("all_total") - left_total) / (F.col("all_n") - left_n)
        gain = (after - before) * (after - before) * left_n * (F.col("all_n") - left_n)
        best = (
            points.join(whole, "sensor_id")
            .where(within & (F.col("ts") >= F.col("start_at") + margin) & (F.col("ts") <= F.col("last_at") - margin) & (left_n > 0))
            .groupBy("sensor_id", "start_at")
            .agg(F.min(F.struct((-gain).alias("loss"), F.col("ts").alias("cut_at"), F.abs(after - before).alias("shift"))).alias("best"))
            .where(F.col("best.shift") >= least_shift * UNITS_PER_DEGREE)
            .select("sensor_id", "start_at", "best.cut_at")
        )
        judged = _kept(whole.join(best, ["sensor_id", "start_at"], "left"), "judged-stretches")
        done = judged.where("cut_at IS NULL").select("sensor_id", "start_at", (F.col("all_total") / F.col("all_n") / UNITS_PER_DEGREE).alias("mean"))
        final = done if final is None else final.unionByName(done)
        cut = judged.where("cut_at IS NOT NULL")
        if cut.isEmpty():
            break
        open_ones = cut.select("sensor_id", "start_at", F.col("cut_at").alias("end_at")).unionByName(
            cut.select("sensor_id", F.col("cut_at").alias("start_at"), "end_at")
        )
    earlier = F.lag("mean").over(Window.partitionBy("sensor_id").orderBy("start_at"))
    return final.withColumn("mean_before", earlier).where("mean_before IS NOT NULL").select(
        "sensor_id", F.col("start_at").alias("shift_at"), "mean_before", F.col("mean").alias("mean_after")
    )


def sensor_mean_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting shifts of every absolute sensor, from its distinct readings inside its range."""
    sensors = read_table(spark, tables_dir, "temperature_sensors").where("encoding = 'absolute'").select("sensor_id", "lo_temp", "hi_temp")
    readings = read_table(spark, tables_dir, "temperature_readings").select("reading_id", "sensor_id", "ts", "temp")
    return mean_shifts(readings.join(sensors, "sensor_id").where("temp BETWEEN lo_temp AND hi_temp").select(*readings.columns).distinct())
