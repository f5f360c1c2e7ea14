"""Telemetry jobs over ``temperature_sensors``, ``temperature_readings`` and ``temperature_deltas``.

Absolute sensors report readings; delta sensors report changes from which the temperature is
rebuilt as a clamped running total. Readings may be resent, repeated, late, off-grid or out of
range; every job below states which readings it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import iso_timestamp, truncate_timestamp
from ..functions.numeric import clamp, hash_unit, round_half_even, uniform_column
from ..operators.series import (
    DEFAULT_BLOCK,
    SCAN_BLOCK,
    bounded_running_sum,
    forward_fill,
    grid_position,
    grid_size,
    missing_runs,
    previous_row,
    time_block,
    time_grid,
)
from ..sources.tables import read_table, spread_rows

START_SEED = 42


def _sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_sensors")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_readings")


def _deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_deltas")


def _sensor_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sensor_id, lo_temp, hi_temp), broadcast when its size is checked to be small."""
    return _sensors(spark, tables_dir).select("sensor_id", "lo_temp", "hi_temp")


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading_id (resends and exact repeats carry the same values)."""
    r = _readings(spark, tables_dir)
    return r.groupBy("reading_id").agg(
        F.min("sensor_id").alias("sensor_id"),
        F.min("ts").alias("ts"),
        F.min("temp").alias("temp"),
    )


def good_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with a non-null temp inside their sensor's [lo_temp, hi_temp]."""
    r = distinct_readings(spark, tables_dir).join(_sensor_bounds(spark, tables_dir), "sensor_id")
    return r.where(F.col("temp").isNotNull() & F.col("temp").between(F.col("lo_temp"), F.col("hi_temp")))


def clamped_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its temperature held inside its sensor's physical range."""
    r = _readings(spark, tables_dir).join(_sensor_bounds(spark, tables_dir), "sensor_id")
    return r.select("reading_id", "sensor_id", "temp", clamp("temp", F.col("lo_temp"), F.col("hi_temp")).alias("clamped"))


def rounded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's temperature rounded to one decimal, ties to even."""
    r = _readings(spark, tables_dir)
    return r.select("reading_id", "temp", round_half_even("temp", 1).alias("rounded"))


def reading_draws(spark: SparkSession, tables_dir: str, lo: float = -2.0, hi: float = 2.0, seed: int = START_SEED) -> DataFrame:
    """A reproducible uniform draw in [lo, hi) per distinct reading_id."""
    ids = _readings(spark, tables_dir).select("reading_id").distinct()
    return ids.select("reading_id", uniform_column("reading_id", lo, hi, seed).alias("u"))


def reading_timestamps_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's ts as ISO text, with 'T' and with a space between date and time."""
    r = _readings(spark, tables_dir)
    return r.select("reading_id", iso_timestamp("ts", "T").alias("ts_iso"), iso_timestamp("ts", " ").alias("ts_space"))


def sensor_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's reporting grid: (sensor_id, k, t = active_from + k * step_seconds) before active_until."""
    return time_grid(_sensors(spark, tables_dir), ["sensor_id"], "active_from", "active_until", "step_seconds")


def sensor_uniform_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's start temperature: its configured one, or a reproducible draw within range."""
    return _start_temperatures(_sensors(spark, tables_dir))


def _start_temperatures(s: DataFrame) -> DataFrame:
    drawn = F.bround(F.col("lo_temp") + (F.col("hi_temp") - F.col("lo_temp")) * hash_unit("sensor_id", START_SEED), 2)
    return s.select(
        "sensor_id",
        F.coalesce(F.col("initial_temp"), drawn).alias("start_temp"),
        F.col("initial_temp").isNull().alias("drawn"),
    )


def latest_deltas(d: DataFrame) -> DataFrame:
    """One row per (sensor_id, seq): the delta of the latest received copy (larger delta on a tie)."""
    win = F.max_by(F.struct("ts", "delta"), F.struct("received_at", "delta"))
    return d.groupBy("sensor_id", "seq").agg(win.alias("_w")).select("sensor_id", "seq", "_w.ts", "_w.delta")


def _hundredths(c: Column) -> Column:
    return F.round(c * 100).cast("bigint")


def bounded_delta_levels(spark: SparkSession, tables_dir: str, start: int = 2000, lo: int = 1500, hi: int = 2500) -> DataFrame:
    """Running total of each sensor's deltas (in hundredths), clamped to [lo, hi] after every step."""
    d = latest_deltas(_deltas(spark, tables_dir))
    step = F.coalesce(_hundredths(F.col("delta")), F.lit(0))
    return bounded_running_sum(d, ["sensor_id"], "seq", step, start, lo, hi, out="level")


def temperature_from_deltas(spark: SparkSession, tables_dir: str, block_size: int = SCAN_BLOCK) -> DataFrame:
    """Each delta sensor's temperature rebuilt from its changes, held inside its range after every step."""
    return rebuilt_temperatures(_deltas(spark, tables_dir), _sensors(spark, tables_dir), block_size)


def rebuilt_temperatures(deltas: DataFrame, sensors: DataFrame, block_size: int = SCAN_BLOCK) -> DataFrame:
    """The temperatures (sensor_id, seq, ts, temp) that the delta sensors among ``sensors`` went through.

    Arithmetic runs on integer hundredths, so it is exact; the start is the configured
    ``initial_temp`` or a reproducible draw (see :func:`sensor_uniform_starts`).
    """
    sensors = sensors.where(F.col("encoding") == "delta").join(_start_temperatures(sensors), "sensor_id")
    sensors = sensors.select(
        "sensor_id",
        _hundredths(F.col("start_temp")).alias("_x0"),
        _hundredths(F.col("lo_temp")).alias("_lo"),
        _hundredths(F.col("hi_temp")).alias("_hi"),
    )
    d = latest_deltas(deltas).join(sensors, "sensor_id")
    step = F.coalesce(_hundredths(F.col("delta")), F.lit(0))
    levels = bounded_running_sum(
        d, ["sensor_id"], "seq", step, "_x0", "_lo", "_hi", out="_level", carry=["ts"], block_size=block_size
    )
    return levels.select("sensor_id", "seq", "ts", (F.col("_level").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("temp"))


def _site_readings(spark: SparkSession, tables_dir: str, sensors: DataFrame) -> DataFrame:
    """Readings of the sites' absolute sensors within their range; resent ones count once."""
    return (
        read_table(spark, tables_dir, "site_readings")
        .select("reading_id", "sensor_id", "ts", "temp").distinct()
        .join(sensors.where(F.col("encoding") == "absolute").select("sensor_id", "site_id", "lo_temp", "hi_temp"), "sensor_id")
        .where(F.col("temp").between(F.col("lo_temp"), F.col("hi_temp")))
    )


def reading_delta_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each absolute reading beside the temperature that its site's delta sensors held at that moment.

    Readings and levels of a delta sensor are put in one order of time, in which every reading takes
    the last level before it. This is done in blocks of an hour, so that a busy sensor spreads over
    many tasks, and a level holds across blocks without messages.
    """
    sensors = read_table(spark, tables_dir, "site_sensors")
    levels = rebuilt_temperatures(read_table(spark, tables_dir, "site_deltas"), sensors)
    holders = sensors.where(F.col("encoding") == "delta").select("site_id", F.col("sensor_id").alias("delta_sensor_id"), "active_from", "active_until")
    asked = _site_readings(spark, tables_dir, sensors).join(holders, "site_id").where(
        (F.col("active_from") <= F.col("ts")) & (F.col("ts") < F.col("active_until"))
    ).select("delta_sensor_id", "ts", F.struct("reading_id", "sensor_id", "temp").alias("reading"))
    known = levels.select(
        F.col("sensor_id").alias("delta_sensor_id"), "ts", F.struct(F.col("ts").alias("level_ts"), F.col("temp").alias("level")).alias("held"), "seq"
    )
    # A level comes before a reading of the same moment; among readings the order doesn't matter.
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("place", F.struct("ts", F.col("seq").isNull().alias("asks"), "seq"))
    filled = forward_fill(both, ["delta_sensor_id"], "place", time_block("ts"), "held", "last_held")
    return filled.where("reading IS NOT NULL AND last_held IS NOT NULL").select(
        "reading.reading_id", "reading.sensor_id", "ts", "reading.temp", "delta_sensor_id", "last_held.level_ts", "last_held.level"
    )


def site_sensor_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and minute, rebuilt delta temperatures against absolute readings, to find drift.

    Resent readings count once, null and out-of-range ones not at all. Means are taken over exact
    decimals and rounded half-even to three places before they are compared.
    """
    sensors = read_table(spark, tables_dir, "site_sensors")
    levels = rebuilt_temperatures(read_table(spark, tables_dir, "site_deltas"), sensors)
    readings = _site_readings(spark, tables_dir, sensors)

    def minute_means(rows: DataFrame, name: str) -> DataFrame:
        mean = F.sum(F.col("temp").cast("decimal(10,2)")) / F.count(F.lit(1)).cast("decimal(18,0)")
        sited = rows.select("sensor_id", "ts", "temp").join(sensors.select("sensor_id", "site_id"), "sensor_id")
        return sited.groupBy("site_id", truncate_timestamp("ts", 60).alias("minute_start")).agg(
            F.bround(mean, 3).cast("decimal(10,3)").alias(name)
        )

    both = minute_means(levels, "delta_temp").join(minute_means(readings, "absolute_temp"), ["site_id", "minute_start"])
    difference = (F.col("delta_temp") - F.col("absolute_temp")).cast("decimal(10,3)")
    return both.select("site_id", "minute_start", "delta_temp", "absolute_temp", difference.alias("difference"))


def temperature_walk_laws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rebuilt delta sensor: rows, range of temperatures, largest step, and whether laws hold."""
    rebuilt = temperature_from_deltas(spark, tables_dir)
    stepped = previous_row(rebuilt, ["sensor_id"], ["seq"], F.floor(F.col("seq") / DEFAULT_BLOCK), ["temp"])
    bounds = _sensors(spark, tables_dir).select("sensor_id", "lo_temp", "hi_temp")
    per = stepped.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.coalesce(F.max(F.abs(F.col("temp") - F.col("prev_temp"))), F.lit(0)).cast("decimal(10,2)").alias("max_step"),
    )
    out = per.join(bounds, "sensor_id")
    return out.select(
        "sensor_id",
        "n_rows",
        "min_temp",
        "max_temp",
        "max_step",
        ((F.col("min_temp") >= F.col("lo_temp")) & (F.col("max_temp") <= F.col("hi_temp"))).alias("in_range"),
        (F.col("max_step") <= 2).alias("steps_ok"),
    )


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading taken: its values, when it first arrived, and how many copies arrived."""
    r = _readings(spark, tables_dir)
    return r.groupBy("reading_id").agg(
        F.min("sensor_id").alias("sensor_id"),
        F.min("ts").alias("ts"),
        F.min("temp").alias("temp"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def late_readings(spark: SparkSession, tables_dir: str, allowance_minutes: int = 10) -> DataFrame:
    """Readings that arrived more than ``allowance_minutes`` after they were taken, and by how much."""
    r = _readings(spark, tables_dir)
    late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return r.where(late > allowance_minutes * 60 * 1_000_000).select(
        "reading_id", "sensor_id", "ts", "received_at",
        F.floor(late / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings outside their sensor's physical range, such as error codes."""
    r = distinct_readings(spark, tables_dir).join(_sensor_bounds(spark, tables_dir), "sensor_id")
    bad = F.col("temp").isNotNull() & ((F.col("temp") < F.col("lo_temp")) | (F.col("temp") > F.col("hi_temp")))
    return r.where(bad).select("reading_id", "sensor_id", "ts", "temp", "lo_temp", "hi_temp")


def temperature_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and minute: count, minimum, maximum and mean of good distinct readings."""
    g = good_readings(spark, tables_dir)
    return g.groupBy("sensor_id", truncate_timestamp("ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
    )


def temperature_jump_flags(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Good readings differing from the sensor's previous good reading by more than ``threshold``."""
    g = good_readings(spark, tables_dir).select("sensor_id", "reading_id", "ts", "temp")
    stepped = previous_row(g, ["sensor_id"], ["ts", "reading_id"], time_block("ts"), ["ts", "temp"])
    diff = F.abs(F.col("temp").cast("decimal(12,2)") - F.col("prev_temp").cast("decimal(12,2)"))
    return stepped.where(F.col("prev_temp").isNotNull() & (diff > F.lit(threshold))).select(
        "sensor_id", "reading_id", "ts", "prev_ts", "temp", "prev_temp"
    )


def _absolute_sensor_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sensors(spark, tables_dir).where(F.col("encoding") == "absolute")
    return s.select(
        "sensor_id", "active_from", "active_until", "step_seconds", "lo_temp", "hi_temp",
        grid_size(F.col("active_from"), F.col("active_until"), F.col("step_seconds")).alias("n"),
    )


def _present_points(spark: SparkSession, tables_dir: str, windows: DataFrame) -> DataFrame:
    # Placing readings on the grid is row-heavy work; spread a single-split input first.
    r = spread_rows(_readings(spark, tables_dir)).select("sensor_id", "ts", "temp", "received_at", "reading_id")
    r = r.join(windows, "sensor_id")
    return r.select("*", grid_position(F.col("ts")).alias("k")).where(
        F.col("k").isNotNull() & (F.col("k") >= 0) & (F.col("k") < F.col("n"))
    )


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing points in each absolute sensor's reporting grid."""
    windows = _absolute_sensor_windows(spark, tables_dir)
    present = _present_points(spark, tables_dir, windows).select("sensor_id", "k")
    runs = missing_runs(present, windows.select("sensor_id", "n"), ["sensor_id"])
    runs = runs.join(windows.select("sensor_id", "active_from", "step_seconds"), "sensor_id")
    return runs.select(
        "sensor_id",
        F.timestamp_add("SECOND", F.col("first") * F.col("step_seconds"), F.col("active_from")).alias("gap_start"),
        F.timestamp_add("SECOND", (F.col("last") + 1) * F.col("step_seconds"), F.col("active_from")).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("missing_points"),
    )


def reading_grid_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each absolute sensor's grid with a temperature per point, the last good value carried forward."""
    windows = _absolute_sensor_windows(spark, tables_dir)
    good = _present_points(spark, tables_dir, windows).where(
        F.col("temp").isNotNull() & F.col("temp").between(F.col("lo_temp"), F.col("hi_temp"))
    )
    best = good.groupBy("sensor_id", "k").agg(
        F.max_by("temp", F.struct("received_at", "reading_id")).alias("_temp")
    )
    grid = time_grid(windows, ["sensor_id"], "active_from", "active_until", "step_seconds")
    points = grid.join(best, ["sensor_id", "k"], "left")
    filled = forward_fill(points, ["sensor_id"], "k", F.floor(F.col("k") / DEFAULT_BLOCK), "_temp", "temp")
    return filled.select("sensor_id", "t", "temp", F.col("_temp").isNull().alias("filled"))


def delta_seq_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of sequence numbers each delta sensor never delivered (lost messages)."""
    s = _sensors(spark, tables_dir).where(F.col("encoding") == "delta")
    expected = s.select(
        "sensor_id", "active_from", "step_seconds",
        F.floor(
            F.timestamp_diff("MICROSECOND", F.col("active_from"), F.col("active_until"))
            / (F.col("step_seconds").cast("bigint") * 1_000_000)
        ).cast("bigint").alias("n"),
    )
    present = _deltas(spark, tables_dir).select("sensor_id", F.col("seq").alias("k"))
    runs = missing_runs(present, expected.select("sensor_id", "n"), ["sensor_id"])
    runs = runs.join(expected, "sensor_id")
    return runs.select(
        "sensor_id",
        F.col("first").alias("first_seq"),
        F.col("last").alias("last_seq"),
        (F.col("last") - F.col("first") + 1).alias("missing"),
        F.timestamp_add("SECOND", F.col("first") * F.col("step_seconds"), F.col("active_from")).alias("from_ts"),
    )


def temperature_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per absolute sensor and day: good-reading statistics and the share of grid points present."""
    windows = _absolute_sensor_windows(spark, tables_dir)
    # Grid points per day, counted arithmetically from the window (no grid is materialised).
    last_t = F.timestamp_add("SECOND", (F.col("n") - 1) * F.col("step_seconds"), F.col("active_from"))
    days = windows.where(F.col("n") > 0).select(
        "sensor_id", "active_from", "step_seconds", "n",
        F.explode(F.sequence(F.to_date("active_from"), F.to_date(last_t))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    step_us = F.col("step_seconds").cast("bigint") * 1_000_000

    def first_k_at_or_after(t):
        span = F.timestamp_diff("MICROSECOND", F.col("active_from"), t)
        return F.greatest(F.lit(0), F.ceil(span / step_us)).cast("bigint")

    k0 = first_k_at_or_after(day_start)
    k1 = F.least(F.col("n"), first_k_at_or_after(day_end))
    per_day_grid = days.select("sensor_id", "day", (k1 - k0).alias("grid_points")).where(F.col("grid_points") > 0)

    present = _present_points(spark, tables_dir, windows).select("sensor_id", "k", "active_from", "step_seconds").distinct()
    present_day = present.select(
        "sensor_id",
        F.to_date(F.timestamp_add("SECOND", F.col("k") * F.col("step_seconds"), F.col("active_from"))).alias("day"),
    ).groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("present"))

    good = good_readings(spark, tables_dir).groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_good"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
    )
    out = per_day_grid.join(present_day, ["sensor_id", "day"], "left").join(good, ["sensor_id", "day"], "left")
    return out.select(
        "sensor_id", "day",
        F.coalesce("n_good", F.lit(0)).cast("bigint").alias("n_good"),
        "min_temp", "max_temp", "avg_temp",
        (F.coalesce("present", F.lit(0)) / F.col("grid_points")).alias("coverage"),
    )


def temperature_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the temperature file: one per (sensor_id, ts) with a temp, the latest copy winning.

    ``timestamp`` is 'YYYY-MM-DD HH:MM:SS[.ffffff]'; ``temp`` is rounded half-even to one decimal.
    """
    r = _readings(spark, tables_dir).where(F.col("temp").isNotNull())
    best = r.groupBy("sensor_id", "ts").agg(
        F.max_by("temp", F.struct("received_at", "reading_id", "temp")).alias("temp")
    )
    return best.select("sensor_id", iso_timestamp("ts", " ").alias("timestamp"), round_half_even("temp", 1).alias("temp"))


def temperature_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile per sensor over good distinct readings.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries across tasks; ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the count.
    """
    g = good_readings(spark, tables_dir)
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return g.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("sensor_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))

