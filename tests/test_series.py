"""Time-series operators against serial folds and brute force, including a hot series."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from timetidy.operators.series import (
    bounded_running_sum,
    forward_fill,
    missing_runs,
    previous_row,
    running_sum,
    time_grid,
)
from timetidy.plans import temperature as T


def _serial(steps, start, lo, hi):
    out, x = [], start
    for d in steps:
        out.append(x)
        x = min(hi, max(lo, x + d))
    return out


def test_bounded_running_sum_vector(spark):
    deltas = [200, 200, 200, -100, -200, -200, -200, -200, -200, 50, 0]
    df = spark.createDataFrame([(1, i, d) for i, d in enumerate(deltas)], "k long, o long, d long")
    got = bounded_running_sum(df, ["k"], "o", "d", 2000, 1500, 2500).orderBy("o").collect()
    assert [r.level for r in got] == [2000, 2200, 2400, 2500, 2400, 2200, 2000, 1800, 1600, 1500, 1550]


@pytest.mark.parametrize("block", [1, 3, 64, 100_000])
def test_bounded_running_sum_equals_serial_fold_for_any_block(spark, block):
    rng = random.Random(7)
    rows, expected = [], {}
    # One hot series with most rows, a few small ones, gaps in the order, a start outside bounds.
    for key, n in ((1, 700), (2, 5), (3, 1), (4, 40)):
        orders = sorted(rng.sample(range(n * 3), n))
        steps = [rng.randint(-300, 300) for _ in orders]
        start = 1000 if key == 3 else 2000
        rows += [(key, o, d, start) for o, d in zip(orders, steps)]
        expected.update({(key, o): lv for o, lv in zip(orders, _serial(steps, start, 1500, 2500))})
    df = spark.createDataFrame(rows, "k long, o long, d long, s long")
    got = bounded_running_sum(df, ["k"], "o", "d", "s", 1500, 2500, block_size=block).collect()
    assert {(r.k, r.o): r.level for r in got} == expected


def test_previous_row_forward_fill_running_sum_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, o, rng.choice([None, rng.randint(0, 9)])) for k in (1, 2) for o in rng.sample(range(300), 120)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    blk = F.floor(F.col("o") / 7)
    prev = {(r.k, r.o): r.prev_v for r in previous_row(df, ["k"], ["o"], blk, ["v"]).collect()}
    fill = {(r.k, r.o): r.f for r in forward_fill(df, ["k"], "o", blk, "v", "f").collect()}
    tot = {(r.k, r.o): r.s for r in running_sum(df.fillna(0), ["k"], "o", blk, "v", "s").collect()}
    for k in (1, 2):
        series = sorted((o, v) for kk, o, v in rows if kk == k)
        last, acc = None, 0
        for i, (o, v) in enumerate(series):
            assert prev[(k, o)] == (series[i - 1][1] if i else None)
            last = v if v is not None else last
            assert fill[(k, o)] == last
            acc += v or 0
            assert tot[(k, o)] == acc


def test_missing_runs_brute_force(spark):
    present = spark.createDataFrame([(1, k) for k in (0, 1, 4, 5, 9, 9, 30)] + [(2, 3)], "s long, k long")
    expected = spark.createDataFrame([(1, 12), (2, 4), (3, 3)], "s long, n long")
    got = sorted((r.s, r.first, r.last) for r in missing_runs(present, expected, ["s"], block_size=2).collect())
    assert got == [(1, 2, 3), (1, 6, 8), (1, 10, 11), (2, 0, 2), (3, 0, 2)]


def test_time_grid_excludes_end(spark):
    w = spark.sql(
        "SELECT 1L AS s, timestamp_ntz'2025-02-25 00:00:00' AS a, timestamp_ntz'2025-02-25 00:00:10' AS b, 3 AS st "
        "UNION ALL SELECT 2L, timestamp_ntz'2025-02-25 00:00:00', timestamp_ntz'2025-02-25 00:00:01', 60 "
        "UNION ALL SELECT 3L, timestamp_ntz'2025-02-25 00:00:00', timestamp_ntz'2025-02-25 00:00:00', 1"
    )
    got = sorted((r.s, r.k, r.t.second) for r in time_grid(w, ["s"], "a", "b", "st", chunk=2).collect())
    assert got == [(1, 0, 0), (1, 1, 3), (1, 2, 6), (1, 3, 9), (2, 0, 0)]


def test_week_of_seconds_grid(spark):
    w = spark.sql(
        "SELECT 1L AS s, timestamp_ntz'2025-02-25 00:00:00' AS a, timestamp_ntz'2025-03-04 00:00:00' AS b, 1 AS st"
    )
    g = time_grid(w, ["s"], "a", "b", "st")
    r = g.agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    assert r.n == 604_800
    assert str(r.lo) == "2025-02-25 00:00:00" and str(r.hi) == "2025-03-03 23:59:59"


def test_walk_laws_hold(spark, data_root):
    rows = T.temperature_walk_laws(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(r.in_range and r.steps_ok for r in rows)


def test_temperature_quantiles_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    good = T.good_readings(spark, tables).select("sensor_id", F.to_date("ts").alias("day"), "temp").collect()
    groups = {}
    for r in good:
        groups.setdefault((r.sensor_id, r.day), []).append(r.temp)
    got = T.temperature_quantiles_approx(spark, tables).collect()
    assert {(r.sensor_id, r.day) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.sensor_id, r.day)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
            assert sum(x >= v for x in vals) >= (1 - q) * n - 0.01 * n


def test_hot_series_is_spread_over_many_tasks(spark):
    # One series holds every row: the blocked operators must still use many tasks. AQE would
    # merge this small shuffle into one partition, so merging is switched off to see the layout.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 20_000).select(
            F.lit(1).cast("long").alias("k"), F.col("id").alias("o"), (F.col("id") % 7 - 3).alias("d")
        )
        levels = bounded_running_sum(df, ["k"], "o", "d", 0, -50, 50, block_size=500)
        assert levels.select(F.spark_partition_id().alias("p")).distinct().count() > 1
        prev = previous_row(df, ["k"], ["o"], F.floor(F.col("o") / 500), ["d"])
        assert prev.select(F.spark_partition_id().alias("p")).distinct().count() > 1
        expected = _serial([r.d for r in df.orderBy("o").collect()], 0, -50, 50)
        assert [r.level for r in levels.orderBy("o").collect()] == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
