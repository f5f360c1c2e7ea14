"""Plan shapes of the conversions, time-zone independence, and partition-independent draws."""

from __future__ import annotations

import os

from timetidy.functions.numeric import uniform_column
from timetidy.operators.flight_clocks import convert_timestamps, format_clocks
from timetidy.plans import flights
from timetidy.plans import flights_sql as S

from .oracle import assert_same


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversions_are_one_map_stage(spark, small):
    fr = spark.read.parquet(os.path.join(small, "flight_records.parquet"))
    for df in (convert_timestamps(fr), format_clocks(fr)):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_conversions_are_short_enough_to_compile(spark, small):
    """The JVM only interprets methods of more than 8,000 bytes."""
    fr = spark.read.parquet(os.path.join(small, "flight_records.parquet"))
    for df in (convert_timestamps(fr), format_clocks(fr)):
        stages = df._jdf.queryExecution().debug().codegenToSeq()
        assert stages.size()
        assert all(stages.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(stages.size()))


def test_versions_and_their_differences_shuffle_the_rows_once(spark, small):
    for job in (flights.flight_history, flights.flight_revision_diffs):
        assert _plan(job(spark, small)).count("Exchange hashpartitioning") == 1, job.__name__


def test_previews_compare_whole_rows_only_where_files_begin(spark, small):
    plan = _plan(flights.file_previews(spark, small))
    assert "BroadcastHashJoin" in plan and "min_by" not in plan


def test_flagship_is_the_same_in_new_york(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(flights.flight_timestamps(spark, tables), tables, S.FLIGHT_TIMESTAMPS_SQL)
        assert_same(flights.departure_timestamps(spark, tables), tables, S.DEPARTURE_TIMESTAMPS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_draws_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "k")
    one = {r.k: r.u for r in ids.repartition(1).select("k", uniform_column("k", -2, 2, 42).alias("u")).collect()}
    many = {r.k: r.u for r in ids.repartition(13).select("k", uniform_column("k", -2, 2, 42).alias("u")).collect()}
    assert one == many
    assert all(-2 <= u < 2 for u in one.values())
    assert abs(sum(one.values()) / len(one)) < 0.1


def test_rows_are_spread_only_where_the_session_asks(spark):
    from timetidy.sources.tables import SPREAD_SETTING, spread_rows

    df = spark.range(0, 1000, numPartitions=1)
    assert spread_rows(df) is df
    spark.conf.set(SPREAD_SETTING, "6")
    try:
        assert spread_rows(df).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset(SPREAD_SETTING)


def test_time_truncation_ignores_session_zone(spark):
    from timetidy.functions.clock import truncate_timestamp

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:15.5' AS t")
        r = df.select(truncate_timestamp("t", 60).alias("m"), truncate_timestamp("t", 1).alias("s")).first()
        assert str(r.m) == "2025-03-09 02:30:00" and str(r.s) == "2025-03-09 02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
