"""Files and cells that are damaged or unusual; all of them are made up for these tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from timetidy.functions.clock import clock_failure, figure_int, format_clock, hhmm_to_timestamp, is_four_digits
from timetidy.jobs import merge_latest
from timetidy.schema import FILE_COLUMNS
from timetidy.sources.files import csv_scan, json_array_sink, read_json_arrays
from timetidy.sources.monthly_table import read_monthly
from timetidy.sources.raw_lines import clean_lines, ingest_lines, rejected_lines


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)


def test_a_final_line_break_is_no_digit(spark):
    row = spark.createDataFrame([("0930\n", "5\n")], "clock string, figure string").select(
        is_four_digits("clock"), format_clock("clock"), figure_int("figure")
    ).first()
    assert tuple(row) == (False, "0930\n", None)


def test_clocks_too_long_for_any_date_fail_alone(spark):
    midnight = F.lit("2015-07-31 00:00:00").cast("timestamp_ntz")
    rows = spark.createDataFrame([("0930",), ("20150731093000",), ("12345678901234567",), ("99" + "9" * 18,)], "clock string")
    found = rows.select(hhmm_to_timestamp(midnight, F.col("clock")).isNull(), clock_failure(midnight, F.col("clock"))).collect()
    assert [tuple(r) for r in found] == [(False, None)] + [(True, "not_integer")] * 3


def test_blank_and_null_shards_stay_apart(spark):
    path, rows = folder(), [(None, "a"), ("", "b"), ("~", "c"), ("~null", "d"), ("X", "e")]
    json_array_sink(spark.createDataFrame(rows, "k string, v string"), path, shard_by="k", columns=["v"])
    assert {(r["shard"], r["v"]) for r in read_json_arrays(spark, path, ["v"]).collect()} == set(rows)


def test_a_large_array_is_read_in_splits_and_keeps_its_order(spark):
    path = folder()
    json_array_sink(spark.range(5000).selectExpr("id", "'X' k"), path, shard_by="k", order_by=["id"], columns=["id"])
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        back = read_json_arrays(spark, path, ["id"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    kept = spark.read.parquet(*{f.rpartition("/")[0] for f in back.inputFiles()})
    assert kept.select("split").distinct().count() > 5
    assert sorted((r["position"], r["id"]) for r in back.collect()) == [(i, str(i)) for i in range(5000)]


@pytest.mark.parametrize("text", ['[{"v":"a"}\n,{"v":', '[{"v":"a"}]\n[{"v":"b"}]'])
def test_broken_arrays_fail_the_read(spark, text):
    path = folder()
    write(f"{path}/shard=X/part.txt", text)
    with pytest.raises(Exception, match="not one whole JSON array"):
        read_json_arrays(spark, path, ["v"]).collect()


@pytest.mark.parametrize("headers", [("A,B", "B,A"), ("A,A", "A,A")])
def test_differing_and_repeated_headers_are_refused(spark, headers):
    path = folder()
    for i, header in enumerate(headers):
        write(f"{path}/{i}.csv", f"{header}\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, path).collect()


def test_a_file_without_its_first_line_is_rejected(spark):
    lines = spark.createDataFrame([("f", 2, "1,2"), ("f", 3, "3,4")], "file_name string, line_no bigint, line string")
    assert ingest_lines(lines, FILE_COLUMNS).count() == 0
    assert [(r["line_no"], r["reason"]) for r in rejected_lines(lines, FILE_COLUMNS).collect()] == [(2, "bad_header")]
    doubled = spark.createDataFrame([("f", 2, "x\r\r")], "file_name string, line_no bigint, line string")
    assert clean_lines(doubled).first()["line"] == "x\r"


def test_a_stopped_merge_does_not_block_the_next(spark, small):
    path = folder()
    rows = spark.read.parquet(os.path.join(small, "flight_records.parquet")).limit(50)
    merge_latest(spark, path, rows)
    first = read_monthly(spark, path)
    os.makedirs(f"{path}/version=2/_temporary")
    os.makedirs(f"{path}/version=2/flight_month=201507")
    assert merge_latest(spark, path, rows).endswith("version=3")
    assert read_monthly(spark, path).count() == first.count() > 0
