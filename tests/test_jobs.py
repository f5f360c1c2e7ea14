"""Column operators, file-to-file jobs, the latest-record merge and the delay model."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from timetidy.jobs import flight_clocks_job, flight_timestamps_job, main, merge_history, merge_latest
from timetidy.operators.flights import latest_records
from timetidy.plans import delay_model, flights
from timetidy.schema import CLOCK_COLUMNS, FILE_COLUMNS, NATURAL_KEY
from timetidy.sources.files import csv_scan
from timetidy.sources.monthly_table import read_monthly


def _write_delivery(path, rows):
    # Made-up delivery file for the test.
    lines = [",".join(FILE_COLUMNS)] + [",".join(r) for r in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def _row(**cells):
    base = dict.fromkeys(FILE_COLUMNS, "")
    base.update(YEAR="2015", MONTH="07", DAY="1", AIRLINE="AA", FLIGHT_NUMBER="1", ORIGIN_AIRPORT="JFK")
    base.update(cells)
    return [base[c] for c in FILE_COLUMNS]


def test_flight_timestamps_job_writes_json_and_rejects(spark, tmp_path):
    src = tmp_path / "201507_flights.csv"
    _write_delivery(src, [_row(SCHEDULED_DEPARTURE="0005", DEPARTURE_TIME="2400"), _row(WHEELS_OFF="5")])
    out, rej = str(tmp_path / "out"), str(tmp_path / "rej")
    flight_timestamps_job(spark, str(src), out, "json", rejects_path=rej)
    files = glob.glob(f"{out}/*/*.txt")
    arr = json.load(open(files[0], encoding="utf-8"))
    assert len(arr) == 1 and list(arr[0]) == list(FILE_COLUMNS[3:])
    assert arr[0]["SCHEDULED_DEPARTURE"] == "2015-07-01T00:05:00"
    assert arr[0]["DEPARTURE_TIME"] == "2015-07-02T00:00:00"
    assert arr[0]["WHEELS_OFF"] == ""
    rejected = csv_scan(spark, rej).collect()
    assert [(r.clock_column, r.value, r.reason) for r in rejected] == [("WHEELS_OFF", "5", "too_short")]


def test_command_line_refuses_format_before_reading(tmp_path):
    with pytest.raises(ValueError, match="parquet"):
        main(["flight-timestamps", str(tmp_path / "absent.csv"), str(tmp_path / "o"), "--format", "parquet"])
    assert not (tmp_path / "o").exists()


def test_flight_clocks_job_writes_both_outputs(spark, tmp_path):
    src = tmp_path / "in.csv"
    _write_delivery(src, [_row(SCHEDULED_DEPARTURE="0930", DEPARTURE_TIME="0000"), _row(WHEELS_ON="2430")])
    c, j, r = (str(tmp_path / n) for n in ("csv", "json", "rej"))
    flight_clocks_job(spark, str(src), c, j, rejects_path=r)
    back = csv_scan(spark, c).collect()
    assert len(back) == 1 and back[0].SCHEDULED_DEPARTURE == "09:30" and back[0].DEPARTURE_TIME == "0000"
    arr = json.load(open(glob.glob(f"{j}/*/*.txt")[0], encoding="utf-8"))
    assert [o["SCHEDULED_DEPARTURE"] for o in arr] == ["09:30"]
    assert [x.value for x in csv_scan(spark, r).collect()] == ["2430"]


def test_merge_latest_is_order_free_and_idempotent(spark, small, tmp_path):
    fr = spark.read.parquet(os.path.join(small, "flight_records.parquet"))
    files = sorted(r.source_file for r in fr.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    first, second = fr.where(F.col("source_file").isin(half)), fr.where(~F.col("source_file").isin(half))
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    merge_latest(spark, t1, first)
    merge_latest(spark, t1, second)
    merge_latest(spark, t1, second)
    merge_latest(spark, t2, second)
    merge_latest(spark, t2, first)
    whole = flights.flight_latest_records(spark, small)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    a = rows(read_monthly(spark, t1))
    assert a == rows(read_monthly(spark, t2)) == rows(whole)
    assert read_monthly(spark, t1).select(*NATURAL_KEY).distinct().count() == len(a)


def test_a_small_delivery_rewrites_only_its_month(spark, small, tmp_path):
    rows = spark.read.parquet(os.path.join(small, "flight_records.parquet"))
    table = str(tmp_path / "flights")
    merge_latest(spark, table, rows)
    before = read_monthly(spark, table)
    # Made-up deliveries: one restated flight, one with a date that names no month, and none.
    late = F.lit("2099-01-01").cast("timestamp_ntz")
    one = before.where("YEAR = 2015 and MONTH = 7").orderBy(*NATURAL_KEY).limit(1)
    restated = one.select(*[F.col(c).cast(rows.schema[c].dataType) for c in rows.columns]).withColumns(
        {"delivered_at": late, "REMARKS": F.lit("restated")}
    )
    undated = restated.withColumn("MONTH", F.lit("?"))
    for delivery, months in ((restated, ["201507"]), (undated, ["0"]), (restated.limit(0), [])):
        written = merge_latest(spark, table, delivery)
        assert [os.path.basename(p) for p in glob.glob(f"{written}/flight_month=*")] == [f"flight_month={m}" for m in months]
    after = read_monthly(spark, table)
    assert after.count() == before.count() + 1
    assert after.where("REMARKS = 'restated'").count() == 2
    assert before.exceptAll(after).count() == 1


def test_delay_model_beats_airline_median_bound(spark, medium):
    pred = delay_model.arrival_delay_predictions(spark, medium)
    fl = delay_model.model_flights(spark, medium)
    test = fl.where(F.col("flight_month") >= 10)
    train = fl.where(F.col("flight_month") <= 9)
    key = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT"]
    model = test.join(pred, key).agg(F.avg(F.abs(F.col("predicted_delay") - F.col("label")))).first()[0]
    base = delay_model.predict(train, test, (("AIRLINE",),)).agg(
        F.avg(F.abs(F.col("predicted_delay") - F.col("label")))
    ).first()[0]
    assert pred.count() == test.count()
    assert model <= 1.02 * base


def test_clock_columns_are_the_six(spark):
    assert len(CLOCK_COLUMNS) == 6 and set(CLOCK_COLUMNS) <= set(FILE_COLUMNS)


def test_temperature_exports_write_the_temperature_file_format(spark, small, tmp_path):
    import csv as pycsv

    from timetidy.jobs import temperature_export_job, temperature_from_deltas_job

    for job, name in ((temperature_export_job, "readings"), (temperature_from_deltas_job, "deltas")):
        out = str(tmp_path / name)
        job(spark, small, out)
        rows = []
        for f in sorted(glob.glob(f"{out}/*.csv")):
            with open(f, newline="", encoding="utf-8") as fh:
                r = list(pycsv.reader(fh))
                assert r[0] == ["sensor_id", "timestamp", "temp"]
                rows.extend(r[1:])
        assert rows
        for sensor, ts, temp in rows:
            assert len(ts) >= 19 and ts[10] == " "
            assert len(temp.split(".")[-1]) <= 1


def test_previews_of_several_rows_match_a_plain_window(spark, small):
    from pyspark.sql import Window

    got = flights.file_previews(spark, small, n=3)
    fr = spark.read.parquet(os.path.join(small, "flight_records.parquet"))
    w = Window.partitionBy("source_file").orderBy("source_line")
    want = fr.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3).drop("_rn")

    def lines(df):
        return sorted((r.source_file, r.source_line) for r in df.select("source_file", "source_line").collect())

    assert lines(got) == lines(want)
    assert got.columns == fr.columns


def test_history_is_the_same_for_any_order_of_merges(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(tables, "flight_records.parquet"))
    late = F.coalesce(F.col("source_file").endswith("_rev1.csv"), F.lit(False))
    whole = flights.flight_history(spark, tables)
    for name, parts in {"in order": [~late, late], "late file first": [late, ~late, late]}.items():
        for part in parts:
            merge_history(spark, str(tmp_path / name), rows.where(part))
        merged = read_monthly(spark, str(tmp_path / name))
        assert merged.columns == whole.columns
        assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()


def test_history_reproduces_an_earlier_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(tables, "flight_records.parquet"))
    then = rows.agg(F.percentile_approx(F.unix_micros(F.col("delivered_at").cast("timestamp")), 0.5)).first()[0]
    then = F.timestamp_micros(F.lit(then)).cast("timestamp_ntz")
    held = flights.flight_history(spark, tables).where(
        (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    ).drop("valid_from", "valid_to")
    report = latest_records(rows.where(F.col("delivered_at") <= then))
    assert held.exceptAll(report).isEmpty() and report.exceptAll(held).isEmpty()
