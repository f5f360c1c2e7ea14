"""Clock and date expressions against hand-worked vectors, including dirty cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from timetidy.functions import clock as C

# (clock cell, ISO timestamp on 2015-07-01 or None when the cell must fail)
TIMESTAMP_VECTORS = [
    ("0005", "2015-07-01T00:05:00"),
    ("2359", "2015-07-01T23:59:00"),
    ("0000", "2015-07-01T00:00:00"),
    ("2400", "2015-07-02T00:00:00"),
    ("", ""),
    ("2430", "2015-07-02T00:30:00"),
    ("0075", "2015-07-01T01:15:00"),
    ("9999", "2015-07-05T04:39:00"),
    ("930", "2015-07-04T21:00:00"),
    (" 930", "2015-07-01T09:30:00"),
    ("-130", "2015-06-30T23:30:00"),
    ("12345", "2015-07-01T17:45:00"),
    ("5", None),
    ("45", None),
    ("12:30", None),
    ("930.0", None),
    ("NA", None),
    (" ", None),
]

# (clock cell, HH:MM form or None when the formatter rejects it)
FORMAT_VECTORS = [
    ("0005", "00:05"), ("2359", "23:59"), ("0000", "0000"), ("2400", "2400"), ("", ""),
    ("2430", None), ("0075", None), ("9999", None), ("930", "930"), (" 930", " 930"),
    ("-130", "-130"), ("12345", "12345"), ("5", "5"), ("45", "45"), ("12:30", "12:30"),
    ("930.0", "930.0"), ("NA", "NA"), (" ", " "),
]

SPLIT_VECTORS = [
    ("0005", "00:05"), ("", ":"), ("5", "5:"), ("930", "93:0"), (" 930", " 9:30"),
    ("12:30", "12::30"), ("12345", "12:345"), ("NA", "NA:"),
]


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_timestamp_vectors(spark):
    df = _one_col(spark, [v for v, _ in TIMESTAMP_VECTORS])
    midnight = C.date_midnight(F.lit("2015"), F.lit("07"), F.lit("1"))
    rows = df.select(
        "v",
        C.iso_timestamp(C.hhmm_to_timestamp(midnight, "v")).alias("iso"),
        C.iso_from_minutes(midnight.cast("date"), C.hhmm_to_minutes("v")).alias("fast"),
        C.clock_failure(midnight, "v").alias("reason"),
    ).collect()
    got = {r.v: r for r in rows}
    for value, expected in TIMESTAMP_VECTORS:
        r = got[value]
        if expected is None:
            assert r.reason is not None, value
        elif expected == "":
            assert r.reason is None and r.iso == "", value
        else:
            assert r.reason is None, value
            assert r.iso == expected, value
            assert r.fast == expected, value


def test_failure_reasons(spark):
    df = spark.createDataFrame(
        [("2015", "2", "30", "1200"), ("2015", "2", "30", ""), ("x", "7", "1", "1200"),
         ("2015", "7", "1", "5"), ("2015", "7", "1", "N/A"), ("2015", "7", "1", None)],
        "y string, m string, d string, c string",
    )
    midnight = C.date_midnight("y", "m", "d")
    got = [r.reason for r in df.select(C.clock_failure(midnight, "c").alias("reason")).collect()]
    assert got == ["bad_date", None, "bad_date", "too_short", "not_integer", None]


@pytest.mark.parametrize(
    "y,m,d,expected",
    [
        ("2015", "07", "31", "2015-07-31"),
        ("2016", "2", "29", "2016-02-29"),
        ("2015", "2", "29", None),
        ("2015", "4", "31", None),
        (" 2015 ", "+7", "01", "2015-07-01"),
        ("0", "1", "1", None),
        ("10000", "1", "1", None),
        ("x", "7", "1", None),
        ("2015", "13", "1", None),
        ("99999999999", "1", "1", None),
    ],
)
def test_date_from_parts(spark, y, m, d, expected):
    df = spark.createDataFrame([(y, m, d)], "y string, m string, d string")
    got = df.select(C.date_from_parts("y", "m", "d").cast("string").alias("d")).first().d
    assert got == expected


def test_format_and_split_vectors(spark):
    df = _one_col(spark, [v for v, _ in FORMAT_VECTORS] + [None])
    rows = df.select("v", C.format_clock("v").alias("f"), C.format_clock_fails("v").alias("bad")).collect()
    got = {r.v: r for r in rows}
    for value, expected in FORMAT_VECTORS:
        assert got[value].f == expected, value
        assert got[value].bad == (expected is None), value
    assert got[None].f == "" and got[None].bad is False

    df = _one_col(spark, [v for v, _ in SPLIT_VECTORS])
    got = {r.v: r.s for r in df.select("v", C.split_clock("v").alias("s")).collect()}
    assert got == dict(SPLIT_VECTORS)


def test_minutes(spark):
    cases = {"0005": 5, "0075": 75, "2400": 1440, "930": 5580, " 930": 570, "-130": -30,
             "12:30": None, "NA": None, "": None, "5": None, "45": None, "1_00": None}
    df = _one_col(spark, list(cases))
    got = {r.v: r.m for r in df.select("v", C.hhmm_to_minutes("v").alias("m")).collect()}
    assert got == cases


def test_predicates_and_shapes(spark):
    df = _one_col(spark, ["2400", "0000", "0930", "2430", " 930", "930", "", None, "NA"])
    rows = df.select("v", C.clock_predicates("v").alias("p"), C.clock_shape("v").alias("s")).collect()
    got = {r.v: (r.p.is_blank, r.p.is_sentinel, r.p.is_four_digits, r.s) for r in rows}
    assert got["2400"] == (False, True, True, "sentinel")
    assert got["0930"] == (False, False, True, "hhmm")
    assert got["2430"] == (False, False, True, "bad_hhmm")
    assert got[" 930"] == (False, False, False, "other")
    assert got[""] == (True, False, False, "blank")
    assert got[None] == (True, False, False, "null")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_timestamp_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2015", "3", "8", "0230")], "y string, m string, d string, c string")
        midnight = C.date_midnight("y", "m", "d")
        r = df.select(
            C.iso_timestamp(C.hhmm_to_timestamp(midnight, "c")).alias("a"),
            C.iso_timestamp(C.hhmm_to_timestamp(midnight, "c"), " ").alias("b"),
        ).first()
        assert (r.a, r.b) == ("2015-03-08T02:30:00", "2015-03-08 02:30:00")
        frac = spark.sql(
            "SELECT timestamp_ntz'2025-02-25 00:00:01.5' AS t, timestamp_ntz'2025-02-25 00:00:01' AS u"
        ).select(C.iso_timestamp("t").alias("t"), C.iso_timestamp("u").alias("u")).first()
        assert frac.t == "2025-02-25T00:00:01.500000"
        assert frac.u == "2025-02-25T00:00:01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
