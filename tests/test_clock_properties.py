"""Clock parsing against a direct Python statement of the rule, on generated cells."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from timetidy.functions import clock as C

_INT = re.compile(r"\s*[+-]?[0-9]+\s*")


def _int(text: str):
    """Outer whitespace, one sign, ASCII digits; anything else is no integer."""
    if not _INT.fullmatch(text):
        return None
    value = int(text.strip())
    return value if abs(value) < 2**63 else None


def _minutes(cell: str):
    h, m = _int(cell[:2]), _int(cell[2:])
    return None if h is None or m is None else h * 60 + m


cells = st.text(alphabet="0123456789 +-:.aN", min_size=0, max_size=7)


@settings(max_examples=10, deadline=None)
@given(st.lists(cells, min_size=200, max_size=200))
def test_minutes_match_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.m for r in df.select("v", C.hhmm_to_minutes("v").alias("m")).collect()}
    for v in values:
        assert got[v] == _minutes(v), v


@settings(max_examples=10, deadline=None)
@given(st.lists(cells, min_size=200, max_size=200))
def test_format_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", C.format_clock("v").alias("f"), C.format_clock_fails("v").alias("bad")).collect()
    for r in rows:
        v = r.v
        if v in ("2400", "0000"):
            assert (r.f, r.bad) == (v, False)
        elif len(v) == 4 and v.isascii() and v.isdigit():
            ok = int(v[:2]) <= 23 and int(v[2:]) <= 59
            assert r.bad == (not ok)
            assert r.f == (f"{v[:2]}:{v[2:]}" if ok else None)
        else:
            assert (r.f, r.bad) == (v, False)
