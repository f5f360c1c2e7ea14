"""Reports on an aircraft's flights read the flight table once, and order short series whole."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from timetidy.operators.series import previous_row, running_sum


def test_short_series_are_ordered_whole(spark):
    rows = spark.range(200).select((F.col("id") % 7).alias("k"), F.col("id").alias("o"), (F.col("id") % 5).alias("v"))
    block = F.floor(F.col("o") / 20)
    assert sorted(previous_row(rows, ["k"], ["o"], None, ["v"]).fillna(-1).collect()) == sorted(
        previous_row(rows, ["k"], ["o"], block, ["v"]).fillna(-1).collect()
    )
    for inclusive in (True, False):
        assert sorted(running_sum(rows, ["k"], "o", None, "v", "s", inclusive).collect()) == sorted(
            running_sum(rows, ["k"], "o", block, "v", "s", inclusive).collect()
        )
