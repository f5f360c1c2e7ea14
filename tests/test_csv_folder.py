"""A folder of CSV deliveries read in splits, against Python's own CSV reader."""

from __future__ import annotations

import csv
import random

import pytest

from timetidy.sources.csv_folder import read_csv_folder, text_lines


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_large_file_is_shared_by_tasks_with_its_line_breaks(spark, tmp_path, small_splits):
    draw = random.Random(3)
    # Cells made up for the test: quotes, commas, line breaks and carriage returns in odd places.
    cells = ["", "a", " b ", "x,y", 'say "hi"', "one\ntwo", "\n", "a\r\nb", ',"\n",', "é–ß", "end\n\n\nof, it"]
    large = [["2015", "7", str(k), draw.choice(cells), draw.choice(cells)] for k in range(1500)]
    turned = [["2016", "01", str(k), draw.choice(cells), draw.choice(cells)] for k in range(20)]
    _write(tmp_path / "large.csv", ["Y", "M", "D", "A", "B"], large)
    _write(tmp_path / "turned.csv", ["Y", "M", "D", "B", "A"], turned)
    (tmp_path / "marked.csv").write_bytes("﻿Y,M,D,A\r\n1,2,3,last\r\n".encode())
    lines = spark.read.text(str(tmp_path / "large.csv"), lineSep="\n")
    assert lines.rdd.getNumPartitions() > 5
    assert text_lines(spark, str(tmp_path / "large.csv")).selectExpr("max(line_no) = count(*)", "count(distinct line_no) = count(*)").first() == (True, True)
    found = read_csv_folder(spark, str(tmp_path), ["A", "B"]).collect()
    assert sorted(map(tuple, found)) == sorted([tuple(r) for r in large] + [(y, m, d, a, b) for y, m, d, b, a in turned] + [("1", "2", "3", "last", "")])


@pytest.mark.parametrize(("content", "reason"), [
    ("Y,M,D,B\n1,2,3,4\n", "missing from the header"), ("Y,M,D,A,A\n1,2,3,4,5\n", "repeats a name"), ("Y,M,D,A\n1,2,3\n", "more or fewer cells"),
])
def test_a_wrong_file_fails_by_name(spark, tmp_path, content, reason):
    (tmp_path / "good.csv").write_text("Y,M,D,A\n1,2,3,4\n")
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(Exception, match=rf"{reason}.*wrong\.csv"):
        read_csv_folder(spark, str(tmp_path), ["A"], required=["A"]).collect()


def test_an_empty_first_cell_is_a_cell(spark, tmp_path):
    # Made-up records for the test, with and without quotes.
    (tmp_path / "in.csv").write_text('Y,M,D,A\n,2,3,x\n,,,"a,b"\n')
    assert sorted(map(tuple, read_csv_folder(spark, str(tmp_path), ["A"]).collect())) == [("", "", "", "a,b"), ("", "2", "3", "x")]
