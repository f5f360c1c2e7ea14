"""Export round trips: what consumers read back from the written files."""

from __future__ import annotations

import csv
import glob
import gzip
import json
import os

import pytest
from timetidy.schema import FILE_COLUMNS
from timetidy.sources.files import (
    check_format,
    csv_scan,
    csv_sink,
    format_sink,
    json_array_sink,
    read_json_arrays,
)
from timetidy.sources.tables import shared_dir


def local_dir(spark) -> str:
    return shared_dir(spark).removeprefix("file:")


# Made-up cells for the test: commas, doubled quotes, line breaks, outer spaces, non-Latin
# text, leading zeros, empty and NULL cells.
ODD_CELLS = [
    ("a,b", 'say "hi"', "line1\nline2"),
    ("  padded  ", "Zürich – 東京", "0005"),
    ("", None, '""'),
]


def _odd_frame(spark):
    return spark.createDataFrame(ODD_CELLS, "x string, y string, z string")


def test_csv_sink_reads_back_with_python_csv(spark, tmp_path):
    out = str(tmp_path / "csv")
    csv_sink(_odd_frame(spark), out)
    csv_sink(_odd_frame(spark).limit(1), out)
    rows = []
    for f in sorted(glob.glob(f"{out}/*.csv")):
        with open(f, newline="", encoding="utf-8") as fh:
            reader = list(csv.reader(fh))
            if reader:
                assert reader[0] == ["x", "y", "z"]
                rows.extend(tuple(r) for r in reader[1:])
    assert rows == [tuple(ODD_CELLS[0])]
    csv_sink(_odd_frame(spark), out)
    back = csv_scan(spark, out, ["x", "y", "z"]).collect()
    want = sorted(tuple("" if v is None else v for v in r) for r in ODD_CELLS)
    assert sorted(tuple(r) for r in back) == want


def test_json_arrays_parse_with_python_json(spark, tmp_path):
    out = str(tmp_path / "json")
    df = _odd_frame(spark).selectExpr("'f1' AS shard_key", "*", "monotonically_increasing_id() AS n")
    json_array_sink(df, out, shard_by="shard_key", order_by=["n"], columns=["x", "y", "z"])
    files = glob.glob(f"{out}/*/*.txt")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        arr = json.load(fh)
    assert [list(o) for o in arr] == [["x", "y", "z"]] * 3
    assert [tuple(o.values()) for o in arr] == [tuple("" if v is None else v for v in r) for r in ODD_CELLS]


def test_empty_table_gives_empty_array(spark, tmp_path):
    out = str(tmp_path / "empty")
    json_array_sink(_odd_frame(spark).limit(0), out)
    files = glob.glob(f"{out}/*/*.txt")
    with open(files[0], encoding="utf-8") as fh:
        assert json.load(fh) == []


@pytest.mark.parametrize("fmt", ["parquet", "CSV", "Json", ""])
def test_other_formats_are_refused_before_any_write(spark, tmp_path, fmt):
    out = tmp_path / "never"
    with pytest.raises(ValueError, match="format"):
        format_sink(_odd_frame(spark), str(out), fmt)
    assert not out.exists()
    with pytest.raises(ValueError):
        check_format(fmt)


def test_scan_refuses_missing_path_and_non_csv_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, str(tmp_path / "missing.csv"))
    other = tmp_path / "flights.txt"
    other.write_text(",".join(FILE_COLUMNS) + "\n")
    with pytest.raises(ValueError, match=".csv"):
        csv_scan(spark, str(other))


def test_scan_keeps_zeros_blanks_and_quoted_breaks(spark, tmp_path):
    f = tmp_path / "in.csv"
    # Made-up delivery file for the test.
    f.write_text('A,B,C\n0005,,"x\ny"\n" 1 ","",z\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in csv_scan(spark, str(f)).collect())
    assert rows == [(" 1 ", "", "z"), ("0005", "", "x\ny")]


def test_cells_that_look_like_json_keep_their_bounds(spark, tmp_path):
    # Made-up cells for the test: quotes, commas, backslashes and control characters at the ends of cells.
    ends = ['",', ',"', "\\", '\\"', '","\\u0001', '"]', '["', "\x01", "\x01\x01", "", None, "[", "]", "$1", "é\x7f "]
    cells = [(a, b) for a in ends for b in ends]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(cells)], 'n int, x string, `y "z"` string')
    columns = ["x", 'y "z"']
    out = str(tmp_path / "json")
    json_array_sink(df, out, order_by=["n"], columns=columns, compression="gzip")
    with gzip.open(glob.glob(f"{out}/*/*.txt.gz")[0], "rt", encoding="utf-8", newline="\n") as fh:
        arr = json.load(fh)
    assert [tuple(o.items()) for o in arr] == [tuple(zip(columns, (a or "", b or ""))) for a, b in cells]
    back = read_json_arrays(spark, out, columns).orderBy("position").collect()
    assert [tuple(r)[2:] for r in back] == [(a or "", b or "") for a, b in cells]
