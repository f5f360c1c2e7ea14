"""The raw-line CSV parser against a serial parser built on Python's csv module."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pytest

from timetidy.schema import FILE_COLUMNS
from timetidy.sources.raw_lines import ingest_lines, rejected_lines

HEADER = ",".join(FILE_COLUMNS)


def _serial(lines: pd.DataFrame):
    """Serial parse: per file in line order, clean, join records while a quote is open, split."""
    good, bad = [], []
    for name, group in lines.groupby("file_name"):
        rows = group.sort_values("line_no")
        cleaned = []
        for no, line in zip(rows["line_no"], rows["line"]):
            if no == 1 and line.startswith("﻿"):
                line = line[1:]
            if line.endswith("\r"):
                line = line[:-1]
            cleaned.append((int(no), line))
        if not cleaned or cleaned[0][0] != 1 or cleaned[0][1] != HEADER:
            first = cleaned[0][1] if cleaned and cleaned[0][0] == 1 else ""
            bad.append((name, 1, "bad_header", len(next(csv.reader(io.StringIO(first)), []))))
            continue
        body = cleaned[1:]
        reader = csv.reader(line + "\n" for _, line in body)
        read = 0
        for cells in reader:
            no, record = body[read][0], "\n".join(line for _, line in body[read : reader.line_num])
            read = reader.line_num
            if record == "":
                bad.append((name, no, "blank_line", None))
            elif record == HEADER:
                bad.append((name, no, "repeated_header", len(cells)))
            elif len(cells) != len(FILE_COLUMNS):
                bad.append((name, no, "cell_count", len(cells)))
            else:
                good.append((name, no, tuple(cells)))
    return good, bad


def _check(spark, lines_pdf):
    lines = spark.createDataFrame(lines_pdf, "file_name string, line_no bigint, line string")
    good, bad = _serial(lines_pdf)
    got = ingest_lines(lines).collect()
    got_good = sorted((r.file_name, r.line_no, tuple(r[c] for c in FILE_COLUMNS)) for r in got)
    assert got_good == sorted(good)
    got_bad = sorted(
        ((r.file_name, r.line_no, r.reason, r.n_cells) for r in rejected_lines(lines).collect()),
        key=str,
    )
    assert got_bad == sorted(bad, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parser_matches_serial_parse_on_table(spark, data_root, scale):
    pdf = pd.read_parquet(os.path.join(data_root, scale, "flight_csv_lines.parquet"))
    _check(spark, pdf)


def test_parser_on_odd_lines(spark):
    # Made-up delivery lines for the test: BOM, CR endings, quoted commas, quotes and line
    # breaks, a ragged row, a blank line, a repeated header and a file with a wrong header.
    cells = ["2015", "07", "1", "3", "AA", "12", "N1", "JFK", "LAX", "0005", "0010", "5", "10", "0020",
             "300", "290", "270", "2475", "0250", "5", "0300", "0305", "5", "0", "0", "", "x"]
    row = ",".join(cells)
    quoted = ",".join(cells[:-1]) + ',"a, ""b""\nsecond line"'
    lines = [
        ("f1.csv", 1, "﻿" + HEADER + "\r"),
        ("f1.csv", 2, row + "\r"),
        ("f1.csv", 3, quoted.split("\n")[0]),
        ("f1.csv", 4, quoted.split("\n")[1]),
        ("f1.csv", 5, ""),
        ("f1.csv", 6, HEADER),
        ("f1.csv", 7, row + ",extra"),
        ("f1.csv", 8, " " + row),
        ("f1.csv", 9, row[:-1] + '1,5" pipe'),
        ("f1.csv", 10, row[:-1] + '5" pipe'),
        ("f1.csv", 11, row[:-1] + '"open, 5"" pipe'),
        ("f1.csv", 12, 'a,"b",c'),
        ("f1.csv", 13, row[:-1] + '"quoted"then plain'),
        ("f1.csv", 14, row[:-1] + '"one'),
        ("f1.csv", 15, ""),
        ("f1.csv", 16, '"'),
        ("f1.csv", 17, row),
        ("f2.csv", 1, "YEAR,MONTH"),
        ("f2.csv", 2, row),
    ]
    _check(spark, pd.DataFrame(lines, columns=["file_name", "line_no", "line"]))
