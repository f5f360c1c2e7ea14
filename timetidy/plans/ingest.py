"""Ingest of raw delivery-file lines into text rows, and the report of lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.flight_clocks import convert_timestamps, timestamp_rejects
from ..schema import CLOCK_COLUMNS, FILE_COLUMNS
from ..sources.csv_folder import read_csv_folder
from ..sources.files import csv_sink
from ..sources.raw_lines import ingest_lines, rejected_lines
from ..sources.tables import new_output_dir, read_table


def flight_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivery lines parsed as CSV under the 27-column header.

    Malformed records are written to a quarantine folder with file, line and reason.
    """
    lines = read_table(spark, tables_dir, "flight_csv_lines")
    rejected_lines(lines).write.parquet(new_output_dir(spark, "rejected-lines"))
    return ingest_lines(lines)


def flight_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line or record of the raw delivery files, with position and reason."""
    return rejected_lines(read_table(spark, tables_dir, "flight_csv_lines"))


def flight_folder_timestamps(spark: SparkSession, folder: str, rejects_dir: str) -> DataFrame:
    """A folder of CSV deliveries with clocks as ISO timestamps, one large file among them.

    Columns come from each file's own header. Records with a clock that cannot be converted are
    written to ``rejects_dir`` as CSV, once per such clock and with the reason. The parsed records are
    kept in the shared folder, so that both outputs come from one pass over the files.
    """
    columns = [*FILE_COLUMNS[3:], "source_file", "source_line"]
    parsed = read_csv_folder(spark, folder, columns, required=CLOCK_COLUMNS)
    kept = new_output_dir(spark, "parsed-records")
    parsed.write.parquet(kept)
    rows = spark.read.schema(parsed.schema).parquet(kept)
    csv_sink(timestamp_rejects(rows), rejects_dir)
    return convert_timestamps(rows)
