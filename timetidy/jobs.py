"""File-to-file jobs and their command line.

    python -m timetidy.jobs flight-timestamps IN OUT --format csv|json [--rejects PATH]
    python -m timetidy.jobs flight-clocks IN CSV_OUT JSON_OUT [--rejects PATH]
    python -m timetidy.jobs temperature-from-deltas TABLES_DIR OUT
    python -m timetidy.jobs temperature-export TABLES_DIR OUT
    python -m timetidy.jobs merge-latest TABLE_PATH IN

IN is a headed CSV file or a folder of them (read as text, never typed). Outputs are folders of
part files. Errors are raised, so a failed job is seen to fail; the output format is checked
before any input is read.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.clock import iso_timestamp
from .operators.flight_clocks import convert_timestamps, format_clocks, format_rejects, timestamp_rejects
from .operators.flights import flight_versions, latest_records, merged_versions
from .plans import temperature
from .schema import CLOCK_COLUMNS
from .sources.files import INPUT_FILE, INPUT_ROW, check_format, csv_scan, csv_sink, dual_sink, format_sink
from .sources.monthly_table import merge_monthly


def flight_timestamps_job(
    spark: SparkSession, input_path: str, output_path: str, fmt: str, rejects_path: str | None = None
) -> None:
    """Turn the six clocks into ISO timestamps, drop the date columns, write CSV or JSON.

    JSON is one array per input file, in input order. Rows with a clock the conversion cannot
    accept go to ``rejects_path`` with the input file and row, column, value and reason. The
    input is read once: the scanned rows are persisted for both outputs.
    """
    check_format(fmt)
    rows = csv_scan(spark, input_path, with_position=True)
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK) if rejects_path is not None else rows
    try:
        converted = convert_timestamps(kept, CLOCK_COLUMNS)
        columns = [c for c in converted.columns if c not in (INPUT_FILE, INPUT_ROW)]
        format_sink(converted, output_path, fmt, shard_by=INPUT_FILE, order_by=[INPUT_ROW], columns=columns)
        if rejects_path is not None:
            csv_sink(timestamp_rejects(kept, CLOCK_COLUMNS), rejects_path)
    finally:
        if rejects_path is not None:
            kept.unpersist()


def flight_clocks_job(
    spark: SparkSession, input_path: str, csv_path: str, json_path: str, rejects_path: str | None = None
) -> None:
    """Rewrite the six clocks as HH:MM, keep every column, write CSV and JSON from one read."""
    rows = csv_scan(spark, input_path, with_position=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        formatted = format_clocks(rows, CLOCK_COLUMNS)
        columns = [c for c in formatted.columns if c not in (INPUT_FILE, INPUT_ROW)]
        dual_sink(formatted, csv_path, json_path, shard_by=INPUT_FILE, order_by=[INPUT_ROW], columns=columns)
        if rejects_path is not None:
            csv_sink(format_rejects(rows, CLOCK_COLUMNS), rejects_path)
    finally:
        rows.unpersist()


def temperature_from_deltas_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Export rebuilt delta-sensor temperatures as CSV: sensor_id,timestamp,temp (one decimal)."""
    rebuilt = temperature.temperature_from_deltas(spark, tables_dir)
    out = rebuilt.select(
        "sensor_id", iso_timestamp("ts", " ").alias("timestamp"),
        F.bround(F.col("temp"), 1).cast("decimal(10,1)").alias("temp"),
    )
    csv_sink(out, output_path)


def temperature_export_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Export absolute readings as CSV: sensor_id,timestamp,temp (one decimal, ties to even)."""
    csv_sink(temperature.temperature_export_rows(spark, tables_dir), output_path)


def merge_latest(spark: SparkSession, table_path: str, updates: DataFrame) -> str:
    """Upsert delivered rows into a table keyed by the flight's natural key; the latest wins.

    Only the months that ``updates`` holds flights of are read and written again; read the whole
    table with :func:`timetidy.sources.monthly_table.read_monthly`. Merging files already merged
    changes nothing, the result does not depend on the order of merges, and a merge that was
    stopped is passed over. Returns the folder of the months written.
    """
    rows = latest_records(updates)
    return merge_monthly(
        spark, table_path, updates, rows, lambda stored: latest_records(stored.unionByName(rows.select(*stored.columns)))
    )


def merge_history(spark: SparkSession, table_path: str, updates: DataFrame) -> str:
    """Merge delivered rows into a table of every flight's versions (see :func:`merged_versions`).

    The table is kept like that of :func:`merge_latest`. Returns the folder of the months written.
    """
    return merge_monthly(
        spark, table_path, updates, flight_versions(updates), lambda stored: merged_versions(stored, updates)
    )


def _session() -> SparkSession:
    return SparkSession.builder.appName("timetidy").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="timetidy.jobs", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("flight-timestamps")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--format", required=True)
    p.add_argument("--rejects")
    p = sub.add_parser("flight-clocks")
    p.add_argument("input")
    p.add_argument("csv_output")
    p.add_argument("json_output")
    p.add_argument("--rejects")
    for name in ("temperature-from-deltas", "temperature-export"):
        p = sub.add_parser(name)
        p.add_argument("tables_dir")
        p.add_argument("output")
    p = sub.add_parser("merge-latest")
    p.add_argument("table")
    p.add_argument("input")
    args = parser.parse_args(argv)
    if args.job == "flight-timestamps":
        check_format(args.format)
    spark = _session()
    if args.job == "flight-timestamps":
        flight_timestamps_job(spark, args.input, args.output, args.format, args.rejects)
    elif args.job == "flight-clocks":
        flight_clocks_job(spark, args.input, args.csv_output, args.json_output, args.rejects)
    elif args.job == "temperature-from-deltas":
        temperature_from_deltas_job(spark, args.tables_dir, args.output)
    elif args.job == "temperature-export":
        temperature_export_job(spark, args.tables_dir, args.output)
    else:
        print(merge_latest(spark, args.table, spark.read.parquet(args.input)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
