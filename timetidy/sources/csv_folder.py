"""Reading a folder of CSV deliveries in which one file may outgrow all others.

Files are read in splits, line by line, so that many tasks share a large one. A quoted cell may still
hold line breaks: the lines of such a record are found by their quotes and joined again. Columns are
bound by each file's own header, as deliveries differ in their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .raw_lines import records, split_cells
from .tables import new_output_dir

DATE_CELLS = 3  # year, month and day lead every file, whatever their names


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``: (file_name, line_no from 1, line).

    Only a line feed ends a line. The lines are kept in the shared folder with their place in their
    split, as another scan may split the files elsewhere; counts per split then number them.
    """
    kept = new_output_dir(spark, "text-lines")
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    )
    lines.write.parquet(kept)
    lines = spark.read.schema(lines.schema).parquet(kept)
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    # One row per split: small enough to send to every task, so that the text itself stays where it is read.
    return lines.join(F.broadcast(splits), ["file_name", "split"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def _fail_if(bad: Column, message: str, value: Column) -> Column:
    """``value``, unless ``bad`` holds: then the job fails and names the file."""
    return F.when(~bad, value).otherwise(F.raise_error(F.concat(F.lit(f"{message}: "), "file_name")))


def read_csv_folder(spark: SparkSession, path: str, columns: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """All records of the CSV files under ``path`` as text: YEAR, MONTH and DAY, then ``columns``.

    The first three cells of a record are its date; every other cell belongs to the column that the
    file's own header names at its place. Cells keep every character; missing ones, and columns that
    a file lacks, are ''. A byte-order mark, carriage returns that end a record, and empty lines are
    no data. The job fails and names the file if a header lacks a ``required`` column or repeats a
    name, or a record has more or fewer cells than its header.
    """
    lines = text_lines(spark, path)
    unmarked = F.when(F.col("line_no") == 1, F.regexp_replace("line", r"^\x{FEFF}", "")).otherwise(F.col("line"))
    found = records(lines.withColumn("line", unmarked)).select(
        "file_name", "line_no", F.regexp_replace("record", r"\r\z", "").alias("record")
    )
    names = F.slice("names", DATE_CELLS + 1, F.greatest(F.size("names") - DATE_CELLS, F.lit(0)))
    lacking = F.size(F.array_except(F.array(*[F.lit(c) for c in required]).cast("array<string>"), names)) > 0
    repeated = F.size(F.array_distinct("names")) < F.size("names")
    places = F.array(*[F.array_position(names, c).cast("int") + DATE_CELLS - 1 for c in columns])
    places = _fail_if(lacking, "a column is missing from the header", _fail_if(repeated, "the header repeats a name", places))
    headers = lines.where("line_no = 1").select(
        "file_name", split_cells(F.regexp_replace(unmarked, r"\r\z", "")).alias("names")
    ).select("file_name", F.size("names").alias("width"), places.alias("places"))

    rows = found.where("line_no > 1 AND record <> ''").select("file_name", split_cells(F.col("record")).alias("cells")).join(F.broadcast(headers), "file_name")
    rows = rows.select("places", _fail_if(F.size("cells") != F.col("width"), "a record has more or fewer cells than the header", F.col("cells")).alias("cells"))
    placed = F.transform("places", lambda place: F.when(place >= DATE_CELLS, F.get("cells", place)).otherwise(F.lit("")))
    return rows.select("cells", placed.alias("placed")).select(
        *[F.get("cells", F.lit(k)).alias(name) for k, name in enumerate(("YEAR", "MONTH", "DAY"))],
        *[F.get("placed", F.lit(k)).alias(c) for k, c in enumerate(columns)],
    )
