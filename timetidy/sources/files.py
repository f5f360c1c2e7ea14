"""CSV and JSON-array files: reading delivery CSVs as text, writing CSV and JSON exports.

CSV follows the common dialect: comma separated, double-quoted when a cell holds a comma,
quote or line break, quotes doubled, nothing trimmed, empty cells empty. JSON output is one
array of objects per shard, keys in column order, every value a JSON string.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timetidy.sources.tables import new_output_dir

FORMATS = ("csv", "json")

# Reader options that keep cells exactly as written.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnPruning": "false",
    "enforceSchema": "false",  # a file whose header differs from the others fails by name
}

# Writer options that any standard CSV reader returns cell for cell.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Where gzip is asked for: the fastest level, as one task packs a whole shard.
GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def _path_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return fs.getFileStatus(jpath)


def check_csv_path(spark: SparkSession, path: str) -> None:
    """Refuse a path that does not exist, or a single file whose name does not end in '.csv'."""
    status = _path_status(spark, path)
    if status is None:
        raise FileNotFoundError(f"input path does not exist: {path}")
    if status.isFile() and not path.endswith(".csv"):
        raise ValueError(f"input file must be a .csv file: {path}")


def text_schema(columns: Sequence[str]) -> T.StructType:
    """An all-text schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


INPUT_FILE, INPUT_ROW = "input_file", "input_row"


def csv_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, with_position: bool = False
) -> DataFrame:
    """Read headed CSV files as all-text columns; empty cells become '' and never NULL.

    With ``columns`` the schema is declared and every file's header must carry those names in
    that order; otherwise the names come from one header and all files must carry it. Types are never inferred, so
    '0005' keeps its zeros. Quoted cells may hold line breaks (files are read whole, so each
    file is one task; a delivery is many files). ``with_position`` appends ``input_file`` and
    ``input_row``, a number increasing in file order within each file, so outputs can keep
    the input order per file.
    """
    check_csv_path(spark, path)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
    if columns is not None:
        reader = reader.schema(text_schema(columns))
    df = reader.csv(path)
    if len(set(df.columns)) != len(df.columns):
        raise ValueError(f"repeated column names in the header of {path}")
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns]
    if with_position:
        cells += [F.col("_metadata.file_name").alias(INPUT_FILE), F.monotonically_increasing_id().alias(INPUT_ROW)]
    return df.select(*cells)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, NULL as '' (integers in decimal, timestamps as 'YYYY-MM-DD HH:MM:SS')."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def csv_sink(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as headed CSV files under ``path``, replacing what the target held."""
    opts = {**CSV_WRITE_OPTIONS, **GZIP_OPTIONS, **options}
    as_text(df).write.mode("overwrite").options(**opts).csv(path)


CELL_END = "\x01"  # JSON text escapes control characters, so no escaped cell holds this one


def packed_cells(columns: Sequence[str]) -> Column:
    """The named columns' values ('' for NULL) as escaped JSON text without keys, with ``CELL_END`` between them.

    Each value is marked before it is escaped: only where one string ends and the next begins can
    a quote, a comma and a quote stand before that mark.
    """
    marked = [F.concat(F.lit(CELL_END), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns]
    between = F.replace(F.to_json(F.array(*marked)), F.lit('","\\u0001'), F.lit(CELL_END))
    return F.regexp_replace(between, r'^\["\\u0001|"\]$', "")


def unpacked_record(columns: Sequence[str], packed: str) -> Column:
    """A JSON object of the named columns, keys in order, built from their :func:`packed_cells`."""
    cells = F.split(F.col(packed), CELL_END, -1)
    pieces = []
    for i, name in enumerate(columns):
        pieces += [F.lit(('",' if i else "{") + json.dumps(name, ensure_ascii=False) + ':"'), cells[i]]
    return F.concat(*pieces, F.lit('"}'))


SHARD_COLUMN = "shard"


def _shard_name(value: Column) -> Column:
    """A folder name per value; NULL and '' would otherwise share one."""
    marked = (value == "") | value.startswith("~")
    return F.when(value.isNull(), F.lit("~null")).when(marked, F.concat(F.lit("~"), value)).otherwise(value)


def _shard_value(name: Column) -> Column:
    return F.when(name == "~null", F.lit(None)).when(name.startswith("~"), F.substring(name, 2, 1 << 30)).otherwise(name)


def json_array_sink(
    df: DataFrame,
    path: str,
    shard_by: str | None = None,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    compression: str = "none",
) -> None:
    """Write one JSON array of objects per shard (one file per ``shard_by`` value).

    The tasks that read the rows also escape their values; these are then hash-partitioned by shard
    and sorted by ``order_by``. The keys are several times longer than the values, so they are added
    only as a shard is written, and neither the shuffle nor the sort carries them. A window marks each
    shard's first and last object, which carry the array's brackets, so every line is an object and the
    file as a whole is one valid array. The sort and the window move what exceeds memory to disk.
    Without ``shard_by`` all rows form one array (and an empty table gives ``[]``).
    With ``compression`` (such as ``gzip``) each file holds one array once it is unpacked.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    shard = _shard_name(F.col(shard_by).cast("string")) if shard_by else F.lit("all")
    places = [f"_place{i}" for i in range(len(order_by))]
    w = Window.partitionBy(SHARD_COLUMN).orderBy(*(places or [F.lit(0)]))
    rows = df.select(
        shard.alias(SHARD_COLUMN), packed_cells(columns).alias("_cells"), *[F.col(c).alias(p) for c, p in zip(order_by, places)]
    )
    rows = rows.select(
        SHARD_COLUMN,
        F.concat(
            F.when(F.row_number().over(w) == 1, F.lit("[")).otherwise(F.lit(",")),
            unpacked_record(columns, "_cells"),
            F.when(F.lead(F.lit(1)).over(w).isNull(), F.lit("]")).otherwise(F.lit("")),
        ).alias("value"),
    )
    if shard_by is None and df.isEmpty():
        df.sparkSession.createDataFrame([("all", "[]")], f"{SHARD_COLUMN} string, value string").write.mode(
            "overwrite"
        ).partitionBy(SHARD_COLUMN).text(path, compression=compression)
        return
    rows.write.mode("overwrite").options(**GZIP_OPTIONS).partitionBy(SHARD_COLUMN).text(path, compression=compression)


def read_json_arrays(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back arrays written by :func:`json_array_sink`: (shard, position, columns...).

    Every line holds one object, so a large file is read in splits by many tasks (a gzip file by one).
    The lines are kept in the shared folder with their place in their split, because another scan may
    split the files elsewhere; counts per split then number them. They are parsed from there, so that
    many tasks share a large gzip file too. A file that holds anything but one whole array fails the
    read, named in the error.
    """
    split = ["file", "split"]
    fail = lambda: F.raise_error(F.concat(F.lit("not one whole JSON array: "), F.col("file")))
    kept = new_output_dir(spark, "json-lines")
    lines = spark.read.schema(f"value string, {SHARD_COLUMN} string").text(path).select(
        SHARD_COLUMN, "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines.write.parquet(kept, compression="zstd")
    lines = spark.read.schema(lines.schema).parquet(kept)

    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("line").alias("first"), F.count("*").alias("n")).select(
        *split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("file")).alias("total"),
    )
    opens, closes = F.col("value").startswith("["), F.col("value").endswith("]")
    position = F.col("line") + F.col("shift")
    shaped = (opens | F.col("value").startswith(",")) & (closes | F.col("value").endswith("}"))
    placed = (opens == (position == 0)) & (closes == (position == F.col("total") - 1))
    array = F.concat(F.lit("["), F.expr("substring(value, 2)"), F.when(closes, F.lit("")).otherwise(F.lit("]")))
    objects = F.from_json(
        F.when(shaped & placed, array).otherwise(fail().cast("string")), T.ArrayType(text_schema(columns)), {"mode": "FAILFAST"}
    )
    # One object a line; only an empty array's single line has none.
    single = F.when(F.col("_i").isNull(), F.col("total") == 1).otherwise(F.col("_i") == 0)
    return (
        lines.join(F.broadcast(splits), split)  # a row per split of a file
        .select(SHARD_COLUMN, "file", "total", position.alias("position"), F.posexplode_outer(objects).alias("_i", "_o"))
        .where(F.when(single, F.col("_i").isNotNull()).otherwise(fail().cast("boolean")))
        .select(_shard_value(F.col(SHARD_COLUMN)).alias(SHARD_COLUMN), "position", *[F.col("_o").getField(c).alias(c) for c in columns])
    )


def check_format(fmt: str) -> str:
    """Accept exactly 'csv' or 'json' (case matters); refuse anything else by name."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; choose 'csv' or 'json'")
    return fmt


def format_sink(
    df: DataFrame,
    path: str,
    fmt: str,
    shard_by: str | None = None,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    compression: str = "none",
) -> None:
    """Write ``columns`` of ``df`` as CSV or as JSON arrays; any other format is refused first."""
    check_format(fmt)
    columns = list(columns) if columns is not None else list(df.columns)
    if fmt == "csv":
        csv_sink(df.select(*columns), path, compression=compression)
    else:
        json_array_sink(df, path, shard_by=shard_by, order_by=order_by, columns=columns, compression=compression)


def dual_sink(
    df: DataFrame,
    csv_path: str,
    json_path: str,
    shard_by: str | None = None,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    compression: str = "none",
) -> None:
    """Write the same rows (``columns`` of ``df``) as CSV and as JSON arrays from one pass.

    The rows are persisted (memory, spilling to disk) by the first write, so the input is
    read once; a lost executor's blocks are recomputed from lineage.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_sink(kept.select(*columns), csv_path, compression=compression)
        json_array_sink(kept, json_path, shard_by=shard_by, order_by=order_by, columns=columns, compression=compression)
    finally:
        kept.unpersist()
