"""A flight table kept by month, in which a merge rewrites only the months it touches.

Each merge writes ``<table>/version=N/flight_month=YYYYMM`` for its own months, whole. The table is
the newest finished folder of every month, so readers never see half a merge, and the files of
other months stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flights import with_natural_key
from ..schema import NATURAL_KEY

MONTH = "flight_month"


def flight_month() -> Column:
    """The month of a normalised natural key as YYYYMM; 0 for dates that name no month."""
    real = F.col("YEAR").between(1, 9999) & F.col("MONTH").between(1, 12)
    return F.when(real, F.col("YEAR") * 100 + F.col("MONTH")).otherwise(0)


def _month_folders(spark: SparkSession, table_path: str) -> tuple[dict[int, str], int]:
    """The newest finished folder of every month, and the last version begun (0: none)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(table_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def numbered(folder: str, name: str) -> dict[int, str]:
        names = [s.getPath().getName() for s in fs.listStatus(path(folder)) if s.isDirectory()]
        return {int(n.partition("=")[2]): f"{folder}/{n}" for n in names if n.startswith(f"{name}=")}

    versions = numbered(table_path, "version") if fs.exists(path(table_path)) else {}
    finished = [versions[n] for n in sorted(versions) if fs.exists(path(f"{versions[n]}/_SUCCESS"))]
    return reduce(lambda months, version: months | numbered(version, MONTH), finished, {}), max(versions, default=0)


def read_monthly(spark: SparkSession, table_path: str) -> DataFrame:
    """The whole table as of its last finished merge."""
    folders, _ = _month_folders(spark, table_path)
    if not folders:
        raise FileNotFoundError(f"no merged rows in {table_path}")
    return spark.read.parquet(*folders.values())


def merge_monthly(
    spark: SparkSession, table_path: str, updates: DataFrame, fresh: DataFrame, merged: Callable[[DataFrame], DataFrame]
) -> str:
    """Merge ``updates`` into the table and return the folder of the months written.

    ``merged`` combines the stored rows of the touched months with the updates; ``fresh`` is what
    the updates give where none are stored. Both carry the normalised natural key. Updates without
    rows write an empty version, which changes nothing. Merges into one table must not overlap.
    """
    touched = with_natural_key(updates.select(*NATURAL_KEY)).select(flight_month()).distinct().collect()
    folders, last = _month_folders(spark, table_path)
    stored = [folders[month] for (month,) in touched if month in folders]
    rows = merged(spark.read.parquet(*stored)) if stored else fresh
    target = f"{table_path}/version={last + 1}"
    # The hint keeps a month's rows in few files, but splits a large month.
    rows.withColumn(MONTH, flight_month()).hint("rebalance", MONTH).write.mode("error").partitionBy(MONTH).parquet(target)
    return target
