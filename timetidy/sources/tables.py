"""Reading the Parquet tables a job works on, and choosing where jobs write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the session's ``spark.checkpoint.dir``.

    Every executor must see this folder, so it is never a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/timetidy-{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


SPREAD_SETTING = "timetidy.spread.partitions"


def spread_rows(df: DataFrame) -> DataFrame:
    """Redistribute the input of a CPU-heavy row-wise job where the session asks for it.

    Set ``timetidy.spread.partitions`` when tables arrive in fewer splits than the cluster has
    cores, for example as one file with a single row group. Unset, rows stay where they are read.
    """
    partitions = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(partitions)) if partitions else df
