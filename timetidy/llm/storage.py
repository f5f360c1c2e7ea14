"""Keeping intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from timetidy.sources.tables import new_output_dir


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1_000  # texts are long, so fewer rows than usual go to Python at a time


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it read from there.

    The plan behind it is not run again, and a lost executor loses none of it.
    """
    path, conf = new_output_dir(df.sparkSession, label), df.sparkSession.conf
    usual = conf.get(ARROW_ROWS)
    conf.set(ARROW_ROWS, TEXTS_PER_BATCH)
    try:
        df.write.parquet(path)
    finally:
        conf.set(ARROW_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path on it, for use inside tasks."""
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")


def written_file(folder: str, suffix: str, *parts: bytes) -> str:
    """Write a new file into ``folder`` under a name of its own and return its path.

    A task that runs twice writes two files; only the path that its result names is used.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, local = open_folder(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    with system.open_output_stream(local, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def mapped_file(path: str) -> np.memmap:
    """The bytes of a file, mapped into memory; a file of a remote store is first copied to an
    unnamed local one, which disappears with the process."""
    system, local = open_folder(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(local, np.uint8, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(local, compression=None) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")
