"""Dealing documents to shards with jump consistent hashing.

A document's shard follows from its id and the number of shards alone. When a shard is appended,
only the documents that belong into it move, and they move nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetidy.sources.tables import read_table

TAKEN = ("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
RUN_ROWS = 100_000  # rows that one task numbers at a time


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    at, going = np.zeros(len(keys), np.int64), np.arange(len(keys))
    while len(going):
        shard[going] = at[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(np.float64) + 1.0
        at[going] = ((shard[going] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        going = going[at[going] < shards]
    return shard


def sharded(docs: DataFrame, shards: int = 40, keep: Sequence[str] = ()) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ``shards`` shards.

    Returns per row: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law (``key``),
    shard, slot (its place in the shard, from 0 without gaps) and grown_shard (its shard if there
    were one more). A null text has the size and checksum of an empty one. Rows with equal doc_id,
    null included, share a shard and have slots of their own. No rows give no rows. The columns of
    ``docs`` named in ``keep`` follow, if need be with a mark behind a name that is taken.
    """

    @F.pandas_udf("struct<shard int, grown_shard int>")
    def place(key: pd.Series) -> pd.DataFrame:
        keys = key.to_numpy(np.int64).view(np.uint64)
        return pd.DataFrame({"shard": jump_shards(keys, shards), "grown_shard": jump_shards(keys, shards + 1)})

    runs = 1 + docs.count() // (shards * RUN_ROWS)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), place(F.xxhash64("doc_id")).alias("to"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(runs)).alias("run"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(keep)] or [F.lit(None).alias("none")]).alias("kept"),
    ).select("doc_id", "size", "text_crc32", "law", "to.*", "run", "kept")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("shard", "run").count()
        .select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    )
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("slot", F.row_number().over(within) - 1)
        .join(begins, ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("begin") + F.col("slot")).alias("slot"), "grown_shard",
                *[F.col(f"kept.c{k}").alias(f"{c}_" if c.lower() in TAKEN else c) for k, c in enumerate(keep)])
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards."""
    return sharded(read_table(spark, tables_dir, "documents"))
