"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written to the shared
folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.leaked_passages import leaked_passages
from timetidy.llm.shards import sharded
from timetidy.llm.similar_texts import similar_texts
from timetidy.llm.source_mix import mixed
from timetidy.llm.storage import stored
from timetidy.llm.text_quality import learn_quality, score_quality
from timetidy.sources.tables import read_table

LEAST_QUALITY = 0.3


def _columns(docs: DataFrame):
    return [F.col(f"`{c}`") for c in docs.columns]


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for all columns that no stage reads, so that none can clash."""
    return docs.toDF(*(c if c in ("doc_id", "text", "source") else f"column{k}" for k, c in enumerate(docs.columns)))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts; all of them where nothing can be learned.

    Null and empty texts are judged as empty. Repeated rows are judged alike. No rows give no rows.
    """
    plain = _plain(docs)
    model = learn_quality(plain, read_table(spark, tables_dir, "labels"))
    return score_quality(plain, model).where(F.col("score") >= LEAST_QUALITY).select(*_columns(plain)).toDF(*docs.columns)


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs``, and the same under plain names with a column ``row_key`` that tells its rows apart in every scan.

    The key is made of a row's file and its place there. Documents that are not read straight from
    Parquet files are written to some first.
    """
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation" or not all(f.endswith(".parquet") for f in docs.inputFiles()):
        docs = stored(docs, "documents")
    names = zip(_columns(docs), _plain(docs).columns)
    return docs, docs.select(*(c.alias(name) for c, name in names), F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-copies: the one with the smallest doc_id, null coming last.

    A row loaded twice is a copy of itself. Rows that share a doc_id but not their text stay.
    """
    docs, keyed = _keyed(docs)
    groups = stored(similar_texts(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id"), "groups")
    several = groups.where("row_key <> component_id")
    members = several.union(several.select("component_id", "component_id").distinct())
    members = stored(members.join(keyed.select("row_key", "doc_id"), "row_key"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("first_key"))
    copies = members.join(first, "component_id").where("row_key <> first_key").select("row_key")
    return keyed.join(stored(copies, "copies"), "row_key", "left_anti").drop("row_key").toDF(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows without a passage of the benchmark, whatever their doc_id."""
    docs, keyed = _keyed(docs)
    found = leaked_passages(keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = found.where("contaminated").select(F.col("doc_id").alias("row_key"))
    return keyed.join(stored(leaks, "leaks"), "row_key", "left_anti").drop("row_key").toDF(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small sources repeated to lift their weight.

    Documents without a source form a source of their own. No rows give no rows.
    """
    return mixed(_plain(docs)).toDF(*docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with all its columns, its shard and its slot there.

    Repeated rows share a shard and have slots of their own. No rows give no rows.
    """
    return sharded(docs, keep=[c for c in docs.columns if c != "doc_id"])


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
