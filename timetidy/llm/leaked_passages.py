"""Finding passages of evaluation items inside training documents.

Every item is cut into windows of consecutive words. A document can only contain a window if it
contains the window's rarest word, so that word alone is joined with the document's words. Length
and position then decide whether the window fits around it, and only what is left is compared
word by word. All of it is DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetidy.llm.storage import stored
from timetidy.sources.tables import read_table

BLOCK_WINDOWS = 50_000  # so many rows of the items' side are broadcast at a time
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _windows(items: DataFrame, width: int) -> DataFrame:
    """Each distinct window with the ids of the items that hold it."""
    last = F.greatest(F.size("words") - width, F.lit(0))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(1), last + 1)).alias("at"))
        .groupBy(F.slice("words", F.col("at"), F.lit(width)).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def _joined_in_blocks(words: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join the column ``word`` of all texts' words with a table made from the items.

    The texts' words are never shuffled: the table is broadcast in blocks of bounded size, with one
    pass over the texts for each.
    """
    blocks = 1 + table.count() // BLOCK_WINDOWS
    own = F.pmod(F.xxhash64("word"), F.lit(blocks))
    return reduce(DataFrame.union, (words.join(F.broadcast(table.where(own == k)), "word", how) for k in range(blocks)))


def leaked_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that lie in a window of ``items`` (item_id, text).

    A window is ``width`` consecutive words of an item; an item of fewer words is one window.
    Returns per row of ``docs``: doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items (items with an occurring window), items_sha256 (hex SHA-256 of their ids, sorted as
    strings and joined by commas) and contaminated. Null and empty texts have no words and no
    hits, items without words are ignored, an item without an id marks words but can't be listed, repeated items count once per id, repeated documents
    get a row each, and an empty table of items leaves every document clean.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    windows = stored(_windows(items, width), "windows")
    spoken = docs.select(F.explode(plain_words(F.col("text"))).alias("word"))
    wanted = stored(windows.select(F.explode("window").alias("word")).distinct(), "window-words")
    uses = stored(_joined_in_blocks(spoken, wanted, "left_semi").groupBy("word").count(), "word-uses")

    by_rarity = Window.partitionBy("window").orderBy("count", "word", "offset")
    anchors = stored(
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(uses, "word")
        .withColumn("rank", F.row_number().over(by_rarity))
        .where("rank = 1")
        .select("word", "offset", "window", "items"),
        "window-anchors",
    )
    around = (
        docs.select("text_key", plain_words(F.col("text")).alias("words"))
        .select("text_key", "words", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word"))
        .select("text_key", "n", "pos", "word", F.least("pos", F.lit(width - 1)).alias("before"),
                F.slice("words", F.greatest(F.col("pos") - (width - 1), F.lit(0)) + 1, F.lit(2 * width - 1)).alias("near"))
    )
    start = F.col("pos") - F.col("offset")
    fits = (F.col("offset") <= F.col("pos")) & (start + F.size("window") <= F.col("n"))
    same = F.slice("near", F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    hits = stored(
        _joined_in_blocks(around, anchors).where(fits).where(same)
        .groupBy("text_key", start.alias("start"), (start + F.size("window")).alias("end"))
        .agg(F.first("items").alias("items")),
        "window-hits",
    )

    earlier = Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    covered = hits.select("text_key", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    held = (
        hits.select("text_key", F.explode("items").alias("item_id")).distinct()
        .groupBy("text_key").agg(F.sort_array(F.collect_list("item_id")).alias("ids"))
    )
    found = covered.join(held, "text_key", "left")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", "text_key", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "text_key", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
