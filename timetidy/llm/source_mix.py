"""Mixing sources by temperature.

Each source's share of all words is raised to an exponent between 0 and 1 and normalised, which
lifts small sources. Bisection finds the smallest exponent that repeats no source more often than
a limit. The largest source is held once, so a mixture never leaves a document out; every other
source fills its budget of words with whole passes and one partial pass, block by block, in a
permuted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetidy.llm.storage import stored
from timetidy.sources.tables import read_table

BLOCK_ROWS = 20_000  # documents whose budget is realised together


def mixing_exponent(least: float, most: float, most_passes: float) -> float:
    """The smallest exponent in [0, 1] that repeats no source more than ``most_passes`` times.

    ``least`` and ``most`` are the shares of the smallest and the largest source. Relative to the
    largest source, a source of share p is repeated (p / most) ** (exponent - 1) times.
    """
    low, high = 0.0, 1.0
    if (least / most) ** -1 <= most_passes:
        return low
    for _ in range(50):
        middle = (low + high) / 2
        if (least / most) ** (middle - 1) <= most_passes:
            high = middle
        else:
            low = middle
    return high


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    return docs.select(
        "doc_id", "source", F.greatest(words, F.lit(1)).cast("long").alias("words"), F.xxhash64("doc_id", F.lit(seed)).alias("turn")
    )


def mixing_plan(docs: DataFrame, most_passes: float = 2.0, seed: int = 0) -> DataFrame:
    """For each source and block of ``docs`` (doc_id, text, source): how its rows are repeated.

    Returns source, block, blocks (of the source), weight (the source's share of the mixture),
    exponent, passes (whole passes over the block) and last_turn: rows up to this place of the
    block's permutation are held once more (null: none).
    """
    rows = _placed(docs, seed)
    sources = stored(rows.groupBy("source").agg(F.sum("words").alias("held"), F.count("*").alias("n")), "sources")
    whole, least, most = sources.agg(F.sum("held"), F.min("held"), F.max("held")).first()
    exponent = mixing_exponent(least / whole, most / whole, most_passes) if whole else 1.0
    share = F.col("held") / F.lit(float(whole or 1))
    total = sources.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0] or 1.0
    plan = sources.select(
        "source", (F.pow(share, F.lit(exponent)) / total).alias("weight"), F.lit(exponent).alias("exponent"),
        F.pow(F.col("held") / F.lit(float(most or 1)), F.lit(exponent - 1.0)).alias("times"), F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"),
    )
    rows = (
        rows.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "blocks"))
    )
    block = Window.partitionBy("source", "block")
    so_far = F.sum("words").over(block.orderBy("turn").rangeBetween(Window.unboundedPreceding, 0))
    budget = (F.col("times") - F.floor("times")) * F.sum("words").over(block)
    return (
        rows.withColumn("fits", so_far - F.col("words") / 2 < budget)
        .groupBy("source", "block", "blocks", "weight", "exponent", F.floor("times").cast("int").alias("passes"))
        .agg(F.max(F.when(F.col("fits"), F.col("turn"))).alias("last_turn"))
    )


def with_passes(docs: DataFrame, most_passes: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with mix_weight, mix_exponent and mix_passes, the times the mixture holds the row.

    Every row is held at least once and at most ``most_passes`` (1 or more) times, rounded up. Null
    sources form one source. Null and empty texts count as one word. Rows with equal doc_id are
    repeated alike. No rows give no rows. Further columns are kept; names starting with ``mix_``
    are taken.
    """
    plan = stored(mixing_plan(docs, most_passes, seed), "mix").select(
        F.struct("source").alias("mix_source"), F.struct("*").alias("mix_plan"), F.col("block").alias("mix_block"), F.col("blocks").alias("mix_blocks")
    )
    blocks = plan.select("mix_source", "mix_blocks").distinct()
    turn = F.xxhash64("doc_id", F.lit(seed))
    extra = F.coalesce(turn <= F.col("mix_plan.last_turn"), F.lit(False)).cast("int")
    return (
        docs.join(blocks, F.struct("source") == F.col("mix_source")).drop("mix_source")
        .withColumn("mix_at", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "mix_blocks")).drop("mix_blocks")
        .join(plan, (F.struct("source") == F.col("mix_source")) & (F.col("mix_at") == F.col("mix_block")))
        .select(*(F.col(f"`{c}`") for c in docs.columns), F.col("mix_plan.weight").alias("mix_weight"),
                F.col("mix_plan.exponent").alias("mix_exponent"), (F.col("mix_plan.passes") + extra).alias("mix_passes"))
    )


def mixed(docs: DataFrame, most_passes: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as the mixture holds it."""
    held = with_passes(docs, most_passes, seed)
    return held.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), "mix_passes"))).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mixture of all documents by source holds each of them."""
    return with_passes(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "mix_weight", "mix_exponent", "mix_passes")
