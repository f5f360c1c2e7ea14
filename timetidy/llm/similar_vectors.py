"""Linking near-copies among labelled vectors.

Vectors become balanced binary codes by iterative quantisation: a rotation, learned on a bounded
sample, that moves every component away from zero. What the vectors have in common is taken off first,
or most signs would be equal. Codes are cut into parts, one table per part,
and vectors with equal label meet if a part is equal or differs in one bit: each vector lives in the
bucket of its own part and visits those that lack one of its set bits. There the original vectors
decide. Large buckets are compared block by block, and a task returns one row per vector, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.graph import components
from timetidy.llm.storage import stored
from timetidy.sources.tables import read_table

PART_BITS = 13
LEAST_TABLES, MOST_TABLES = 4, 16
MISSED = 1e-3  # share of pairs at the threshold that all tables together may miss
BLOCK_ROWS = 1_500


def learn_rotation(vectors: np.ndarray, seed: int = 3, rounds: int = 50) -> np.ndarray:
    """The rotation whose signs stay closest to the vectors."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def tables_needed(spread: float, least: float, width: int) -> float:
    """How many tables of ``width`` bits find pairs at cosine ``least``.

    ``spread`` is the usual length of what is left of a unit vector without the common part: the
    shorter it is, the more signs differ between two vectors of a pair.
    """
    half = np.sqrt((1 - least) / 2) / max(spread, 1e-9)
    differ = 2 * np.arcsin(min(half, 1)) / np.pi
    met = (1 - differ) ** width + width * differ * (1 - differ) ** (width - 1)
    return np.log(MISSED) / np.log(max(1 - met, 1e-9)) if met > 0 else np.inf


def learn_codes(vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The common part of unit vectors, the directions whose signs make a code, and each table's signs.

    Where most vectors are near-copies of one another, the common part is what lets them meet, and it
    stays.
    """
    size = vectors.shape[1]
    usual = min(max(-(-size // PART_BITS), LEAST_TABLES), 8)
    width = min(PART_BITS, max(size // usual, 1))
    centre = vectors.mean(0) if len(vectors) else np.zeros(size)
    needed = tables_needed(np.sqrt(max(1 - centre @ centre, 0)), least, width)
    if needed > MOST_TABLES:
        centre, needed = np.zeros(size), usual
    tables = max(usual, int(np.ceil(needed)))
    turns = max(1, -(-tables * width // size))
    rotations = [learn_rotation(vectors - centre, 3 + k) if len(vectors) else np.eye(size) for k in range(turns)]
    bits = min(size * turns, tables * PART_BITS)
    return centre, np.concatenate(rotations, 1), np.array_split(np.arange(bits), tables)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links inside each bucket, or between its two blocks, that no earlier table finds."""
        unit = _matrix(table["embedding"])
        part = table["part"].to_numpy()
        codes = np.stack(table["parts"].combine_chunks().flatten().to_numpy().reshape(len(part), -1), 0)
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "block"))
        at, low, high = (table[c][0].as_py() for c in ("table", "low", "high"))
        _, bucket = np.unique(np.stack([table["label_key"].to_numpy(), part], 1), axis=0, return_inverse=True)
        order = np.argsort(bucket.ravel(), kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(bucket.ravel()))])
        root, links = node.copy(), np.zeros(len(node), np.int64)
        lives = codes[:, at] == part
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows = order[a:b]
            if len(rows) < 2:
                continue
            here = lives[rows]
            rows, homes = np.concatenate([rows[here], rows[~here]]), here.sum()
            met = unit[rows[:homes]] @ unit[rows].T >= least
            np.fill_diagonal(met, False)
            if low != high:
                met &= own[rows[:homes]][:, None] != own[rows]
            if not met.any():
                continue
            near = np.zeros((len(rows), len(rows)), bool)
            near[:homes], near[homes:, :homes] = met, met[:, homes:].T
            new = near.copy()
            for k in range(at):
                differ = codes[rows, k][:, None] ^ codes[rows, k]
                new &= differ & (differ - 1) != 0
            links[rows] = new @ copies[rows]
            while True:
                least_near = np.minimum(root[rows], np.where(near, root[rows], np.iinfo(np.int64).max).min(1))
                if (least_near == root[rows]).all():
                    break
                root[rows] = least_near
        told = (root != node) | (links > 0)
        return pa.table({"node": node[told], "root": root[told], "links": links[told]})

    return compare


def similar_vectors(vectors: DataFrame, least: float = 0.98, sample: int = 5_000) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id bigint, embedding array, label) by cosine.

    Rows link when their labels are equal and not null and the cosine, in double precision, is at
    least ``least``. Returns vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable, its own included) and kept (it is that one). Null, empty and zero vectors and
    those with a null or non-finite component link with nothing, and neither do vectors of
    different lengths. Equal vectors link. Rows that repeat a vec_id count as one node. No pair
    below ``least`` is linked; a pair above it is missed only if its codes differ in two or more bits of every part.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    keyed = rows.where(good).withColumn("key", F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b")))
    distinct = stored(
        keyed.groupBy("key").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")
        ).withColumn("label_key", F.xxhash64("label", F.size("embedding"))),
        "vectors",
    )
    lengths = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    total = distinct.count()
    drawn = distinct.where(F.pmod(F.xxhash64("key"), F.lit(max(total, 1))) < sample).select("embedding")
    codes = {}
    for size in lengths:
        found = drawn.where(F.size("embedding") == size).toArrow()["embedding"]
        codes[size] = learn_codes(_matrix(found) if len(found) else np.zeros((0, size)), least)
    broadcast = vectors.sparkSession.sparkContext.broadcast(codes)

    @F.pandas_udf("array<bigint>")
    def code_parts(column):
        out = [None] * len(column)
        size = column.map(len).to_numpy()
        for n in np.unique(size):
            mine = np.flatnonzero(size == n)
            unit = np.stack(column.iloc[mine].to_list())
            unit = unit / np.abs(unit).max(1, keepdims=True)
            centre, directions, tables = broadcast.value[n]
            bits = (unit / np.linalg.norm(unit, axis=1, keepdims=True) - centre) @ directions >= 0
            for k, places in enumerate(tables):
                part = np.zeros(len(mine), np.int64)
                for place in places:
                    part = part * 2 + bits[:, place]
                for i, value in zip(mine, part, strict=True):
                    out[i] = [*(out[i] or []), value] if k else [value]
        return column.__class__(out)

    coded = stored(distinct.withColumn("parts", code_parts("embedding")), "vector-codes")
    bits = F.array(*(F.lit(1 << k).cast("long") for k in range(PART_BITS)))
    visited = F.transform(F.filter(bits, lambda b: F.col("home").bitwiseAND(b) != 0), lambda b: F.col("home") - b)
    places = (
        coded.select("key", "label_key", F.posexplode("parts").alias("table", "home"))
        .select("key", "label_key", "table", "home", F.explode(F.concat(F.array("home"), visited)).alias("part"))
    )
    buckets = stored(
        places.groupBy("label_key", "table", "part").agg(F.count("*").alias("count"), F.count_if(F.col("home") == F.col("part")).alias("homes"))
        .where("count > 1 and homes > 0")
        .select("label_key", "table", "part", "count", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")),
        "buckets",
    )
    packs = 1 + (buckets.agg(F.sum("count")).first()[0] or 0) // (LEAST_TABLES * 2 * BLOCK_ROWS)
    given = vectors.schema["embedding"].dataType
    exact = given if given.simpleString() == "array<float>" else "array<double>"
    dealt = (
        places.join(buckets, ["label_key", "table", "part"])
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "table", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                F.pmod(F.xxhash64("label_key", "part"), F.lit(packs)).alias("pack"))
        .join(coded.withColumn("embedding", F.col("embedding").cast(exact)), "key")
        .withColumn("length", F.size("embedding"))
    )
    compared = stored(
        dealt.select("pack", "length", "table", "low", "high", "block", "label_key", "part", "parts", "node", "copies", "embedding")
        .groupBy("pack", "length", "table", "low", "high").applyInArrow(_compare(least), "node bigint, root bigint, links bigint"),
        "vector-links",
    )
    groups = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "joined")
    found = (
        distinct.select("key", "node", "copies")
        .join(compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("joined", "node").alias("component_id"))
    )
    linked = keyed.select("vec_id", "key").join(found, "key").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(good, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
