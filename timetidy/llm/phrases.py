"""Mining collocations: phrases whose words occur together far more often than apart.

Phrases are counted in counting quotient filters. A phrase of numbered words is a number of a few
dozen bits. It is permuted invertibly and cut in two: the quotient says in which bucket the rest, the
remainder, is kept beside its count. Nothing is lost, as the phrase can be computed back from both.
Within a bucket remainders are sorted, so that the filters of many tasks merge like sorted lists, a
range of buckets at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetidy.llm.storage import mapped_file, stored, written_file
from timetidy.llm.tokens import WHITE_SPACE, byte_values, mix, placed_words, text_bytes, text_parts
from timetidy.sources.tables import new_output_dir, read_table

BREAKS = (*b".,;:!?\n\v\f\r",)  # no phrase reaches across these
LISTED_WORDS = 1 << 20  # words in one file of the word list
FILTER_PHRASES = 1 << 21  # phrases that a task gathers in a filter, and that it merges at once

_WORDS = byte_values({*WHITE_SPACE, *BREAKS})
_BREAK = np.isin(np.arange(256), BREAKS)


def _permuted(high: np.ndarray, low: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle numbers of ``bits`` high and 2 * ``bits`` low bits among themselves, or ``back``."""
    few, many = np.uint64((1 << bits) - 1), np.uint64((1 << 2 * bits) - 1)
    for turn in (2, 1, 0) if back else (0, 1, 2):
        if turn == 1:
            low = low ^ (mix(high + np.uint64(turn)) & many)
        else:
            high = high ^ (mix(low + np.uint64(turn)) & few)
    return high, low


def _summed(quotient: np.ndarray, rest: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct entries in order, with their counts added up."""
    order = np.lexsort((rest, quotient))
    quotient, rest = quotient[order], rest[order]
    new = np.flatnonzero(np.concatenate([[True], (quotient[1:] != quotient[:-1]) | (rest[1:] != rest[:-1])])[: len(order)])
    return quotient[new], rest[new], np.add.reduceat(count[order], new) if len(new) else count[:0]


def packed_filter(quotient: np.ndarray, rest: np.ndarray, count: np.ndarray, first: int, buckets: int, bits: int) -> dict[str, bytes]:
    """Sorted entries of the buckets from ``first`` on: a bit for each entry and each bucket's end,
    the remainders in whole bytes, and a byte for each count, with those of 255 or more beside it."""
    places = np.zeros(len(rest) + buckets, bool)
    places[np.arange(len(rest)) + (quotient - np.uint64(first)).astype(np.int64)] = True
    return {
        "places": np.packbits(places).tobytes(),
        "rests": rest.view(np.uint8).reshape(-1, 8)[:, : (2 * bits + 7) // 8].tobytes(),
        "counts": np.minimum(count, 255).astype(np.uint8).tobytes(),
        "large": count[count >= 255].astype(np.int64).tobytes(),
    }


def unpacked_filter(data: dict[str, bytes], first: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries given to :func:`packed_filter`."""
    count = np.frombuffer(data["counts"], np.uint8).astype(np.int64)
    count[count == 255] = np.frombuffer(data["large"], np.int64)
    places = np.flatnonzero(np.unpackbits(np.frombuffer(data["places"], np.uint8)))
    rest = np.zeros((len(count), 8), np.uint8)
    rest[:, : (2 * bits + 7) // 8] = np.frombuffer(data["rests"], np.uint8).reshape(len(count), -1)
    return (places - np.arange(len(count)) + first).astype(np.uint64), rest.reshape(-1).view(np.uint64), count


def _word_keys(words: np.ndarray, lang_keys: np.ndarray) -> np.ndarray:
    return mix(words ^ lang_keys.view(np.uint64)).view(np.int64)


@lru_cache(maxsize=None)
def _listed(path: str) -> np.ndarray:
    return mapped_file(path).view(np.int64)


def _word_ids(keys: np.ndarray, files: list[tuple[str, int]]) -> np.ndarray:
    """The number of each word in the word list, from 1 on; 0 for words that aren't in it."""
    ids = np.zeros(len(keys), np.uint64)
    for k, (path, before) in enumerate(files):
        own = np.flatnonzero(keys % len(files) == k) if len(files) > 1 else slice(None)
        listed = _listed(path)
        at = np.minimum(np.searchsorted(listed, keys[own]), len(listed) - 1)
        ids[own] = np.where(listed[at] == keys[own], at + before + 1, 0)
    return ids


def _numbered_words(words: DataFrame) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Number ``words`` (lang, lang_key, word, n) from 1 on, and write the list that tasks look them up in."""
    parts, folder = 1 + words.count() // LISTED_WORDS, new_output_dir(words.sparkSession, "word-list")

    @F.pandas_udf("long")
    def key(word: pd.Series, lang_key: pd.Series) -> pd.Series:
        return pd.Series(_word_keys(placed_words(pa.array(word, pa.string()), _WORDS)[0], lang_key.to_numpy(np.int64)))

    def write(table: pa.Table) -> pa.Table:
        keys = np.sort(table["key"].to_numpy())
        path = written_file(folder, ".words", keys.tobytes())
        return pa.table({"part": table["part"].slice(0, 1), "path": [path], "size": pa.array([len(keys)], pa.int64())})

    keyed = words.withColumn("key", key("word", "lang_key")).withColumn("part", F.pmod("key", F.lit(parts)))
    keyed = stored(keyed, "frequent-words")
    written = {r["part"]: r for r in keyed.select("part", "key").groupBy("part").applyInArrow(write, "part long, path string, size long").collect()}
    files, before = [], 0
    for part in range(parts):
        if part not in written:
            return keyed.select(F.lit(0).cast("long").alias("id"), "lang", "word", "n"), []
        files.append((written[part]["path"], before))
        before += written[part]["size"]
    offsets = F.array(*[F.lit(b) for _, b in files])
    rank = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return keyed.select((rank + F.get(offsets, F.col("part").cast("int"))).cast("long").alias("id"), "lang", "word", "n"), files


def _phrase_counts(docs: DataFrame, files: list[tuple[str, int]], listed: int, words: int, least: int) -> DataFrame:
    """Phrases of two and three listed words that occur ``least`` times: (w1, w2, w3, a).

    A phrase of two has 0 in the place of its first word.
    """
    bits = int(listed).bit_length()
    shards = min(1 + 2 * words // FILTER_PHRASES, 1 << bits)
    edges = [(k << bits) // shards for k in range(shards + 1)]
    schema = pa.schema([("shard", pa.int32()), *((name, pa.binary()) for name in ("places", "rests", "counts", "large"))])

    def phrases(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, starts, first = placed_words(part["text"], _WORDS)
        if not len(hashes):
            return np.empty(0, np.uint64), np.empty(0, np.uint64)
        ids = _word_ids(_word_keys(hashes, np.repeat(part["lang_key"].to_numpy(), np.diff(first))), files)
        goes_on = ~np.logical_or.reduceat(_BREAK[text_bytes(part["text"])[0]], starts)
        goes_on[first[1:][first[1:] > 0] - 1] = False
        two = np.flatnonzero(goes_on[:-1] & (ids[:-1] > 0) & (ids[1:] > 0))
        three = two[:-1][np.diff(two) == 1]
        shift = np.uint64(bits)
        high = np.concatenate([np.zeros(len(two), np.uint64), ids[three]])
        return high, np.concatenate([ids[two] << shift | ids[two + 1], ids[three + 1] << shift | ids[three + 2]])

    def packed(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        quotient, rest = _permuted(*(np.concatenate(x) for x in zip(*gathered)), bits)
        quotient, rest, count = _summed(quotient, rest, np.ones(len(rest), np.int64))
        cuts = np.searchsorted(quotient, np.array(edges, np.uint64))
        rows = [
            {"shard": k, **packed_filter(quotient[a:b], rest[a:b], count[a:b], edges[k], edges[k + 1] - edges[k], bits)}
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            for part in text_parts(batch, "text"):
                gathered.append(phrases(part))
                held += len(gathered[-1][0])
                if held >= FILTER_PHRASES:
                    yield packed(gathered)
                    gathered, held = [], 0
        if held:
            yield packed(gathered)

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        filters = [unpacked_filter(row, edges[key[0].as_py()], bits) for row in table.to_pylist()]
        quotient, rest, count = _summed(*(np.concatenate(x) for x in zip(*filters)))
        often = count >= least
        high, low = _permuted(quotient[often], rest[often], bits, back=True)
        ids = (high, low >> np.uint64(bits), low & np.uint64((1 << bits) - 1))
        return pa.table({**{f"w{k}": i.view(np.int64) for k, i in enumerate(ids, 1)}, "a": count[often]})

    filters = docs.mapInArrow(counted, "shard int, places binary, rests binary, counts binary, large binary")
    return filters.groupBy("shard").applyInArrow(merged, "w1 long, w2 long, w3 long, a long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in exact arithmetic, for counts of up to 14 digits."""
    whole = lambda c: f"cast({c} as decimal(14,0))"
    return F.expr(f"(cast(1000000 as decimal(7,0)) * {whole(a)} * {whole(a)}) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The strongest phrases of two and three words of each language of ``docs`` (lang, text).

    Words are parted by white space and punctuation (.,;:!?), across which no phrase reaches but for
    blanks and tabs; A-Z are lower-cased. A phrase with ``a`` >= ``least`` occurrences is cut in two where that scores lowest
    (ties: the first cut); its score is 1,000,000 times a squared over the product of the occurrences
    ``l`` and ``r`` of both parts, rounded down. Phrases of two inside a phrase of three that occurs at
    least half as often are left out. Returns the ``top`` phrases per language by score, then
    occurrences, then text: lang, rank, phrase, a, l, r, n (all words of the language) and score. A
    null lang counts as ``und``, a null text as empty; languages without such phrases have no rows.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    spoken = docs.select("lang", "lang_key", F.explode(F.split(lowered, r"[\x09-\x0D .,;:!?]+")).alias("word")).where("word <> ''")
    counts = stored(spoken.groupBy("lang", "lang_key", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words, files = _numbered_words(counts.where(F.col("n") >= least))
    words = stored(words, "numbered-words")
    found = _phrase_counts(docs.select("lang_key", "text"), files, words.count(), counts.agg(F.sum("n")).first()[0] or 0, least)
    found = stored(found if files else found.limit(0), "phrases")

    single = lambda place, name: words.select(F.col("id").alias(place), F.col("n").alias(name))
    pairs = found.where("w1 = 0").select("w2", "w3", "a")
    pair = lambda x, y, name: pairs.select(F.col("w2").alias(x), F.col("w3").alias(y), F.col("a").alias(name))
    triples = found.where("w1 > 0")
    longer = (
        triples.select("a", F.inline(F.array(F.struct(F.col("w1").alias("w2"), F.col("w2").alias("w3")), F.struct("w2", "w3"))))
        .groupBy("w2", "w3").agg(F.max("a").alias("longer"))
    )
    alone = pairs.join(longer, ["w2", "w3"], "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True)))
    alone = alone.join(single("w2", "l"), "w2").join(single("w3", "r"), "w3").select(
        F.lit(0).cast("long").alias("w1"), "w2", "w3", "a", "l", "r", _score("a", "l", "r").alias("score")
    )
    triples = (
        triples.join(single("w1", "l1"), "w1").join(single("w3", "r2"), "w3")
        .join(pair("w1", "w2", "l2"), ["w1", "w2"]).join(pair("w2", "w3", "r1"), ["w2", "w3"])
    )
    cut = F.least(*[F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
    triples = triples.withColumn("cut", cut).select("w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")

    text = lambda place: words.select(F.col("id").alias(place), F.col("word").alias(f"{place}_text"))
    phrases = alone.unionByName(triples).join(text("w1"), "w1", "left").join(text("w2"), "w2")
    phrases = phrases.join(words.select(F.col("id").alias("w3"), "lang", F.col("word").alias("w3_text")), "w3")
    phrases = phrases.select("lang", F.concat_ws(" ", "w1_text", "w2_text", "w3_text").alias("phrase"), "a", "l", "r", "score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        phrases.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
