"""A word-pair language model in compact files that every task maps into memory.

The first level of the trie holds all words, the second the words seen after each word. Both are
Elias-Fano lists cut into shards of bounded size. A word's number is its place in the first level;
pointers lead from it to the range of its successors, in which the next word is searched. Probabilities are interpolated (Witten-Bell):
the more different words have followed a word, the more weight goes to the words' own frequencies.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm import packed_levels as levels
from timetidy.llm.storage import mapped_file, written_file
from timetidy.llm.tokens import word_hashes
from timetidy.sources.tables import new_output_dir, read_table

END = np.uint64(0x5E17E1CE0FA11D0C)  # stands for the end of a text
SHARD_ROWS = 3_000_000
BATCH_WORDS = 1_000_000
STEP = 2e-4  # probabilities are kept as 16-bit multiples of this, in log10


@lru_cache(maxsize=None)
def _mapped(path: str) -> dict[str, np.ndarray]:
    return levels.from_mapped(mapped_file(path))


def _texts(batches, column="text"):
    """Slices of the batches of about BATCH_WORDS words: rows, words with ends, and each text's start."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            part = batch.slice(at, 128)
            words, first = word_hashes(part[column])
            held.append((part, np.insert(words, first[1:], END), np.diff(first) + 1))
            size += len(words)
            if size >= BATCH_WORDS:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held):
    count = np.concatenate([c for _, _, c in held])
    return [p for p, _, _ in held], np.concatenate([w for _, w, _ in held]), np.concatenate([[0], np.cumsum(count)])


def _packed(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per shard with each column's values as bytes."""
    order = np.argsort(shard, kind="stable")
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard[order])) + 1, [len(order)]])
    pieces = list(zip(cuts[:-1], cuts[1:], strict=True)) if len(order) else []
    sorted_columns = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[order][cuts[:-1]] if pieces else [], pa.int64()), *(pa.array([v[a:b].tobytes() for a, b in pieces], pa.binary()) for v in sorted_columns.values())],
        ["shard", *columns],
    )


def _unpacked(table: pa.Table, **kinds) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[k].to_pylist()), kind) for k, kind in kinds.items()]


class WordModel:
    """Where the model's files lie, and how words and pairs are found in them."""

    def __init__(self, words: list[tuple[str, int, int]], tokens: int):
        self.shards = len(words)
        self.word_files = [path for path, _, _ in words]
        sizes = [n for _, n, _ in words]
        self.begins = np.cumsum([0, *sizes])
        self.vocabulary, self.tokens = int(self.begins[-1]), tokens
        self.grid, self.pair_files, self.type_files = 1, {}, {}

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number in the first level (-1: unknown) and its count."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        cuts = np.searchsorted(_word_shard(distinct, self.shards), np.arange(self.shards + 1))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b and self.word_files[k]:
                level = _mapped(self.word_files[k])
                at = levels.find(level, distinct[a:b])
                number[a:b] = np.where(at < 0, -1, at + self.begins[k])
                count[a:b] = np.where(at < 0, 0, level["count"][np.maximum(at, 0)])
        return number[back], count[back]

    def pair_shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Pairs are cut both ways, so the words after a very common word spread over shards."""
        return first * self.grid // self.vocabulary * self.grid + second * self.grid // self.vocabulary

    def within(self, number: np.ndarray) -> np.ndarray:
        """A word's place among those that the same row or column of shards holds."""
        return number - -(-(number * self.grid // self.vocabulary) * self.vocabulary // self.grid)

    def scores(self, hashes: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count, and the log10 probability by itself and after the word before it."""
        number, count = self.number(hashes)
        alone = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        after = alone.copy()
        second = np.flatnonzero(~opens)
        first = second - 1
        known = number[first] >= 0
        first, second = first[known], second[known]
        types = np.ones(len(first))
        part = np.searchsorted(self.begins, number[first], "right") - 1
        for k, path in self.type_files.items():
            mine = part == k
            types[mine] = _mapped(path)["types"][number[first[mine]] - self.begins[k]]
        share = types / (types + count[first])
        seen = np.zeros(len(first))
        able = np.flatnonzero(number[second] >= 0)
        a, b = number[first[able]], number[second[able]]
        shard = self.pair_shard(a, b)
        order = np.argsort(shard, kind="stable")
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard[order])) + 1, [len(order)]])
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            mine = order[low:high]
            if len(mine) and (path := self.pair_files.get(int(shard[mine[0]]))):
                level = _mapped(path)
                at = levels.find_children(level, self.within(a[mine]), self.within(b[mine]))
                there = at >= 0
                seen[able[mine[there]]] = 10 ** (-STEP * level["share"][at[there]].astype(float))
        after[second] = np.log10((1 - share) * seen + share * 10 ** alone[second])
        return count, alone, after


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def learn_words(docs: DataFrame) -> WordModel:
    """Count the words and pairs of all texts of ``docs`` and write them as the model's levels."""
    folder = new_output_dir(docs.sparkSession, "words")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // (20 * SHARD_ROWS)

    def count_words(batches):
        for _, words, _ in _texts(batches):
            found, n = np.unique(words, return_counts=True)
            yield _packed(_word_shard(found, shards), {"words": found, "counts": n})

    def write_words(table: pa.Table) -> pa.Table:
        words, n = _unpacked(table, words=np.uint64, counts=np.int64)
        words, back = np.unique(words, return_inverse=True)
        n = np.bincount(back, n).astype(np.int64)
        arrays = levels.encode(words, 1 << 64) | {"count": n}
        path = written_file(folder, ".words", *levels.to_parts(arrays))
        return pa.table({"shard": table["shard"][:1], "path": [path], "n": [len(words)], "total": [int(n.sum())]})

    form = "shard bigint, path string, n bigint, total bigint"
    counted = docs.select("text").mapInArrow(count_words, "shard bigint, words binary, counts binary")
    files = {r["shard"]: r for r in counted.groupBy("shard").applyInArrow(write_words, form).collect()}
    model = WordModel(
        [(files[k]["path"], files[k]["n"], 0) if k in files else ("", 0, 0) for k in range(shards)], sum(r["total"] for r in files.values())
    )
    if not model.vocabulary:
        return model
    model.grid = math.ceil(math.sqrt(1 + model.tokens // SHARD_ROWS))

    def count_pairs(batches):
        for _, words, first in _texts(batches):
            number, _ = model.number(words)
            follows = np.ones(len(words), bool)
            follows[first[:-1]] = False
            second = np.flatnonzero(follows)
            pair, n = np.unique(number[second - 1] * model.vocabulary + number[second], return_counts=True)
            a, b = pair // model.vocabulary, pair % model.vocabulary
            yield _packed(model.pair_shard(a, b), {"pairs": pair, "counts": n.astype(np.int32)})

    def write_pairs(table: pa.Table) -> pa.Table:
        pairs, n = _unpacked(table, pairs=np.int64, counts=np.int32)
        order = np.argsort(pairs, kind="stable")
        new = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        n, pairs = np.add.reduceat(n[order].astype(np.int64), new), pairs[order][new]
        first, second = pairs // model.vocabulary, pairs % model.vocabulary
        heads = np.flatnonzero(np.diff(first, prepend=-1))
        types = np.diff(np.append(heads, len(first)))
        part = np.searchsorted(model.begins, first[heads], "right") - 1
        held = np.zeros(len(heads), np.int64)
        for k in np.unique(part):
            held[part == k] = _mapped(model.word_files[k])["count"][first[heads[part == k]] - model.begins[k]]
        share = np.clip(np.rint(-np.log10(n / np.repeat(held, types)) / STEP), 0, 65535).astype(np.uint16)
        level = levels.encode_children(model.within(first), model.within(second), -(-model.vocabulary // model.grid) + 1)
        path = written_file(folder, ".pairs", *levels.to_parts(level | {"share": share}))
        out = _packed(part, {"words": first[heads], "types": types})
        return pa.table({
            "shard": pa.array([int(table["shard"][0].as_py()), *([None] * len(out))], pa.int64()), "path": pa.array([path, *([None] * len(out))]),
            "part": pa.array([None, *out["shard"].to_pylist()], pa.int64()), "words": pa.array([None, *out["words"].to_pylist()], pa.binary()),
            "types": pa.array([None, *out["types"].to_pylist()], pa.binary()),
        })

    def write_types(table: pa.Table) -> pa.Table:
        words, n = _unpacked(table, words=np.int64, types=np.int64)
        k = table["part"][0].as_py()
        types = np.bincount(words - model.begins[k], n, int(model.begins[k + 1] - model.begins[k]))
        path = written_file(folder, ".types", *levels.to_parts({"types": types.astype(np.uint32)}))
        return pa.table({"part": table["part"][:1], "path": [path]})

    pairs = docs.select("text").mapInArrow(count_pairs, "shard bigint, pairs binary, counts binary")
    written = pairs.groupBy("shard").applyInArrow(write_pairs, "shard bigint, path string, part bigint, words binary, types binary")
    kept = new_output_dir(docs.sparkSession, "pair-files")
    written.write.parquet(kept)
    written = docs.sparkSession.read.schema(written.schema).parquet(kept)
    types = written.where("part is not null").select("part", "words", "types").groupBy("part").applyInArrow(write_types, "part bigint, path string")
    model.pair_files = {r["shard"]: r["path"] for r in written.where("shard is not null").select("shard", "path").collect()}
    model.type_files = {r["part"]: r["path"] for r in types.collect()}
    return model


def score_words(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in learning), train_tokens,
    base_score (log10 probability by single words) and score (by the whole model). A null text is
    scored like an empty one, which is only an end. A model learned from nothing knows no token.
    Repeated rows get equal scores.
    """
    def score(batches):
        for parts, words, first in _texts(batches):
            opens = np.zeros(len(words), bool)
            opens[first[:-1]] = True
            count, alone, after = model.scores(words, opens)
            total = lambda x: np.add.reduceat(x, first[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([p["doc_id"] for p in parts]), pa.array(np.diff(first)), pa.array(total((count > 0).astype(np.int64))),
                 pa.array(np.full(len(first) - 1, model.tokens)), pa.array(total(alone)), pa.array(total(after))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document; a seventh of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_words(docs, learn_words(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
