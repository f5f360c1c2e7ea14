"""Telling a text's language by cross-parsing it with samples of known languages.

Each language keeps a bounded sample of labelled text as a suffix automaton. A text is cut into
the longest phrases that occur in the sample; the better the sample knows the language, the fewer
phrases are needed. The language with the fewest phrases per byte wins, after weighting a phrase
with the bits that it takes to point into the sample.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.tokens import text_bytes
from timetidy.sources.tables import read_table

LANE = 256  # bytes that are parsed in one go; a phrase ends where a lane ends
LANES = 4096
LETTER = re.compile(r"[^\W\d_]")
NEW_PHRASE = 1 << 30

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [c if chr(c).isalpha() else 32 for c in range(128)]


def _letters(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with every run of ASCII non-letters as one space, and the new start of each text."""
    plain = _PLAIN[data]
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[texts]


def language_samples(labelled: DataFrame, passages: int = 100, chars: int = 300) -> dict[str, bytes]:
    """Up to ``passages`` passages of ``chars`` characters for every language.

    ``labelled`` has doc_id, text and lang. Rows are dealt to places by a hash of doc_id, and each
    place takes the passage of one row, so all rows can contribute while the sample stays bounded.
    """
    rows = labelled.where("lang is not null and length(text) > 0").select(
        "doc_id", "text", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(passages)).alias("place"), F.xxhash64("doc_id", F.lit(1)).alias("draw")
    )
    drawn = rows.groupBy("lang", "place").agg(F.min("draw").alias("draw"))
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod("draw", room) + 1).cast("int"), F.lit(chars))
    taken = rows.join(F.broadcast(drawn), ["lang", "place", "draw"]).groupBy("lang", "place").agg(F.min(F.lower(passage)).alias("passage"))
    samples: dict[str, list[str]] = {}
    for row in taken.orderBy("lang", "place").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["passage"])
    return {lang: " ".join(texts).encode() for lang, texts in samples.items()}


class PhraseTable:
    """A suffix automaton as one flat table: (state, byte) gives the next state.

    Where the automaton has no transition, the entry restarts from the root with that byte and
    carries the mark of a new phrase.
    """

    def __init__(self, sample: bytes, codes: np.ndarray, width: int):
        text = codes[_letters(np.frombuffer(sample, np.uint8), np.array([0, len(sample)]))[0]].tolist()
        after, link, length, last = [{}], [-1], [0], 0
        for c in text:
            state, p = len(after), last
            after.append({})
            link.append(0)
            length.append(length[last] + 1)
            while p >= 0 and c not in after[p]:
                after[p][c] = state
                p = link[p]
            if p >= 0:
                q = after[p][c]
                if length[q] != length[p] + 1:
                    twin = len(after)
                    after.append(dict(after[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    while p >= 0 and after[p].get(c) == q:
                        after[p][c] = twin
                        p = link[p]
                    link[q] = twin
                    q = twin
                link[state] = q
            last = state
        restart = np.zeros(width, np.int32)
        restart[list(after[0])] = list(after[0].values())
        table = np.tile(restart * width | NEW_PHRASE, (len(after), 1))
        for state, steps in enumerate(after):
            table[state, list(steps)] = np.fromiter(steps.values(), np.int64, len(steps)) * width
        table[:, 0] = np.arange(len(after)) * width  # padding changes nothing
        self.steps = table.astype(np.int32).ravel()
        self.bits = np.log2(len(text) + 2)

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """The number of phrases in each column of ``lanes``."""
        state, count = np.zeros(lanes.shape[1], np.int32), np.ones(lanes.shape[1], np.int32)
        for row in lanes:
            state = self.steps[state + row]
            count += state >> 30
            state &= NEW_PHRASE - 1
        return count


def predict_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` (doc_id, text) with lang_pred and score, parsing each text as a whole.

    score is 0 where the two best languages tie and nears 1 the fewer phrases the best one needs.
    A null text, or one without a letter, gives ``und`` and 0, as does an empty set of samples.
    Ties go to the first language in alphabetical order. Repeated rows are predicted alike.
    """
    names = sorted(samples)
    seen = sorted({32, *(b for s in samples.values() for b in _PLAIN[np.frombuffer(s, np.uint8)].tolist())})
    codes = np.full(256, len(seen) + 1, np.int64)
    codes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 2
    tables = docs.sparkSession.sparkContext.broadcast([PhraseTable(samples[n], codes, width) for n in names])

    def cost(data, texts):
        """Bits per text and language."""
        plain, starts = _letters(data, texts)
        size = np.diff(starts)
        pieces = -(-size // LANE)
        owner = np.repeat(np.arange(len(size)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, end = starts[owner] + place * LANE, starts[owner + 1]
        plain, bits = np.append(codes[plain], 0), np.zeros((len(size), len(names)))
        for at in range(0, len(owner), LANES):
            index = begin[at : at + LANES] + np.arange(LANE)[:, None]
            lanes = np.where(index < end[at : at + LANES], plain[np.minimum(index, len(plain) - 1)], 0).astype(np.int32)
            for k, table in enumerate(tables.value):
                bits[:, k] += table.bits * np.bincount(owner[at : at + LANES], table.phrases(lanes), len(size))
        return bits

    def predict(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                worded = np.array([bool(t) and LETTER.search(t) is not None for t in part["text"].to_pylist()], bool)
                lang, score = np.full(len(worded), "und", object), np.zeros(len(worded))
                if names and worded.any():
                    bits = cost(*text_bytes(part["lowered"]))
                    best = bits.argmin(1)
                    ranked = np.sort(bits, 1)
                    lang[worded] = np.array(names, object)[best[worded]]
                    if len(names) > 1:
                        score[worded] = 1 - ranked[worded, 0] / ranked[worded, 1]
                    else:
                        score[worded] = 1.0
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text", F.lower("text").alias("lowered"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language_samples(docs.where(~held_out))
    return predict_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
