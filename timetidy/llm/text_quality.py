"""Scoring text quality with a classifier learned from trusted good and unlabelled text.

Bad text is rarely labelled, so the classifier sees only positives and unlabelled rows. Its loss
is the non-negative unbiased estimate of the risk: what the unlabelled rows say about negatives,
less the positives' estimated part of it, never below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.tokens import text_bytes, text_parts, word_hashes
from timetidy.sources.tables import read_table

SIGNS = "\n\t .,;:!?'\"()[]{}<>|/\\-_=+*#$%&@~^`"
_CLASS = np.full(256, 0, np.int64)
_CLASS[128:192] = 1
_CLASS[192:] = 2
for _at, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", *SIGNS), start=3):
    _CLASS[[ord(c) for c in _chars]] = _at
CLASSES = int(_CLASS.max()) + 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes and of neighbouring classes, and repetition."""
    data, texts = text_bytes(column)
    n, size = len(column), np.maximum(np.diff(texts), 1)
    cell = np.repeat(np.arange(n) * CLASSES, np.diff(texts))
    cell += _CLASS[data]
    singles = np.bincount(cell, minlength=n * CLASSES).reshape(n, -1)
    runs = np.bincount(cell[1:][cell[1:] == cell[:-1]], minlength=n * CLASSES).reshape(n, -1)
    del cell
    words, first = word_hashes(column)
    count = np.diff(first)
    word_owner = np.repeat(np.arange(n), count)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])
    order = np.lexsort((words, word_owner))
    ranked, ranked_owner = words[order], word_owner[order]
    new = np.ones(len(words), bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (ranked_owner[1:] != ranked_owner[:-1])
    per_word = np.maximum(count, 1)
    more = np.stack([
        np.bincount(word_owner[again], minlength=n) / per_word,
        np.bincount(ranked_owner[new], minlength=n) / per_word,
        np.log1p(count) / 10,
        per_word * 5 / size,
        count == 0,
    ], 1)
    return np.hstack([np.sqrt(singles / size[:, None]), np.sqrt(runs / size[:, None]), more]).astype(np.float32)
FIRST_PRIOR = 0.5  # what the model assumes that only serves to estimate the prior


class QualityModel:
    """A network with one hidden layer, trained by minimising the non-negative risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 32, rounds: int = 1500, batch: int = 512):
        draw = np.random.default_rng(7)
        both = np.vstack([positive, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 0.02
        shapes = ((both.shape[1], hidden), (hidden,), (hidden,), ())
        self.weights = [draw.normal(0, 1 / np.sqrt(both.shape[1]), s) if k in (0, 2) else np.zeros(s) for k, s in enumerate(shapes)]
        first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        for step in range(1, rounds + 1):
            p = positive[draw.integers(0, len(positive), batch)]
            u = unlabelled[draw.integers(0, len(unlabelled), batch)]
            x = (np.vstack([p, u]) - self.mean) / self.scale
            inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
            out = inner @ self.weights[2] + self.weights[3]
            good = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
            as_bad = np.logaddexp(0, out)
            negative_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
            slope = np.concatenate([-prior * good[:batch], good[batch:]]) / batch
            if negative_risk < 0:
                slope = -slope  # the estimate overfits: undo it
            else:
                slope[:batch] -= prior * (1 - good[:batch]) / batch
            back = np.outer(slope, self.weights[2]) * (inner > 0)
            slopes = [x.T @ back, back.sum(0), inner.T @ slope, slope.sum()]
            rate = 3e-3 * (1 - step / rounds) + 1e-5
            for k, g in enumerate(slopes):
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def score(self, features: np.ndarray) -> np.ndarray:
        inner = np.maximum((features - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        return 1 / (1 + np.exp(-np.clip(inner @ self.weights[2] + self.weights[3], -30, 30)))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good rows among the unlabelled ones, from the scores of both.

    Above any score the unlabelled rows hold at least the good ones' part of it, so that the share
    can't exceed the ratio of both parts. It is smallest where next to no bad row scores as high. Each
    ratio is lowered by two standard errors: too large a share lets bad rows pass, while one that is
    a little too small does no harm.
    """
    above = [((unlabelled >= level).mean(), positive >= level) for level in np.quantile(positive, np.linspace(0, 0.5, 11))]
    return float(np.clip(min(share / own.mean() * (1 - 2 * own.sum() ** -0.5) for share, own in above), 0.02, 0.98))


def _sampled_features(docs: DataFrame) -> np.ndarray:
    def features(batches):
        for part in (part for batch in batches for part in text_parts(batch, "text")):
            rows = text_features(part["text"])
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["features"])

    found = docs.select("text").mapInArrow(features, "features binary").toArrow()["features"].to_pylist()
    return np.frombuffer(b"".join(sorted(found)), np.float32).reshape(len(found), -1)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> QualityModel | None:
    """Learn from about ``sample`` good rows of ``labels`` (doc_id, quality) and as many of ``docs``.

    Labels of bad rows aren't needed: how common good text is among ``docs`` is estimated from how a
    first model spreads the good and the unlabelled rows. Without a good row of ``docs`` there is no
    model.
    """
    labels = labels.where("quality = 1").select("doc_id")
    good, total = labels.count(), docs.count()
    if not good or not total:
        return None
    drawn = lambda size: F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(size)) < sample
    trusted = labels.where(drawn(good)).distinct()
    positive = _sampled_features(docs.join(F.broadcast(trusted), "doc_id", "left_semi"))
    unlabelled = _sampled_features(docs.where(drawn(total)))
    if not len(positive) or not len(unlabelled):
        return None
    # The first model judges rows that it hasn't seen, as it scores the good ones it has seen too high.
    first = QualityModel(positive[::2], unlabelled[::2], FIRST_PRIOR)
    rest = [rows[1::2] if len(rows) > 1 else rows for rows in (positive, unlabelled)]
    return QualityModel(positive, unlabelled, class_prior(*map(first.score, rest)))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``: the probability, from 0 to 1, that the whole text is good.

    Null texts count as empty. Empty texts get the score the model gives to no text. Without a
    model every score is 0.5. Repeated rows get equal scores. Other columns are kept.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"c{k}" for k in range(len(docs.columns))]
    text = names[docs.columns.index("text")]

    def score(batches):
        for batch in batches:
            for part in text_parts(batch, text):
                found = broadcast.value.score(text_features(part[text])) if broadcast.value else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], [*names, "score"])

    renamed = docs.toDF(*names)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in renamed.schema)
    return renamed.mapInArrow(score, f"{schema}, score double").toDF(*docs.columns, "score")


def held_out_for_quality():
    """The fifth of all rows whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = learn_quality(docs.where(~held_out_for_quality()), labels.where(~held_out_for_quality()))
    return score_quality(docs, model).select(
        "doc_id", held_out_for_quality().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
