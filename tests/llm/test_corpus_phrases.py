"""Repeated passages, collocations and spelling variants against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from timetidy.llm import phrases, repeated_passages
from timetidy.llm.phrases import collocations, packed_filter, unpacked_filter
from timetidy.llm.repeated_passages import packed, unpacked, without_repeats
from timetidy.llm.spellings import letter_runs, spelling_forms

WORDS = [f"word{k}" for k in range(12)] + ["Ärger", "of", "OF", "x" * 5000]


def _texts(n: int, seed: int) -> list[str | None]:
    """Made-up texts with shared passages, odd white space and punctuation."""
    draw = random.Random(seed)
    shared = [" ".join(draw.choices(WORDS, k=30)) for _ in range(4)]
    between = lambda: draw.choice([" ", " ", " ", "\t", ", ", ".\n", " ! "])
    texts = ["".join(w + between() for w in draw.choices(WORDS, k=draw.randrange(60))) + draw.choice(["", *shared]) for _ in range(n)]
    return [None, "", " \n", "a " * 300, *texts, *texts[:3]]


def test_sorted_numbers_survive_packing():
    draw = np.random.default_rng(1)
    for top in (1, 50, 1 << 20, 1 << 25):
        numbers = np.sort(draw.integers(0, top, 400))
        assert (unpacked(packed(numbers)) == numbers).all()
    assert len(unpacked(packed(np.empty(0, np.int64)))) == 0


def test_filters_keep_every_entry():
    draw = np.random.default_rng(2)
    for bits in (3, 9, 20, 32):
        high, low = draw.integers(0, 1 << bits, 500, dtype=np.uint64), draw.integers(0, 1 << 2 * bits, 500, dtype=np.uint64)
        there = phrases._permuted(high, low, bits)
        assert all((a == b).all() for a, b in zip(phrases._permuted(*there, bits, back=True), (high, low)))
    entries = phrases._summed(draw.integers(40, 90, 500, dtype=np.uint64), draw.integers(0, 1 << 18, 500, dtype=np.uint64), draw.choice([1, 254, 255, 70_000], 500))
    for a, b in zip(unpacked_filter(packed_filter(*entries, 40, 50, 9), 40, 9), entries):
        assert (a == b).all()


@pytest.mark.parametrize("small", [False, True])
def test_words_of_earlier_windows_go(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 3000)
        monkeypatch.setattr(repeated_passages, "SLICE_CELLS", 512)
        monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
        monkeypatch.setattr(repeated_passages, "BLOCK_WORDS", 64)
    rows = [(k if k % 7 else -k, t) for k, t in enumerate(_texts(60, 1))]
    rows += [rows[10], (None, rows[20][1]), (None, "new " + "text " * 3)]
    seen, wanted = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        wanted.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, part int, id int")
    found = [tuple(r) for r in without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str) and any(r[2] for r in wanted)
    assert without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_collocations_of_each_language(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(phrases, "FILTER_PHRASES", 300)
        monkeypatch.setattr(phrases, "LISTED_WORDS", 4)
    rows = [(("en", "de", None, "")[k % 4], t) for k, t in enumerate(_texts(150, 2))]
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    wanted = []
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if a >= 10 and len(p) > 1}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * held[q]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((1_000_000 * held[p] ** 2 // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -held[p], " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        wanted += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:25], 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int")
    assert sorted(map(tuple, collocations(docs, top=25).collect())) == sorted(wanted) and wanted
    assert collocations(docs.limit(0)).count() == 0


def test_spelling_forms_against_all_pairs(spark):
    draw = random.Random(3)
    counts = Counter({"ballooned": 900, "éclairs": 40, "short": 50})
    for _ in range(300):
        word = draw.choice(sorted(counts))
        at = draw.randrange(len(word) + 1)
        counts[word[:at] + draw.choice(["", *"abloné"]) + word[at + draw.choice([0, 1]) :]] += draw.choice([1, 2, 3, 30])
    counts |= {"balloonedx": 60, "balloonedxy": 3}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    held = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    cuts = lambda w: {w[:k] + w[k + 1 :] for k in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return min(a, b, key=len) in cuts(max(a, b, key=len)) if abs(len(a) - len(b)) == 1 else False

    links = {a: [b for b in held if near(a, b)] for a in held}
    form = {a: min(found, key=lambda b: (-held[b], b)) for a, found in links.items() if found}
    form = {a: b for a, b in form.items() if held[b] >= 10 * held[a]}

    def root(word):
        return root(form[word]) if word in form else word

    wanted = [(a, n, len(links[a]), form.get(a), held.get(form.get(a)), root(a)) for a, n in held.items()]
    words = spark.createDataFrame(rows, "word string")
    assert sorted(map(tuple, spelling_forms(words).collect())) == sorted(wanted)
    assert any(form.get(b) for b in form.values())
    assert spelling_forms(words.limit(0)).count() == 0


def test_spelling_forms_send_no_words_through_the_driver(spark):
    words = spark.createDataFrame([("letters",)] * 20 + [("leters",)] * 2 + [("lettters",)] * 2, "word string")
    plan = spelling_forms(words, shortest=5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_letter_runs_are_whole(spark):
    docs = spark.createDataFrame([(1, "Straßen-NAMEN, 7x élan"), (2, None)], "doc_id int, text string")
    assert [r.word for r in letter_runs(docs).collect()] == ["straßen", "namen", "x", "élan"]
    assert [r.word for r in letter_runs(docs, 5).collect()] == ["straßen", "namen"]
