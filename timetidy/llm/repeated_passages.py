"""Removing passages that an earlier document already holds.

Every run of ``width`` words is a window. Texts are dealt to groups of bounded size, and each group
counts its windows in a count-min sketch. The sketches are merged slice by slice, and a group gets
back which of its own cells were counted twice or more. As a sketch can only count too much, every
repeated window is among those it reports; only these are then grouped exactly, by 96 bits of hash.

A sketch is passed on as its filled cells, in about two bytes each, so that its size follows the
text and no task ever holds more than one slice. The texts are shuffled once, for all three steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.tokens import WHITE_SPACE, byte_values, mix, placed_words, text_parts
from timetidy.sources.tables import read_table

GROUP_BYTES = 8 << 20  # text that one group holds, unless a single text is longer
SLICE_CELLS = 1 << 25  # cells of the merged sketch that one task holds
SKETCH_ROWS = 2  # a window counts as repeated if its cell does in each of these rows
SHARD_BYTES = 16 << 20  # text whose windows one task groups exactly, if all of them are repeated
BLOCK_WORDS = 1 << 20

_WORDS = byte_values(WHITE_SPACE, keep_case=True)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_LONG_GAP = 0xFFFF
# What is known of a window that may be repeated: two hashes, its document, and its place in its group.
FOUND = {"h1": np.uint64, "h2": np.uint32, "unnamed": bool, "id": np.int64, "windows": None}


def packed(cells: np.ndarray) -> bytes:
    """Sorted numbers as the gaps between them; a gap too long for two bytes takes several places."""
    gaps = np.diff(cells, prepend=0)
    ends = np.cumsum(gaps // _LONG_GAP + 1)
    places = np.full(ends[-1] if len(ends) else 0, _LONG_GAP, np.uint16)
    places[ends - 1] = gaps % _LONG_GAP
    return places.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers given to :func:`packed`."""
    places = np.frombuffer(data, np.uint16)
    return np.cumsum(places, dtype=np.int64)[places != _LONG_GAP]


def window_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each text's first word (one more entry at the end), and every window's first word and hashes."""
    words, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in text_parts(pa.record_batch([texts], ["text"]), "text", rows=len(texts) or 1):
        hashes, _, first = placed_words(part["text"], _WORDS)
        words.append(hashes)
        counts.append(np.diff(first))
    words, first = np.concatenate(words), np.cumsum(np.concatenate(counts))
    n = np.maximum(np.diff(first) - width + 1, 0)
    at = np.arange(n.sum()) + np.repeat(first[:-1] - (np.cumsum(n) - n), n)
    hashes = []
    for base in _BASES:
        up, down = (np.cumprod(np.full(BLOCK_WORDS + width, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        own = [np.empty(0, np.uint64)]
        for low in range(0, len(words) - width + 1, BLOCK_WORDS):
            block = words[low : low + BLOCK_WORDS + width - 1]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block * up[: len(block)])])
            own.append((sums[width:] - sums[:-width]) * down[: len(block) - width + 1])
        hashes.append(mix(np.concatenate(own)[at]))
    return first, at, hashes


def _table(columns: dict[str, Iterable], schema: pa.Schema) -> pa.Table:
    return pa.table({name: pa.array(values, schema.field(name).type) for name, values in columns.items()}, schema)


def without_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Take out of ``docs`` (doc_id, text) the words of every window that also starts earlier.

    A window is ``width`` consecutive words of one document; words are what white space parts, and
    case counts. Earlier means in a document with a smaller doc_id, or before in the same one; a null
    doc_id comes last. Windows are judged on the given texts, not on what is left of them. Returns
    per row: doc_id, n_words, n_removed and text (the kept words, joined by one space). A null text
    has no words. Of rows loaded twice one keeps its words. No rows give no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    groups, cells = 1 + size // GROUP_BYTES, size
    place = F.coalesce("doc_id", F.xxhash64("text"))
    part = lambda number: F.pmod(F.xxhash64(number), F.lit(groups))
    docs = docs.select(F.col("doc_id").isNull().alias("unnamed"), place.cast("long").alias("id"), "text").select(part("id").alias("part"), "*")
    sketch = pa.schema([("part", pa.int64()), ("line", pa.int32()), ("slice", pa.int64()), ("cells", pa.binary())])
    shards = 1 + size // SHARD_BYTES
    found = pa.schema([("part", pa.int64()), ("shard", pa.int64()), *((name, pa.binary()) for name in FOUND)])
    sketch_ddl = "part long, line int, slice long, cells binary"

    def ordered(table: pa.Table) -> tuple[pa.Table, pa.Array]:
        table = table.sort_by([("unnamed", "ascending"), ("id", "ascending"), ("text", "ascending")])
        return table, table["text"].cast(pa.large_string()).combine_chunks()

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        """The filled cells of a group's sketch, those filled more than once standing twice."""
        hashes = window_hashes(ordered(table)[1], width)[2]
        rows = []
        for line in range(SKETCH_ROWS):
            own = np.sort((hashes[line] % np.uint64(cells)).astype(np.int64))
            own = own[np.concatenate([np.ones(min(2, len(own)), bool), own[2:] != own[:-2]])]
            cuts = np.searchsorted(own, np.arange(0, cells + SLICE_CELLS, SLICE_CELLS))
            rows += [(line, k, packed(own[a:b] - k * SLICE_CELLS)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        lines, slices, data = zip(*rows) if rows else ((), (), ())
        return _table({"part": [key[0].as_py()] * len(rows), "line": lines, "slice": slices, "cells": data}, sketch)

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        """Add up one slice of all sketches, and tell each group which of its cells hold two or more."""
        once, twice = np.zeros(SLICE_CELLS, bool), np.zeros(SLICE_CELLS, bool)
        for data in table["cells"]:
            own = unpacked(data.as_py())
            twice[own[once[own]]] = True
            twice[own[1:][own[1:] == own[:-1]]] = True
            once[own] = True
        hits = []
        for data in table["cells"]:
            own = unpacked(data.as_py())
            hits.append(packed(np.unique(own[twice[own]])))
        return table.set_column(table.column_names.index("cells"), "cells", pa.array(hits, pa.binary())).select(sketch.names)

    def suspects(hashes: list[np.ndarray], hits: pa.Table) -> np.ndarray:
        """Which windows the merged sketch counts twice or more."""
        marked = np.ones(len(hashes[0]), bool)
        hits = hits.sort_by("slice")
        for line in range(SKETCH_ROWS):
            rows = [(s, c) for k, s, c in zip(*(hits[name].to_pylist() for name in ("line", "slice", "cells"))) if k == line]
            repeated = np.concatenate([unpacked(c) + s * SLICE_CELLS for s, c in rows] + [np.array([cells])])
            own = (hashes[line] % np.uint64(cells)).astype(np.int64)
            marked &= repeated[np.searchsorted(repeated, own)] == own
        return marked

    def suspected(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        """The first place in this group of each window that may be repeated, dealt out by hash."""
        table, texts = ordered(table)
        first, at, hashes = window_hashes(texts, width)
        windows = np.flatnonzero(suspects(hashes, hits))
        windows = np.sort(windows[np.unique(hashes[0][windows], return_index=True)[1]])
        windows = windows[np.argsort(hashes[0][windows] % np.uint64(shards), kind="stable")]
        home = hashes[0][windows] % np.uint64(shards)
        owner = np.searchsorted(first, at[windows], "right") - 1
        columns = (hashes[0][windows], (hashes[1][windows] >> np.uint64(32)).astype(np.uint32), table["unnamed"].to_numpy()[owner], table["id"].to_numpy()[owner])
        cuts = [*np.flatnonzero(np.diff(home, prepend=home[:1] + np.uint64(1))), len(home)]
        rows = [
            {"part": key[0].as_py(), "shard": int(home[a]), "windows": packed(windows[a:b]), **{n: c[a:b].tobytes() for n, c in zip(FOUND, columns)}}
            for a, b in zip(cuts, cuts[1:])
        ]
        return pa.Table.from_pylist(rows, found)

    def later(key: tuple, table: pa.Table) -> pa.Table:
        """Group a shard's windows exactly, and tell each group which of its own begin earlier elsewhere."""
        h1, h2, unnamed, ids = (np.frombuffer(b"".join(table[n].to_pylist()), kind) for n, kind in FOUND.items() if kind)
        order = np.lexsort((ids, unnamed, h2, h1))
        again = np.zeros(len(order), bool)
        again[order[1:]] = (h1[order[1:]] == h1[order[:-1]]) & (h2[order[1:]] == h2[order[:-1]])
        windows = [unpacked(data) for data in table["windows"].to_pylist()]
        ends = np.cumsum([len(own) for own in windows])
        return pa.table({"part": table["part"], "windows": pa.array([packed(own[a]) for own, a in zip(windows, np.split(again, ends[:-1]))], pa.binary())})

    def kept(key: tuple, table: pa.Table, notes: pa.Table) -> pa.Table:
        """The texts without the windows that begin earlier, in this group or in another."""
        table, texts = ordered(table)
        first, at, hashes = window_hashes(texts, width)
        again = np.ones(len(at), bool)
        again[np.unique(hashes[0], return_index=True)[1]] = False
        for data in notes["windows"].to_pylist():
            again[unpacked(data)] = True
        edges = np.zeros(first[-1] + 1, np.int32)
        np.add.at(edges, at[again], 1)
        np.add.at(edges, at[again] + width, -1)
        stays = np.cumsum(edges)[:-1] == 0
        n_kept = np.concatenate([[0], np.cumsum(stays)])[first]
        bare = texts.fill_null("").cast(pa.large_binary())
        return pa.table({
            "doc_id": pc.if_else(table["unnamed"], pa.scalar(None, pa.int64()), table["id"]),
            "n_words": np.diff(first), "n_removed": np.diff(first) - np.diff(n_kept),
            "text": pa.array((b" ".join(compress(t.as_py().split(), stays[a:b])) for t, a, b in zip(bare, first, first[1:])), pa.binary()).cast(pa.string()),
        })

    sketches = docs.groupBy("part").applyInArrow(counted, sketch_ddl)
    hits = sketches.groupBy("line", "slice").applyInArrow(merged, sketch_ddl)
    places = docs.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        suspected, ", ".join(["part long", "shard long", *(f"{name} binary" for name in FOUND)])
    )
    notes = places.groupBy("shard").applyInArrow(later, "part long, windows binary")
    return docs.groupBy("part").cogroup(notes.groupBy("part")).applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages: how many words went, and a digest of what is left."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
