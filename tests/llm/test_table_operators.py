"""Vectors, archives, shards, mixtures and packed lists on small tables."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from timetidy.llm import packed_levels, web_archives
from timetidy.llm.shards import jump_shards, sharded
from timetidy.llm.similar_vectors import similar_vectors
from timetidy.llm.source_mix import mixed, mixing_exponent, with_passes
from timetidy.llm.web_archives import archived_pages, read_archives, record_bytes, salvaged


@pytest.mark.parametrize(("universe", "n"), [(1 << 64, 3000), (1000, 900), (1 << 40, 1), (1 << 64, 3)])
def test_packed_lists_find_what_they_hold(universe, n):
    draw = np.random.default_rng(n)
    held = np.unique(draw.integers(0, universe, n, dtype=np.uint64))
    asked = np.concatenate([held, draw.integers(0, universe, 2000, dtype=np.uint64)])
    level = packed_levels.from_mapped(np.frombuffer(b"".join(packed_levels.to_parts(packed_levels.encode(held, universe))), np.uint8))
    place = {int(v): i for i, v in enumerate(held)}
    assert packed_levels.find(level, asked).tolist() == [place.get(int(v), -1) for v in asked]


@pytest.mark.parametrize(("parents", "children", "n"), [(50, 40, 300), (1000, 1 << 20, 5000), (3, 5, 1), (10, 10, 0), (1, 3000, 2000)])
def test_a_trie_level_finds_the_children_of_each_parent(parents, children, n):
    draw = np.random.default_rng(n)
    held = np.unique(np.minimum(draw.zipf(1.3, n) - 1, parents - 1) * children + draw.integers(0, children, n))
    asked = np.concatenate([held, held, draw.integers(0, parents * children, 2000)])
    parts = packed_levels.to_parts(packed_levels.encode_children(held // children, held % children, parents))
    level = packed_levels.from_mapped(np.frombuffer(b"".join(parts), np.uint8))
    place = {int(v): i for i, v in enumerate(held)}
    assert packed_levels.find_children(level, asked // children, asked % children).tolist() == [place.get(int(v), -1) for v in asked]


def test_similar_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=16).tolist(), i % 2) for i in range(60)]
    centre = draw.normal(size=16)
    rows += [(100 + i, (centre + draw.normal(size=16) * 0.04).tolist(), i % 2) for i in range(40)]
    rows += [(200 + i, centre.tolist(), 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, centre.tolist(), None), (305, [], 0), (306, [1.0], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    near = {i: [j for j in unit if i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.98] for i in unit}
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, node int")
    found = {r["vec_id"]: r for r in similar_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * sum(map(len, near.values()))
    assert all(found[i]["n_links"] <= len(near[i]) for i in near)
    assert all(found[200 + i]["component_id"] == found[200]["component_id"] for i in range(5))
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _, _ in odd)
    assert similar_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "common"), [(64, 0), (200, 0), (64, 1)])
def test_pairs_at_the_threshold_meet_outside_the_fitted_sample(spark, size, common):
    """Also where all vectors lean one way: with ``common`` 1 two of them have a cosine of about 0.5."""
    draw = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(unit(draw.normal(size=(1500, size))) + common * unit(draw.normal(size=(1, size))))
    aside = draw.normal(size=one.shape)
    two = 0.981 * one + np.sqrt(1 - 0.981**2) * unit(aside - (aside * one).sum(1, keepdims=True) * one)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([one, two]))]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), sample=300)
    assert found.agg(F.max("n_links")).first()[0] == 1
    assert found.where(F.col("component_id") == F.col("vec_id") - 1500).count() >= 0.998 * 1500


def test_archives_return_every_page(spark):
    long = "<p>" + "é" * 600
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/ x\n", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", ""), (4, "u", "again")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = archived_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder).collect()
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found) == sorted(
        (str(i), len((h or "").encode()), *(("revisit", 3) if i in (1, 2) else ("response", None))) for i, _, h in pages
    )
    assert {r["payload_digest"] for r in found if r["page_id"] in (1, 2, 3)} == {hashlib.sha1(long.encode()).hexdigest()}


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_the_damaged_records(spark, packed):
    # The damage is made up for the test.
    records = [record_bytes(i, "u", (b"%d " % i) * 400, "0" * 40, None, "2025-01-01T00:00:00Z") for i in range(6)]
    parts = [gzip.compress(r) if packed else r for r in records]
    half = len(parts[2]) // 2
    parts[2] = parts[2][:half] + b"\x00damaged\x00" + parts[2][half + 9 :]
    parts[4] = parts[4][:-30]
    data = b"junk" + b"".join(parts)
    found = list(salvaged(pa.PythonFile(io.BytesIO(data), "r"), len(data)))
    kept = [f["warc-record-id"] for _, _, f, _ in found if f]
    assert kept == [f"<urn:page:{i}>" for i in (0, 1, 3, 5)]
    assert sum(n for _, n, _, _ in found) == len(data) and found[0][:2] == (0, 4)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "x.warc")
    with open(path, "wb") as out:
        out.write(data)
    rows = read_archives(spark.createDataFrame([(path,)], "path string"))
    assert rows.where("record_type = 'gap'").count() == 3 and rows.where("payload is not null").count() == 4


@pytest.mark.parametrize("held", [100, 1 << 20])
def test_records_compressed_together_are_all_found(monkeypatch, held):
    # The damage to the third record is made up for the test.
    monkeypatch.setattr(web_archives, "HELD_BYTES", held)
    records = [record_bytes(i, "u", (b"%d " % i) * 400, "0" * 40, None, "2025-01-01T00:00:00Z") for i in range(6)]
    whole = gzip.compress(b"".join(records))
    found = list(salvaged(pa.PythonFile(io.BytesIO(whole), "r"), len(whole)))
    assert [f["warc-record-id"] for _, _, f, _ in found] == [f"<urn:page:{i}>" for i in range(6)]
    assert {(at, n) for at, n, _, _ in found} == {(0, len(whole))}
    records[2] = records[2].replace(b"2 2 2", b"2 3 2")
    data = whole + gzip.compress(b"".join(records))
    found = list(salvaged(pa.PythonFile(io.BytesIO(data), "r"), len(data)))
    assert [f and f["warc-record-id"][10:-1] for _, _, f, _ in found] == [*"012345", "0", "1", None, "3", "4", "5"]


def test_shards_are_gapless_and_move_only_into_a_new_one(spark):
    rows = [(i, "x" * (i % 7)) for i in range(3000)] + [(5, "again"), (5, "again"), (None, None), (None, "é")]
    found = sharded(spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, shard int"), 8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert len(found) == len(rows) and len(slots) == 8
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert {(r["size"], r["text_crc32"]) for r in found if r["doc_id"] is None} == {(16, 0), (18, zlib.crc32("é".encode()))}
    keys = np.random.default_rng(0).integers(0, 1 << 63, 50_000).astype(np.uint64)
    assert abs((jump_shards(keys, 10) != jump_shards(keys, 11)).mean() - 1 / 11) < 0.01


def test_mixture_meets_its_limit_and_keeps_every_row(spark):
    rows = [(i, "a b c d", "big") for i in range(800)] + [(1000 + i, "a b", "small") for i in range(100)] + [(2000, None, None), (2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("block", F.lit(1))
    held = with_passes(docs, 3.0).groupBy("source").agg(F.min("mix_passes").alias("least"), F.avg("mix_passes").alias("mean"), F.count("*").alias("n")).collect()
    by = {r["source"]: r for r in held}
    assert by["big"]["mean"] == 1 and by["small"]["least"] >= 1 and by[None]["n"] == 2
    assert all(r["mean"] <= 3.001 for r in held) and by[None]["mean"] == pytest.approx(3, abs=0.01)
    assert mixed(docs, 3.0).columns == docs.columns
    assert mixed(docs, 3.0).select("doc_id").distinct().count() == 901
    assert mixed(docs.limit(0)).count() == 0
    assert (0.01 / 0.5) ** (mixing_exponent(0.01, 0.5, 2.0) - 1) == pytest.approx(2)


def test_records_before_the_damage_are_kept():
    pages = [record_bytes(k, "http://a/", b"page %d " % k * 50, "", None, "2025-01-01T00:00:00Z") for k in range(50)]
    whole, last = gzip.compress(b"".join(pages)), gzip.compress(pages[0])
    read = lambda data: [f["warc-record-id"] for _, _, f, _ in salvaged(pa.BufferReader(data), len(data)) if f]
    ids = [f"<urn:page:{k}>" for k in range(50)]
    assert read(whole) == ids
    assert read(whole[:-20])[:49] == ids[:49]
    torn = bytearray(whole)
    torn[len(whole) // 2] ^= 255
    found = read(bytes(torn) + last)
    assert found[-1] == ids[0] and len(found) > 5 and found[:-1] == ids[: len(found) - 1]
