"""Stages of the corpus pipeline on rows whose doc_id is repeated or null."""

from __future__ import annotations

import tempfile

from corpus_pipeline import STAGES, distinct_documents, run, unseen_documents

DOCS = "doc_id bigint, text string"


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def kept(stage, spark, rows, tables=""):
    return sorted(map(tuple, stage(spark, spark.createDataFrame(rows, DOCS), tables).collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = map(words, "abcd")
    rows = [(1, a), (1, a), (None, a), (2, a + " more"), (2, b), (None, c), (None, c), (3, None), (3, None), (None, d)]
    assert kept(distinct_documents, spark, rows) == sorted([(1, a), (2, b), (None, c), (3, None), (3, None), (None, d)], key=str)


def test_rows_with_a_benchmark_passage_go_alone(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("q", words("q", 12))], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")
    a, leak = words("a"), words("q", 12)
    rows = [(1, a), (1, leak), (None, leak), (None, a), (2, leak), (3, a), (3, a)]
    assert kept(unseen_documents, spark, rows, tables) == sorted([(1, a), (None, a), (3, a), (3, a)], key=str)


def test_all_stages_with_clashing_columns(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = [(k, words(f"g{k}x", 60), f"s{k % 3}", k, k, k, k) for k in range(60)]
    # Made-up junk stands for bad text; only good documents have labels.
    bad = [(100 + k, "#$ %% 00 " * (20 + k), None, 1, 1, 1, 1) for k in range(20)]
    other = [(200, None, "s1", 1, 1, 1, 1), (201, good[0][1], "s1", 1, 1, 1, 1), (202, words("q", 12) + " " + words("z"), "s1", 1, 1, 1, 1)]
    docs = "doc_id bigint, text string, source string, score int, row_key int, mix_block int, shard int"
    spark.createDataFrame(good + bad + other, docs).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([("q", words("q", 12))], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")
    spark.createDataFrame([(k, 1) for k in range(0, 60, 2)], "doc_id bigint, quality int").write.parquet(f"{tables}/labels.parquet")
    found = run(spark, tables).collect()
    assert {r.doc_id for r in found} - {200} == set(range(60))
    assert all((r["text"], r["source"], r["score"], r["shard_"]) == (*good[r.doc_id][1:3], r.doc_id, r.doc_id) for r in found if r.doc_id < 100)
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    for _, stage in STAGES:
        assert stage(spark, spark.createDataFrame([], docs), tables).count() == 0
