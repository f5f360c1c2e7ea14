"""Grouping documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles reaches a
threshold. The join is exact and never lists the pairs of a group:

1. Documents with equal sets count as one from the start.
2. Shingles are dealt to shards by hash to learn which ones several sets hold. A set can only
   have a partner if enough of its shingles are shared, which leaves a small part of the corpus.
3. Under any order of all shingles, two similar sets share a shingle among the first few of each.
   Sets connected by such prefix shingles, rarest first, form a family; no pair crosses families.
   A family too large for one task is counted and split again by itself, under another order.
4. Families are compared in blocks. Only pairs that share a prefix shingle under every one of
   several orders are verified, and each block returns one link per set to the smallest document
   it is connected with, which keeps the groups whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetidy.llm.graph import components
from timetidy.llm.storage import stored
from timetidy.llm.tokens import mix, shingle_sets, text_parts
from timetidy.sources.tables import read_table

SHARD_SHINGLES = 600_000
ROUTE_SHINGLES = 500_000
BLOCK_SETS = 1_000
BLOCK_TOKENS = 600_000
ORDERS = 3
SPLITS = 2
HOT_SETS = 1_000
TOKEN_BITS = np.uint64(48)


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 63-bit key per set of shingles; 0 for an empty set."""
    n = np.diff(first)
    sums = np.add.reduceat(np.append(mix(hashes), np.uint64(0)), np.minimum(first[:-1], len(hashes)))
    return np.where(n > 0, mix(sums + n.astype(np.uint64)) >> np.uint64(1), 0).astype(np.int64)


def shingle_profile(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its number of distinct shingles and the key of the set."""

    def describe(batches):
        for batch in batches:
            for part in text_parts(batch, "text"):
                hashes, first = shingle_sets(part["text"], width)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(first)), pa.array(_set_keys(hashes, first))],
                    ["doc_id", "n_shingles", "set_key"],
                )

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_key bigint")


def _routed(docs: DataFrame, width: int, shards: int) -> DataFrame:
    """Every shingle of every set, packed by the shard of its hash.

    A shingle that several sets of one task hold is known to be shared. Its holders then go to
    shards by set, marked as settled, and only one notice goes to the shingle's own shard, so a
    very common shingle does not fill that shard.
    """

    def pack(hashes, keys, shared, owners):
        n, shared = len(hashes), shared.astype(np.int8)
        shard = np.where(owners, mix(keys.astype(np.uint64)), mix(hashes)) % np.uint64(shards)
        order = np.lexsort((keys, shard))
        hashes, keys, shared, shard = hashes[order], keys[order], shared[order], shard[order]
        six = np.ascontiguousarray(hashes).view(np.uint8).reshape(n, 8)[:, :6]
        cuts = np.flatnonzero(np.diff(shard, prepend=shard[:1] + np.uint64(1), append=shard[-1:] + np.uint64(1)))
        rows = [(int(shard[a]), six[a:b].tobytes(), keys[a:b].tobytes(), shared[a:b].tobytes())
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            ["shard", "tokens", "sets", "shared"],
        )

    def flush(held):
        hashes, keys = np.concatenate([h for h, _ in held]), np.concatenate([k for _, k in held])
        order = np.lexsort((keys, hashes))
        hashes, keys = hashes[order], keys[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
        hashes, keys = hashes[new], keys[new]
        head = np.ones(len(hashes), bool)
        head[1:] = hashes[1:] != hashes[:-1]
        many = np.append(~head[1:], False) | ~head
        notice = head & many
        yield pack(
            np.concatenate([hashes, hashes[notice]]),
            np.concatenate([keys, np.zeros(notice.sum(), np.int64)]),
            np.concatenate([many, np.ones(notice.sum(), bool)]),
            np.concatenate([many, np.zeros(notice.sum(), bool)]),
        )

    def route(batches):
        held, size = [], 0
        for batch in batches:
            for part in text_parts(batch, "text"):
                hashes, first = shingle_sets(part["text"], width)
                if len(hashes):
                    tokens = hashes & ((np.uint64(1) << TOKEN_BITS) - np.uint64(1))
                    held.append((tokens, np.repeat(_set_keys(hashes, first), np.diff(first))))
                    size += len(hashes)
                if size >= ROUTE_SHINGLES:
                    yield from flush(held)
                    held, size = [], 0
                    pa.default_memory_pool().release_unused()
        if held:
            yield from flush(held)

    return docs.mapInArrow(route, "shard bigint, tokens binary, sets binary, shared binary")


def _shared_of_shard(shards: int):
    """Those of a shard's shingles that more than one set holds, packed by the shard of the set."""

    def shared(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        keys, settled = joined("sets", np.int64), joined("shared", np.int8) > 0
        wide = np.zeros((len(keys), 8), np.uint8)
        wide[:, :6] = joined("tokens", np.uint8).reshape(-1, 6)
        tokens = wide.view(np.int64).ravel()
        order = np.lexsort((keys, tokens))
        tokens, keys, settled = tokens[order], keys[order], settled[order]
        del wide, order
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])
        group = np.cumsum(np.diff(tokens, prepend=tokens[:1]) != 0)
        held = np.bincount(group, weights=new & (keys != 0))
        told = np.bincount(group, weights=settled)
        keep = new & (keys != 0) & ((held > 1) | (told > 0))[group]
        tokens, keys = tokens[keep], keys[keep]
        del group, held, told
        home = keys % shards
        order = np.argsort(home, kind="stable")
        homes, starts = np.unique(home[order], return_index=True)
        pieces = list(zip(starts, [*starts[1:], len(order)]))  # none where nothing is shared
        packed = lambda x: pa.array([x[order[a:b]].tobytes() for a, b in pieces], pa.binary())
        return pa.table({"home": pa.array(homes, pa.int64()), "sets": packed(keys), "tokens": packed(tokens)})

    return shared


def _tokens_of_sets(table: pa.Table) -> pa.Table:
    """One row per set with its shared shingles."""
    keys, tokens = (np.frombuffer(b"".join(table[name].to_pylist()), np.int64) for name in ("sets", "tokens"))
    order = np.lexsort((tokens, keys))
    keys, tokens = keys[order], tokens[order]
    new = np.ones(len(keys), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])
    owners, starts = np.unique(keys[new], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, new.sum()), pa.int32()), pa.array(tokens[new]))
    return pa.table({"set_key": pa.array(owners, pa.int64()), "tokens": lists})


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def candidate_partners(token: np.ndarray, owner: np.ndarray, n: np.ndarray, side: np.ndarray, percent: int):
    """For each set, the later sets that may be similar: they share a prefix shingle under every order.

    ``token`` holds the shingles of all sets numbered from 0, ``owner`` the set of each in rising
    order, ``n`` the full size of each set. If ``side`` holds ones, only sets of side 0 are paired
    with those of side 1. Sets without candidates are left out.
    """
    cross = bool(side.any())
    if cross:
        both = [np.bincount(token[side[owner] == s], minlength=token.max() + 1) > 0 for s in (0, 1)]
        common = (both[0] & both[1])[token]
    else:
        common = (np.bincount(token) > 1)[token]
    token, owner = token[common], owner[common]
    if not len(token):
        return
    holders = np.bincount(token)
    mine = np.bincount(owner, minlength=len(n))
    spare = np.clip(mine + 1 + (-n * percent // 100), 0, mine)
    place = np.arange(len(token)) - np.repeat(np.cumsum(mine) - mine, mine)
    leading = place < spare[owner]
    cut = np.concatenate([[0], np.cumsum(spare)])
    orders = []
    for k in range(ORDERS):
        hashed = mix(np.arange(len(holders), dtype=np.uint64) + np.uint64((k + 1) << 40))
        ranked = np.argsort(hashed) if k else np.lexsort((hashed, holders))
        rank = np.empty_like(ranked)
        rank[ranked] = np.arange(len(ranked))
        place = np.sort(owner * len(ranked) + rank[token])[leading] % len(ranked)
        size = np.bincount(place, minlength=len(ranked))
        orders.append((place, owner[leading][np.argsort(place, kind="stable")], np.cumsum(size) - size, size))
    for i in np.flatnonzero((spare > 0) & (side == 0)):
        able = (side == 1) if cross else (np.arange(len(n)) > i)
        able &= 100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])
        for place, owners, start, size in orders:
            prefix = place[cut[i] : cut[i + 1]]
            met = np.zeros(len(n), bool)
            met[owners[_spans(start[prefix], size[prefix])]] = True
            able &= met
        if len(found := np.flatnonzero(able)):
            yield i, found


def _compare(percent: int):
    """Compare the sets of one pair of blocks; one row per set with its links and its root."""

    def compare(table: pa.Table) -> pa.Table:
        node, n, copies = (table[c].to_numpy() for c in ("node", "n_shingles", "copies"))
        side = (table["block"].to_numpy() != table["low"].to_numpy()).astype(np.int8)
        lists = table["tokens"].combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        first = np.cumsum(size) - size
        values, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        held = np.zeros(len(values), np.int8)
        root = np.arange(len(node))
        links = np.zeros(len(node), np.int64)

        def top(i):
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, found in candidate_partners(token, np.repeat(np.arange(len(node)), size), n, side, percent):
            mine = token[first[i] : first[i] + size[i]]
            held[mine] = 1
            common = np.add.reduceat(held[token[_spans(first[found], size[found])]], np.cumsum(size[found]) - size[found], dtype=np.int64)
            held[mine] = 0
            found = found[100 * common >= percent * (n[found] + n[i] - common)]
            for j in found:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
            links[i] += copies[found].sum()
            links[found] += copies[i]
        tops = np.array([top(i) for i in range(len(node))])
        return pa.table({"set_key": table["set_key"], "node": table["node"], "root": pa.array(node[tops]), "links": pa.array(links)})

    return compare


def _families(sets: DataFrame, percent: int, by_count: bool) -> DataFrame:
    """Split each family of ``sets`` into those sets that prefix shingles connect.

    Shingles are counted within the family. Sets that share too few of theirs with it are left out.
    """
    held = sets.select("family", "set_key", F.explode("tokens").alias("token"))
    often = held.groupBy("family", "token").agg(F.count("*").alias("holders")).where("holders > 1")
    place = F.struct(*(["holders"] if by_count else []), F.xxhash64("token").alias("tie"), "token")
    spare = F.size("ranked") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    prefixes = stored(
        held.join(often, ["family", "token"])
        .groupBy("set_key").agg(F.sort_array(F.collect_list(place)).alias("ranked"))
        .join(sets.select("family", "set_key", "node", "n_shingles"), "set_key")
        .where(spare > 0)
        .select("family", "node", F.slice("ranked", F.lit(1), spare.cast("int"))["token"].alias("prefix")),
        "prefixes",
    )
    prefix = prefixes.select("family", "node", F.explode("prefix").alias("token"))
    hub = prefix.groupBy("family", "token").agg(F.min("node").alias("hub"))
    joined = components(prefix.join(hub, ["family", "token"]).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = joined.union(joined.select("component", "component").distinct()).toDF("node", "family")
    return sets.drop("family").join(members, "node")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id bigint, text string) by shingle similarity.

    Returns doc_id, n_shingles (distinct shingles), component_id (smallest doc_id reachable over
    links, its own included) and n_links (other rows linked directly). A text with fewer words
    than ``width`` has its whole sequence as one shingle. Null and empty texts have none, link with
    nothing and keep their own doc_id. Equal texts link. Rows that repeat a doc_id are versions of
    one document and join its groups; an empty table gives an empty result. Further columns of
    ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(shingle_profile(docs, width), "profiles")
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")
    )
    least = F.ceil(F.col("n_shingles") * percent / 100)
    shards = 1 + total // SHARD_SHINGLES
    shared = (
        _routed(docs, width, shards)
        .groupBy("shard").applyInArrow(_shared_of_shard(shards), "home bigint, sets binary, tokens binary")
        .groupBy("home").applyInArrow(_tokens_of_sets, "set_key bigint, tokens array<bigint>")
    )
    able = stored(shared.join(sets, "set_key").where(F.size("tokens") >= least), "candidates")

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("tokens")) / BLOCK_TOKENS)).cast("int")
    large, ready = able.withColumn("family", F.lit(0).cast("bigint")), None
    for k in range(SPLITS):
        families = stored(_families(large, percent, by_count=k == 0), "families")
        sizes = families.groupBy("family").agg(blocks.alias("blocks"), F.count("*").alias("members")).where("members > 1")
        families = families.join(sizes.drop("members"), "family")
        done = families if k == SPLITS - 1 else families.where("blocks = 1")
        ready = done if ready is None else ready.unionByName(done)
        large = families.where("blocks > 1").drop("blocks")
    dealt = (
        ready.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("family", "low", "high", "block", "set_key", "node", "n_shingles", "copies", "tokens")
    )
    compared = stored(
        dealt.groupBy("family", "low", "high").applyInArrow(_compare(percent), "set_key bigint, node bigint, root bigint, links bigint"),
        "compared",
    )
    groups = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = compared.groupBy("set_key").agg(F.sum("links").alias("links"))
    found = stored(
        sets.join(linked, "set_key", "left")
        .join(groups.withColumnRenamed("component", "joined"), "node", "left")
        .select("set_key", F.coalesce("joined", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "copies"),
        "found",
    )
    # At most HOT_SETS sets can each hold that part of all rows. They and the empty set are
    # broadcast, so that no task has to join all copies of one text.
    often = F.col("copies") * HOT_SETS >= n_rows
    empty = docs.sparkSession.range(1).select(F.col("id").alias("set_key"), F.lit(None).cast("bigint"), F.lit(0).cast("bigint"))
    hot = F.broadcast(found.where(often).drop("copies").union(empty))
    return (
        rows.join(hot, "set_key")
        .unionByName(rows.join(hot.select("set_key"), "set_key", "left_anti").join(found.where(~often).drop("copies"), "set_key"))
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
