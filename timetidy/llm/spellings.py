"""Grouping spelling variants: words that one letter more, less or other turns into each other.

The beginnings of all words form a trie, and so do their ends read backwards. Both tries' nodes are
numbered, so that a word with a gap in it is a pair of numbers: the node before the gap and the node
behind it. Two words share a pair with one letter skipped in each exactly if they differ in that
letter, and a pair with a letter skipped in one of them exactly if that one has the letter too many.

No group of words with the same pair can outgrow the alphabet, whatever the text, since its words
differ in one letter only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timetidy.llm.storage import stored

LETTER_NODES = 3  # nodes up to this depth are numbered by their letters, as so few are shared by very many words


def _matching(table: DataFrame) -> DataFrame:
    """``table`` as one side of a join whose sides both grow with the words.

    Files and shuffled rows are small once compressed, and Spark goes by that size when it sends one
    side whole through the driver; their rows in memory take a hundred times as much.
    """
    return table.hint("merge")


def letter_runs(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """Every run of Latin letters in ``docs`` (doc_id, text), with A-Z in lower case: (doc_id, word).

    Runs of fewer than ``shortest`` letters are left out. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-z\x{{C0}}-\x{{FF}}]{{{shortest},}}"), 0)
    runs = docs.select("doc_id", F.explode(runs).alias("word"))
    return runs.select("doc_id", F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def _letter_node(text: Column) -> Column:
    """The number of a node of at most three letters, made of their code points."""
    codes = [F.ascii(F.substring(text, k, 1)).cast("long") for k in range(1, LETTER_NODES + 1)]
    return F.shiftleft(codes[0], 42) + F.shiftleft(codes[1], 21) + codes[2]


def _nodes(words: DataFrame) -> DataFrame:
    """Each word's nodes from the root on, in both tries: (id, ahead, behind).

    A deeper node has the number of the first word below it, which no other node of its depth has.
    """
    size = F.length("word")
    deep = words.where(size > LETTER_NODES).select(
        "id", F.explode(F.sequence(F.lit(LETTER_NODES + 1), size)).alias("depth"), "word"
    ).select("id", "depth", F.inline(F.array(
        F.struct(F.lit(True).alias("forward"), F.expr("left(word, depth)").alias("part")),
        F.struct(F.lit(False).alias("forward"), F.expr("right(word, depth)").alias("part")),
    )))
    numbers = deep.groupBy("forward", "part").agg(F.min("id").alias("node"))
    deep = deep.join(_matching(numbers), ["forward", "part"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("depth", "forward", "node"))).alias("deep"))

    def path(forward: bool) -> Column:
        ends = (lambda d: F.expr(f"left(word, {d})")) if forward else (lambda d: F.expr(f"right(word, {d})"))
        near = F.slice(F.array(*[_letter_node(ends(d)) for d in range(LETTER_NODES + 1)]), 1, F.least(size, F.lit(LETTER_NODES)) + 1)
        far = F.transform(F.filter("deep", lambda x: x["forward"] == forward), lambda x: x["node"])
        return F.concat(near, F.coalesce(far, F.array().cast("array<long>")))

    return words.join(_matching(deep), "id", "left").select("id", "n", "word", path(True).alias("ahead"), path(False).alias("behind"))


def _neighbours(words: DataFrame) -> DataFrame:
    """How many words each word is near to, and the most frequent of them: (id, n_near, best)."""
    size = F.length("word")

    def gap(at: Column, skipped: int) -> Column:
        left = size - at - skipped
        # One of several equal letters in a row is enough to skip: without any of them the word is the same.
        fresh = (at == 0) | (F.substring("word", at + 1, F.lit(1)) != F.substring("word", at, F.lit(1)))
        return F.struct(
            at.alias("before"), left.alias("after"), F.get("ahead", at).alias("ahead"), F.get("behind", left).alias("behind"),
            F.lit(skipped == 1).alias("skips"), (fresh if skipped else F.lit(True)).alias("fresh"),
        )

    skips = F.transform(F.sequence(F.lit(0), size - 1), lambda at: gap(at, 1))
    whole = F.transform(F.sequence(F.lit(0), size), lambda at: gap(at, 0))
    pair = ["before", "after", "ahead", "behind"]
    groups = (
        _nodes(words).select("id", "n", F.inline(F.concat(skips, whole)))
        .groupBy(*pair).agg(F.collect_list(F.struct("id", "n", "skips", "fresh")).alias("members"))
        .where(F.size("members") > 1)
    )

    def near(own: Column) -> Column:
        return F.filter("members", lambda x: (x["id"] != own["id"]) & (
            (own["skips"] & x["skips"]) | ((own["skips"] != x["skips"]) & own["fresh"] & x["fresh"])
        ))

    best = lambda found: F.array_max(F.transform(found, lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("last"))))
    return (
        groups.select(F.explode(F.transform("members", lambda own: F.struct(own["id"].alias("id"), near(own).alias("found")))).alias("x"))
        .select("x.id", F.size("x.found").alias("n_near"), best(F.col("x.found")).alias("best"))
        .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (id, root) to the end; each round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("id").alias("root"), F.col("root").alias("further"))
        forms = stored(
            forms.join(_matching(onward), "root", "left")
            .select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots",
        )
        if forms.where("moved").isEmpty():
            return forms.select("id", "root")


def spelling_forms(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``words`` (one row per occurrence, column ``word``) by spelling.

    Words of at least ``shortest`` letters and ``least`` occurrences count; null is no word. Two are
    near if one inserted, deleted or replaced letter makes one of the other. A word's form is its most
    frequent near word (ties: the first by code point), if that occurs at least ``ratio`` times as
    often. Returns per word: word, n, n_near, form, form_n and root, the last form reached from the
    word by way of its form's form and so on, which is the word itself where it has none. No words
    give no rows.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # Numbered in order, so that the smaller of two ids is the first word by code point.
    words = stored(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "spellings")
    found = stored(_neighbours(words), "near-spellings")
    forms = found.join(_matching(words), "id").where(F.col("best.n") >= ratio * F.col("n")).select("id", (-F.col("best.last")).alias("form_id"), F.col("best.n").alias("form_n"))
    forms = stored(forms, "spelling-forms")
    named = lambda column: _matching(words.select(F.col("id").alias(f"{column}_id"), F.col("word").alias(column)))
    roots = _roots(forms.select("id", F.col("form_id").alias("root"))).withColumnRenamed("root", "root_id")
    linked = forms.join(_matching(roots), "id")
    linked = linked.join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "form_n", "root")
    return words.join(_matching(found), "id", "left").join(_matching(linked), "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )
