"""Finding credentials in text, and linking their parts.

Three kinds of text are credentials by themselves: a value assigned to a telling name, an access
key id and a long hexadecimal run. Three more are weak signs: a login name, a free-standing
40-character key and an endpoint. A weak sign is reported only when the parts that would make it
usable lie within reach of it in the same text. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetidy.sources.tables import read_table

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group that must have a length, that length, role in a credential
KINDS = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)" + VALUE, 2, 6, "secret"),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
    ("login", r"(?i)(user_?name|login|client_?id|account_?id)" + VALUE, 2, 3, "identifier"),
    ("key", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40, "secret"),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 10, "endpoint"),
)
BASE = 3  # so many kinds stand by themselves


def _matches(text: Column, rank: int) -> Column:
    """Per match of a kind: the length of the text before it, its own, and that of its value."""
    _, pattern, group, _, _ = KINDS[rank]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))
    sized = F.transform(
        F.slice(zipped, F.lit(1), F.size(whole)),
        lambda m: F.struct(F.lit(rank).alias("rank"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"), F.length(m["value"]).alias("value")),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), sized)


def linked_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Credentials in every text of ``docs`` (doc_id, text).

    Returns per row: doc_id, n_assign, n_access, n_hex, base_sha256 (hex SHA-256 of these three
    kinds' spans) and spans (all spans, weak ones included). A span is ``kind:start:end`` in code
    points, end exclusive; spans are ordered by start, then kind, and joined by commas. A login
    name needs a secret with at most ``reach`` code points between them, a free key an identifier, an
    endpoint both.
    Null and empty texts have no spans; every row, repeated or not, gets a row of its own.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.flatten(F.filter(F.array(*(_matches(text, k) for k in range(len(KINDS)))), lambda x: x.isNotNull()))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found"))
    parts = rows.select("row", "doc_id", F.posexplode_outer("found").alias("at", "m")).select("row", "doc_id", "at", "m.*")

    so_far = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    names, roles, least = (F.array(*(F.lit(k[i]) for k in KINDS)) for i in (0, 4, 3))
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    spans = (
        parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
        .withColumn("good", F.col("value") >= F.get(least, "rank"))
        .withColumn("role", F.when(F.col("good"), F.get(roles, "rank")))
    )
    # The gap between two parts runs from the end of the earlier one to the start of the later one.
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    has = lambda role: (
        F.coalesce(F.max(F.when(F.col("role") == role, F.col("end"))).over(earlier) >= F.col("start") - reach, F.lit(False))
        | F.coalesce(F.min(F.when(F.col("role") == role, F.col("start"))).over(later) <= F.col("end") + reach, F.lit(False))
    )
    spans = spans.withColumn("secret", has("secret")).withColumn("identifier", has("identifier"))
    completed = (
        F.when(F.col("role") == "identifier", F.col("secret"))
        .when(F.col("role") == "secret", F.col("identifier"))
        .otherwise(F.col("secret") & F.col("identifier"))
    )
    kept = F.col("good") & ((F.col("rank") < BASE) | completed)
    label = F.concat_ws(":", F.get(names, "rank"), "start", "end")
    spans = spans.select("row", "doc_id", "rank", F.when(kept, F.struct("start", "rank", label.alias("label"))).alias("span"))
    count = lambda k: F.count(F.when(F.col("rank") == k, F.col("span")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["label"]), ",")
    return (
        spans.groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), *(count(k).alias(f"n_{KINDS[k][0]}") for k in range(BASE)),
             F.sort_array(F.collect_list("span")).alias("all"))
        .select("doc_id", *(f"n_{KINDS[k][0]}" for k in range(BASE)),
                F.sha2(joined(F.filter("all", lambda s: s["rank"] < BASE)), 256).alias("base_sha256"), joined(F.col("all")).alias("spans"))
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return linked_secrets(read_table(spark, tables_dir, "documents"))
