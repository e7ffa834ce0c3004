"""Find credentials in text, linking parts that lie near each other.

Three kinds of span are secrets by themselves: assignments to a password or
token, cloud access identifiers, and long hexadecimal strings.  Other spans are
weak: an account name, an endpoint or an opaque string means little alone.
They are reported only where the parts that complete a credential occur within
the same scope, found by an interval join on position buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandlens.llm.common import stored, table

# Kind: (pattern, group that must reach a length, that length).
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK_KINDS = {
    "account": (r"""((?i:client_?id|access_?key_?id|user_?name|user|login|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@=-]+)""", 2, 3),
    "endpoint": (r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])(?::[0-9]{1,5})?""", 0, 7),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}", 0, 32),
}
KINDS = list(BASE_KINDS) + list(WEAK_KINDS)
# What each span can be in a credential, and what a weak one needs nearby.
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identity", "account": "identity", "endpoint": "endpoint"}
NEEDS = {"account": ["secret"], "opaque": ["identity"], "endpoint": ["identity", "secret"]}
SCOPE = 200  # characters between the parts of a credential


def _found(text: Column, kind: str) -> Column:
    """For each match of ``kind``: characters since the match before, its length, and whether it is long enough."""
    pattern, group, least = (BASE_KINDS | WEAK_KINDS)[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)
    rows = F.transform(
        F.arrays_zip(whole.alias("whole"), checked.alias("checked"), F.slice(gaps, 1, F.size(whole)).alias("gap")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("length"), (F.length(m["checked"]) >= least).alias("enough")),
    )
    return F.when(text.rlike(pattern), rows)


def find_spans(texts: DataFrame) -> DataFrame:
    """Spans of all kinds in ``texts`` (``id``, ``text``): ``id``, ``kind`` (its place in KINDS), ``start``, ``end``.

    Positions count code points; ``end`` is exclusive.
    """
    by_kind = F.array(*[F.struct(F.lit(i).alias("kind"), _found(F.col("text"), kind).alias("matches")) for i, kind in enumerate(KINDS)])
    some = texts.select("id", F.inline(F.filter(by_kind, lambda k: k["matches"].isNotNull())))
    # Copies of a text have equal matches, which count once.
    matches = some.select("id", "kind", F.posexplode("matches").alias("n", "m")).select("id", "kind", "n", "m.*").distinct()
    before = Window.partitionBy("id", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    return matches.withColumn("end", end).where("enough").select("id", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans with every part that they need at most ``scope`` characters away.

    Positions fall into buckets as wide as the scope.  A bucket is summed up
    by the first start and last end of each role, so a text full of spans
    joins each span with three buckets and not with all other spans.
    """
    name = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1)
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[name]
    needs = F.create_map(*[x for k, v in NEEDS.items() for x in (F.lit(k), F.array(*[F.lit(r) for r in v]))])[name]
    # A long span reaches over several buckets and counts in each.
    reached = F.sequence(F.floor(F.col("start") / scope), F.floor((F.col("end") - 1) / scope))
    parts = spans.select("id", role.alias("role"), F.explode(reached).alias("bucket"), "start", "end")
    parts = parts.groupBy("id", "role", "bucket").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    around = F.sequence(F.floor(F.col("start") / scope) - 1, F.floor((F.col("end") - 1) / scope) + 1)
    weak = spans.where(needs.isNotNull()).select("id", "kind", "start", "end", F.explode(needs).alias("role"), F.size(needs).alias("needed"))
    near = weak.withColumn("bucket", F.explode(around)).join(parts, ["id", "role", "bucket"])
    near = near.where((F.col("first") <= F.col("end") + scope) & (F.col("last") >= F.col("start") - scope))
    met = near.groupBy("id", "kind", "start", "end", "needed").agg(F.count_distinct("role").alias("met"))
    return met.where("met = needed").select("id", "kind", "start", "end")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """The credentials in each document.

    Returns one row per row of ``docs``: ``key``; ``n_assign``, ``n_access``
    and ``n_hex``, the numbers of spans that are secrets by themselves;
    ``base_sha256``, the digest of their list; and ``spans``, the list of all
    reported spans as ``kind:start:end`` in order of position.  A null text
    counts as empty and has none.  Equal texts are searched alike, so repeated
    rows get equal results.  Other columns are ignored.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    content = F.struct(F.xxhash64(body), F.crc32(body.cast("binary")), F.length(body))
    texts = docs.select(content.alias("id"), body.alias("text"))
    spans = stored(find_spans(texts), "secret-spans")
    reported = spans.where(F.col("kind") < len(BASE_KINDS)).unionByName(link_parts(spans, scope))
    span = F.struct("start", "kind", "end")
    by_text = reported.groupBy("id").agg(F.sort_array(F.collect_list(span)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    joined = docs.select(F.col(key).alias("key"), content.alias("id")).join(by_text, "id", "left")
    joined = joined.withColumn("found", F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")))
    counts = [F.size(F.expr(f"filter(found, s -> s.kind = {i})")).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return joined.select(F.col("key").alias(key), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document."""
    return find_secrets(table(spark, tables_dir, "documents"))
