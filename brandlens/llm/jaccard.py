"""Join texts whose sets of word shingles overlap, by a size-aware heavy-light join.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Small sets list their fixed-size subsets: any two that share one of
the right size are linked, with nothing left to check.  Large sets scan the
inverted lists of their rarest shingles.  The sizes of both decide what counts
as small, by cost.

Groups of near copies would give a list scan all their pairs.  So each set is
first compared with one leader of its likely group, and the scan then skips
pairs that are connected already, or whose parity sketches differ too much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import stored, table
from brandlens.llm.components import components
from brandlens.llm.ngrams import mix, shingles, text_bytes

WORDS = 5
PERCENT = 80  # least similarity
MOST_LIGHT = 24  # sets beyond this size have too many subsets to consider
LOAD_CELLS = 1 << 16  # size of the table of frequent shingles
PARITY_WORDS = 8
SEEDS = (1, 2, 3)  # each names a group of likely copies for every set
PARITY = [f"p{i}" for i in range(PARITY_WORDS)]
GROUPS = [f"g{s}" for s in SEEDS]


def overlap(a: int, b: int) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` must share to link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _margin(n):
    """How many shared shingles the test of a set's first shingles asks for, at least 1."""
    return np.maximum(1, n // 10)


def _arrays(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *(len(p) for p in parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)))


def _map(df: DataFrame, schema: str, row: Callable[[np.ndarray], tuple]) -> DataFrame:
    """``df`` (``key``, ``text``) with the columns that ``row`` makes of the shingles of each text."""
    key = df.schema["key"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, keys = [], batch.column(0).to_pylist()
            size = start = 0
            for i, data in enumerate(text_bytes(batch.column(1))):
                made.append(row(shingles(data, WORDS)))
                size += len(data)
                if size > 8 << 20 or i == len(keys) - 1:  # long texts leave in small batches
                    columns = [_arrays(list(c)) if isinstance(c[0], np.ndarray) else pa.array(c) for c in zip(*made)]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[start : i + 1], batch.schema.field(0).type), *columns], names)
                    made, size, start = [], 0, i + 1

    names = ["key", *(c.split()[0] for c in schema.split(", "))]
    return df.mapInArrow(each, f"key {key}, {schema}")


def _signed(x) -> int:
    return int(np.uint64(x).astype(np.int64))


def _sketch(found: np.ndarray) -> tuple:
    """Size of a set, 128 bits that stand for it, and its first shingles.

    Light sets look for most of their shingles in others, so every set that can
    link with one lists all of its own.
    """
    n = len(found)
    first = n if n <= MOST_LIGHT * 100 // PERCENT else n + PERCENT * -n // 100 + int(_margin(n)) + 1
    return n, _signed(mix(found).sum(dtype=np.uint64)), _signed(mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)), found[:first]


def _parity(found: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles, whether the set has an odd number of them.

    Two sketches differ in at most as many places as their sets have shingles
    of their own.
    """
    counts = np.bincount((mix(found) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts % 2).astype(np.uint8)).view(np.uint64)


def _full(load: np.ndarray) -> Callable[[np.ndarray], tuple]:
    """Makes the row of a set that may have links: all shingles, rare ones first, with its group names and parity sketch."""

    def row(found: np.ndarray) -> tuple:
        rare_first = found[np.lexsort((found, load[found % np.uint64(LOAD_CELLS)]))]
        groups = [_signed(mix(found ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))).min()) if len(found) else 0 for seed in SEEDS]
        wide = 1 << int(max(64 * PARITY_WORDS, 2 * len(found)) - 1).bit_length()
        return len(found), rare_first, *groups, *_parity(found, 64 * PARITY_WORDS).view(np.int64).tolist(), _parity(found, wide)

    return row


@lru_cache(maxsize=None)
def _subsets(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), size)), dtype=np.int64).reshape(-1, size)


def _partners(n: int, most: int) -> Iterator[tuple[int, int]]:
    """Sizes that a set of size ``n`` can link with, up to ``most``, and the overlap that each asks for."""
    for other in range(-(-PERCENT * n // 100), min(most, 100 * n // PERCENT) + 1):
        yield other, overlap(n, other)


def light_boundary(sizes: dict[int, int], list_length: float) -> int:
    """The largest size whose sets are cheaper to join by subsets than by scanning lists of ``list_length``."""
    best, saved, at = 0, 0.0, 0.0
    for n in range(1, MOST_LIGHT + 1):
        subsets = sum(comb(n, shared) for _, shared in _partners(n, MOST_LIGHT))
        scanned = (n - PERCENT * n // 100 + 1) * list_length
        at += sizes.get(n, 0) * (scanned - subsets)
        if at >= saved:
            best, saved = n, at
    return best


def _light_links(sets: DataFrame, most: int) -> DataFrame:
    """Ties between sets of up to ``most`` shingles that share a subset of the size that links them."""
    key = sets.schema["key"].dataType.simpleString()

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, found in zip(batch.column(0), batch.column(1).to_pylist()):
                values, n = mix(np.array(found, np.int64).view(np.uint64)), len(found)
                for other, shared in _partners(n, most):
                    pair = np.uint64(min(n, other) * 1000 + max(n, other))
                    subset = mix(values[_subsets(n, shared)].sum(axis=1, dtype=np.uint64) + pair).view(np.int64)
                    columns = [pa.array([name.as_py()] * len(subset), batch.schema.field(0).type), pa.array(np.full(len(subset), n)), pa.array(np.full(len(subset), n == other)), pa.array(subset)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "n", "alike", "subset"])

    listed = sets.where(F.col("n") <= most).select("key", "tokens").mapInArrow(subsets, f"key {key}, n long, alike boolean, subset long")
    # Sets of one size that share a subset all link; those of two sizes link across, so
    # either way tying each to the least of them joins the same texts.
    owners = listed.groupBy("subset", "alike").agg(F.min("key").alias("b"), F.max("key").alias("last"), F.min("n").alias("low"), F.max("n").alias("high"))
    owners = owners.where("b != last AND (alike OR low < high)").select("subset", "b")
    return listed.join(owners, "subset").where("key != b").select(F.col("key").alias("a"), "b").distinct()


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` without those that can't link, by parity sketches as wide as their sets are large."""
    left = sets.select(F.col("key").alias("a"), F.col("n").alias("na"), F.col("parity").alias("pa"))
    right = sets.select(F.col("key").alias("b"), F.col("n").alias("nb"), F.col("parity").alias("pb"))

    def folded(wide: str, other: str) -> str:
        """A sketch twice as wide as the other, brought to its width."""
        half = f"CAST(size({wide}) / 2 AS INT)"
        return f"IF(size({wide}) > size({other}), zip_with(slice({wide}, 1, {half}), slice({wide}, {half} + 1, {half}), (x, y) -> x ^ y), {wide})"

    differing = F.expr(f"aggregate(zip_with({folded('pa', 'pb')}, {folded('pb', 'pa')}, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)")
    na, nb = F.col("na"), F.col("nb")
    # Sizes that can link are within a quarter of each other, so widths differ by one step at most.
    sized = pairs.join(left, "a").join(right, "b").where((na * 100 >= nb * PERCENT) & (nb * 100 >= na * PERCENT))
    return sized.where(differing <= na + nb - 2 * _needed(na, nb)).select("a", "b")


def _checked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets link."""
    pairs = _close(pairs, sets)
    left = sets.select(F.col("key").alias("a"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("key").alias("b"), F.col("tokens").alias("tb"))
    shared = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("ta", "tb")))
    union = F.size("ta") + F.size("tb") - F.col("shared")
    return shared.where(F.col("shared") * 100 >= PERCENT * union).select("a", "b").distinct()


def _leader_pairs(sets: DataFrame, likely: DataFrame) -> DataFrame:
    """Each set with the leader of each of its groups: the one with the fewest shingles of its own."""
    named = sets.select("key", *GROUPS).join(likely.select("key", "loose"), "key")
    pairs = None
    for group in GROUPS:
        leaders = named.groupBy(group).agg(F.min(F.struct("loose", "key"))["key"].alias("b"))
        found = named.join(leaders, group).where("key != b").select(F.col("key").alias("a"), "b")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.distinct()


def _needed(n: Column, other: Column) -> Column:
    """The overlap that sizes ``n`` and ``other`` ask for."""
    return F.ceil(PERCENT * (n + other) / F.lit(100 + PERCENT))


def _list_pairs(sets: DataFrame, known: DataFrame, light: int) -> DataFrame:
    """Pairs of sets, the larger beyond ``light``, that the lists of their rarest shingles leave as candidates.

    Linked sets share a shingle among the first ones of both.  ``known`` has
    the components found so far, within which no pair is needed.
    """
    rarest = F.slice("tokens", 1, (F.col("n") - F.ceil(PERCENT * F.col("n") / 100) + 1).cast("int"))
    large = sets.where(F.col("n") >= PERCENT * (light + 1) / 100)
    large = large.join(known, large["key"] == known["node"], "left").withColumn("label", F.coalesce("component", "key"))
    lists = large.select("key", "n", "label", *PARITY, F.posexplode(rarest).alias("at", "token"))
    a, b = lists.alias("a"), lists.alias("b")
    differing = sum(F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY)
    na, nb = F.col("a.n"), F.col("b.n")
    joined = a.join(
        b,
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.label") != F.col("b.label"))
        & ((na < nb) | ((na == nb) & (F.col("a.key") < F.col("b.key"))))
        & (nb > light)
        & (na * 100 >= nb * PERCENT)
        & (F.col("a.at") <= na - _needed(na, na))
        & (differing <= na + nb - 2 * _needed(na, nb)),
    )
    return joined.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per row of ``docs``: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that can be reached over links, its own
    included.  A text of fewer than five words is one shingle; a null text or
    one without words has none and links with nothing.  Rows that share a key
    are one document, which links by any of its texts; rows with a null key
    link with nothing.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    sketches = stored(_map(rows, "n long, h1 long, h2 long, first array<long>", _sketch), "shingle-sketches")

    # Equal sets count as one text from here on.
    filled = sketches.where("n > 0 AND key IS NOT NULL")
    classes = stored(filled.groupBy("h1", "h2", "n").agg(F.min("key").alias("class")), "shingle-classes")
    singles = filled.join(classes.select("h1", "h2", "n", F.col("class").alias("key")), ["h1", "h2", "n", "key"], "left_semi")

    # A set can only link if enough of its first shingles occur in others.
    firsts = singles.select("key", "n", F.size("first").alias("firsts"), F.explode("first").alias("token"))
    shared = stored(firsts.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-shingles")
    smallest = F.ceil(PERCENT * F.col("n") / 100)
    least = F.when(F.col("n") <= MOST_LIGHT, smallest).otherwise(F.greatest(F.lit(1), F.floor(smallest / 10)))
    likely = firsts.join(shared.select("token"), "token").groupBy("key", "n", "firsts").agg(F.count("*").alias("met"))
    likely = stored(likely.where(F.col("met") >= least).select("key", (1 - F.col("met") / F.col("firsts")).alias("loose")), "likely-copies")

    # Frequent shingles come last in every set, by a table of fixed size.
    load = np.zeros(LOAD_CELLS, np.int8)
    summary = shared.groupBy(F.pmod("token", F.lit(LOAD_CELLS)).alias("cell")).agg(F.floor(F.log2(F.max("sets"))).alias("level"))
    for cell in summary.collect():
        load[cell["cell"]] = cell["level"]
    longs = ", ".join(f"{c} long" for c in [*GROUPS, *PARITY])
    # These keys grow with the corpus, so the texts are dealt by key at every size.
    chosen = rows.join(likely.select("key").distinct().hint("merge"), "key", "left_semi")
    sets = stored(_map(chosen, f"n long, tokens array<long>, {longs}, parity array<long>", _full(load)), "shingle-sets")

    sizes = {r["n"]: r["count"] for r in sets.where(F.col("n") <= MOST_LIGHT).groupBy("n").count().collect()}
    light = light_boundary(sizes, shared.agg(F.avg("sets")).collect()[0][0] or 0.0)
    links = stored(_light_links(sets, light).unionByName(_checked(_leader_pairs(sets, likely), sets)), "leader-links")
    more = stored(_checked(_list_pairs(sets, components(links), light), sets), "list-links")
    found = components(links.unionByName(more))

    grouped = classes.join(found, classes["class"] == found["node"], "left").select("h1", "h2", "n", F.coalesce("component", "class").alias("component"))
    out = sketches.select("key", "n", "h1", "h2").join(grouped, ["h1", "h2", "n"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return similar_texts(table(spark, tables_dir, "documents"))
