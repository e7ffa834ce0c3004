"""Nearest neighbours by inner product with a forest of sorted hash strings.

Rows are indexed in blocks.  Within a block every tree holds the rows sorted by
a long string of random-hyperplane bits.  A query finds its longest-prefix
match in all trees, then ascends all trees together, one bit at a time, until
it has seen enough rows; their exact products decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandlens.llm.common import stored, table

BLOCK_ROWS = 8192
TREES = 32
HASH_BITS = 32
# Rows that a query meets in a block, over all trees and with repeats, as a
# share of the block.  On nearly isotropic vectors close rows share few bits, so
# recall has to be bought with many candidates.
REACH = 0.9
TOP = 20
SEED = 20


def _exact(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, summed alike for each row, so that equal rows tie exactly."""
    return (rows * query).sum(axis=1)


class HashForest:
    """Sorted hash strings of one block of vectors, one array for each tree."""

    def __init__(self, rows: np.ndarray, trees: int, seed: int):
        self.rows = rows
        # One more coordinate makes all rows equally long, so that the angle to a
        # query orders them as the inner product does.
        squares = np.einsum("ij,ij->i", rows, rows)
        lifted = np.column_stack([rows, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.centre = lifted.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(lifted.shape[1], trees * HASH_BITS))
        hashes = self._hash(lifted)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)
        self.scale = np.sqrt(squares.max())

    def _hash(self, lifted: np.ndarray) -> np.ndarray:
        bits = (lifted - self.centre) @ self.planes > 0
        weights = np.uint64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.uint64)
        return (bits.reshape(len(lifted), -1, HASH_BITS) * weights).sum(axis=2, dtype=np.uint64).T.copy()

    def candidates(self, queries: np.ndarray, reach: int):
        """For each query in turn, the numbers of the rows it meets on its way up."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        hashes = self._hash(np.column_stack([queries * (self.scale / lengths), np.zeros(len(queries))]))
        trees, n = self.sorted.shape[0], len(queries)
        lo, hi = np.zeros((trees, n), np.int64), np.full((trees, n), self.sorted.shape[1])
        waiting = np.ones(n, bool)
        for unused in range(HASH_BITS + 1):  # from the longest prefix up to the root
            at = np.flatnonzero(waiting)
            if not len(at):
                break
            first = (hashes[:, at] >> np.uint64(unused)) << np.uint64(unused)
            last = first | np.uint64((1 << unused) - 1)
            for t in range(trees):
                lo[t, at] = np.searchsorted(self.sorted[t], first[t], "left")
                hi[t, at] = np.searchsorted(self.sorted[t], last[t], "right")
            waiting[at] = (hi[:, at] - lo[:, at]).sum(axis=0) < reach
        for q in range(n):
            seen = np.zeros(self.sorted.shape[1], bool)
            for t in range(trees):
                seen[self.order[t, lo[t, q] : hi[t, q]]] = True
            yield np.flatnonzero(seen)


def _search(rows: pd.DataFrame, queries: pd.DataFrame, top: int, trees: int, reach: float, seed: int) -> pd.DataFrame:
    found = []
    if len(rows) and len(queries):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        asked = np.stack(queries["vector"]).astype(np.float64)
        forest = HashForest(vectors, trees, seed)
        # Few rows are all looked at: a block never yields less than it must.
        least = max(int(reach * len(rows)), 64 * top)
        for q, seen in enumerate(forest.candidates(asked, min(least, trees * len(rows)))):
            seen = seen[ids[seen] != queries["id"].iat[q]]
            rough = vectors[seen] @ asked[q]
            if len(seen) > top:
                limit = np.partition(rough, -top)[-top]
                seen = seen[rough >= limit - 1e-9 * max(1.0, abs(limit))]
            scores = _exact(vectors[seen], asked[q])
            best = np.lexsort((ids[seen], -scores))[:top]
            found.append(pd.DataFrame({"query_id": queries["id"].iat[q], "query_hash": queries["hash"].iat[q], "id": ids[seen][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "query_hash": [], "id": [], "score": []})


def nearest(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", top: int = TOP, block_rows: int = BLOCK_ROWS, trees: int = TREES, reach: float = REACH, seed: int = SEED) -> DataFrame:
    """The ``top`` rows with the largest inner product for each query vector.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; ties go to
    the smaller key.  Rows that carry the query's own key are no candidates.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows with a null key or another length than most vectors.  A
    query that occurs twice is answered once.  Queries meet the rows block by
    block, so no task holds more than one block of each.
    """
    finite = "size(vec) > 0 AND forall(vec, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vec, x -> x != 0)"

    def usable(df: DataFrame) -> DataFrame:
        chosen = df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vec"))
        return chosen.where("id IS NOT NULL").where(finite).select("id", F.col("vec").alias("vector"), F.xxhash64("vec").alias("hash"))

    indexed = usable(rows)
    sizes = indexed.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    width, total = (sizes[0]["n"], sizes[0]["count"]) if sizes else (0, 0)
    asked = stored(usable(queries).where(F.size("vector") == width).distinct(), "neighbour-queries")
    row_blocks = total // block_rows + 1
    query_blocks = asked.count() // block_rows + 1

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Dealt by row number within each scan task, so equal keys don't meet in one block.
        number = F.monotonically_increasing_id()
        dealt = df.withColumn(own, F.pmod(F.xxhash64(number), F.lit(n_own)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    left = spread(indexed.where(F.size("vector") == width), "r", row_blocks, "q", query_blocks)
    right = spread(asked, "q", query_blocks, "r", row_blocks)
    id_type = indexed.schema["id"].dataType.simpleString()
    found = (
        left.groupBy("r", "q")
        .cogroup(right.groupBy("r", "q"))
        .applyInPandas(lambda a, b: _search(a, b, top, trees, reach, seed), f"query_id {id_type}, query_hash long, id {id_type}, score double")
    )
    by_query = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth vector of the embeddings table."""
    rows = table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
