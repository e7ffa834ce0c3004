"""Hard negatives for contrastive training, found with packed R-trees.

Rows are dealt to blocks, and each block is packed into a tree of bounding
boxes (sort-tile-recursive).  A box bounds every coordinate of its rows, and so
their inner product with an anchor.  A search opens boxes best first and never
opens one that lies outside the wanted scores or strictly below the worst row
kept.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.llm.common import stored

SCALE = 256  # components are scaled by this and rounded down, so that scores are whole numbers
LARGEST = 1 << 24  # of a scaled component; inner products then fit 64 bits
BLOCK_VALUES = 1 << 20  # components in a block
LEAF_ROWS = 128
FANOUT = 16
TILED = 3  # coordinates by which rows are packed, those with the largest spread
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90  # a negative's score in percent of the positive's


def packed_order(rows: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Row numbers leaf by leaf: sorted by one coordinate, cut into slabs, and each of those by the next."""
    dims = np.argsort(-rows.var(axis=0), kind="stable")[:TILED]
    parts = [np.arange(len(rows))]
    for left, dim in zip(range(len(dims), 0, -1), dims):
        slabs = []
        for part in parts:
            leaves = -(-len(part) // leaf_rows)
            size = -(-leaves // max(1, round(leaves ** (1 / left)))) * leaf_rows
            part = part[np.argsort(rows[part, dim], kind="stable")]
            slabs += [part[at : at + size] for at in range(0, len(part), size)]
        parts = slabs
    return np.concatenate(parts)


class BoxTree:
    """An R-tree over whole-number vectors with their ids and labels, packed from the leaves up."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = packed_order(rows, leaf_rows)
        self.rows, self.ids, self.labels = rows[order], ids[order], labels[order]
        starts = np.arange(0, len(rows), leaf_rows)
        lows, highs = [np.minimum.reduceat(self.rows, starts)], [np.maximum.reduceat(self.rows, starts)]
        self.inside = [slice(at, at + leaf_rows) for at in starts.tolist()]  # rows of a leaf, boxes of a branch
        self.n_leaves, first = len(starts), 0
        while len(lows[-1]) > 1:
            n = len(lows[-1])
            starts = np.arange(0, n, FANOUT)
            self.inside += [slice(first + at, first + min(at + FANOUT, n)) for at in starts.tolist()]
            lows.append(np.minimum.reduceat(lows[-1], starts))
            highs.append(np.maximum.reduceat(highs[-1], starts))
            first += n
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def bounds(self, anchor: np.ndarray) -> tuple[list, list]:
        """The least and the largest inner product with ``anchor`` that each box allows."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return (self.low @ up + self.high @ down).tolist(), (self.high @ up + self.low @ down).tolist()

    def search(self, anchor: np.ndarray, anchor_id: int, label, same_label: bool, ranges: list[tuple], top: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ids and scores of its ``top`` rows, equal scores by smaller id.

        Only rows with the anchor's label, or only those with another, count.
        """
        least, most = self.bounds(anchor)
        lows = [low for low, _ in ranges]
        kept = [(np.empty(0, np.int64), np.empty(0, self.rows.dtype))] * len(ranges)
        queue, at_once = [(-most[-1], len(most) - 1)], 1
        while queue:
            opened = []
            while queue and len(opened) < at_once:
                bound, box = heappop(queue)
                # An equal score may still win by its id.
                if not any(-bound >= low and least[box] <= high for low, (_, high) in zip(lows, ranges)):
                    continue
                if box < self.n_leaves:
                    opened.append(self.inside[box])
                else:
                    for child in range(self.inside[box].start, self.inside[box].stop):
                        heappush(queue, (-most[child], child))
            if not opened:
                break
            at_once *= 2
            ids = np.concatenate([self.ids[leaf] for leaf in opened])
            scores = np.concatenate([self.rows[leaf] @ anchor for leaf in opened])
            fits = ((np.concatenate([self.labels[leaf] for leaf in opened]) == label) == same_label) & (ids != anchor_id)
            ids, scores = ids[fits], scores[fits]
            for i, (_, high) in enumerate(ranges):
                inside = (scores >= lows[i]) & (scores <= high)
                if inside.any():
                    kept[i] = _best(np.concatenate([kept[i][0], ids[inside]]), np.concatenate([kept[i][1], scores[inside]]), top)
                    if len(kept[i][0]) == top:
                        lows[i] = max(lows[i], kept[i][1][-1])
        return kept


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > top:
        enough = scores >= np.partition(scores, -top)[-top]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search_block(rows: pd.DataFrame, anchors: pd.DataFrame, same_label: bool, top: int, low: int, high: int) -> pd.DataFrame:
    found = []
    if len(rows) and len(anchors):
        vectors, asked = np.stack(rows["vector"]).astype(np.int64), np.stack(anchors["vector"]).astype(np.int64)
        # Doubles are faster, and exact as long as no product can leave their whole numbers.
        if int(np.abs(vectors).max()) * int(np.abs(asked).max()) * vectors.shape[1] < 1 << 53:
            vectors, asked = vectors.astype(np.float64), asked.astype(np.float64)
        tree = BoxTree(vectors, rows["id"].to_numpy(), rows["label"].to_numpy())
        for anchor, row in zip(asked, anchors.itertuples()):
            goals = [(None, None)] if same_label else [(p["id"], p["score"]) for p in row.positives]
            ranges = [(-np.inf, np.inf) if score is None else (-(-low * score // 100), high * score // 100) for _, score in goals]
            for (positive, score), (ids, scores) in zip(goals, tree.search(anchor, row.id, row.label, same_label, ranges, top)):
                found.append(pd.DataFrame({"anchor": row.id, "hash": row.hash, "positive": positive, "positive_score": score, "id": ids, "score": scores.astype(np.int64)}))
    columns = ["anchor", "hash", "positive", "positive_score", "id", "score"]
    return pd.concat(found).astype({"positive": "Int64", "positive_score": "Int64"}) if found else pd.DataFrame({c: [] for c in columns})


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW,
    high: int = HIGH,
    scale: int = SCALE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Rows of another label that score nearly as well with an anchor as its positives do.

    Vectors are scaled by ``scale`` and rounded down; a score is the inner
    product of two such vectors, and equal scores go to the smaller key.  An
    anchor's positives are the ``positives`` best rows of its own label.  For
    each of them this returns the best ``negatives`` rows of other labels that
    score from ``low`` to ``high`` percent of the positive's score, as
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Positives without such rows
    don't appear.

    No row with the anchor's own key is its positive or negative.  Repeated
    rows count once.  Rows with a null key, label or vector take no part, nor
    do vectors with null or non-finite components, with components of 2**24 or
    more once scaled, or of another length than most.  Zero vectors take part.
    Other columns are ignored.
    """
    size = LARGEST / scale
    usable = f"size(vec) > 0 AND forall(vec, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {size})"

    def scaled(df: DataFrame) -> DataFrame:
        chosen = df.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vec"))
        chosen = chosen.where("id IS NOT NULL AND label IS NOT NULL").where(usable)
        whole = chosen.select("id", "label", F.transform("vec", lambda x: F.floor(x * scale).cast("int")).alias("vector"))
        return whole.withColumn("hash", F.xxhash64("id", "label", "vector")).dropDuplicates(["id", "label", "hash"])

    indexed = stored(scaled(rows), "scaled-vectors")
    sizes = indexed.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    width, total = (sizes[0]["n"], sizes[0]["count"]) if sizes else (1, 0)
    indexed = indexed.where(F.size("vector") == width)
    asked = stored(scaled(anchors).where(F.size("vector") == width), "anchors")
    block_rows = max(1, block_values // width)
    row_blocks, anchor_blocks = total // block_rows + 1, asked.count() // block_rows + 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        each = F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))
        return df.withColumn(own, F.pmod("hash", F.lit(n_own))).withColumn(other, F.explode(each))

    def searched(asked: DataFrame, same_label: bool, top: int) -> DataFrame:
        """The best ``top`` rows of every block for each anchor, and those of all blocks ranked."""
        blocks = dealt(indexed, "r", row_blocks, "a", anchor_blocks).groupBy("r", "a")
        meeting = blocks.cogroup(dealt(asked, "a", anchor_blocks, "r", row_blocks).groupBy("r", "a"))
        found = meeting.applyInPandas(
            lambda a, b: _search_block(a, b, same_label, top, low, high), "anchor long, hash long, positive long, positive_score long, id long, score long"
        )
        best = Window.partitionBy("anchor", "hash", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    # Each anchor has a handful of positives.
    own = searched(asked, True, positives).groupBy("anchor", "hash").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    with_positives = asked.join(own.withColumnRenamed("anchor", "id"), ["id", "hash"])
    found = searched(stored(with_positives, "anchors-with-positives"), False, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
