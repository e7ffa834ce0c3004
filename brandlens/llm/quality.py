"""Score the quality of texts with a naive Bayes support vector machine.

A text is the set of its n-grams: runs of three and four bytes, and patterns of
words that repeat the word before them.  Each n-gram weighs as the logarithm
of how much more often good texts hold it than poor ones; a linear model with
hinge loss is then fitted to these by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import table
from brandlens.llm.languages import sampled
from brandlens.llm.ngrams import mark_ngrams, text_bytes, word_hashes

LENGTHS = (3, 4)
FEATURES = 1 << 16
REPEATS = 4  # words looked at together for repeats
SAMPLE = 4000  # labelled texts that the model is fitted on, about
COST = 1.0
PASSES = 30
KEEP = 0.7  # score from which a text counts as good


def presence(data: np.ndarray) -> np.ndarray:
    """Marks of the n-grams in a text; the last ones stand for patterns of repeated words."""
    marks = np.zeros(FEATURES + (1 << REPEATS), np.uint8)
    mark_ngrams(marks[:FEATURES], data, LENGTHS)
    words = word_hashes(data)
    if len(words) > REPEATS:
        again = (words[1:] == words[:-1]).astype(np.int64)
        n = len(again) - REPEATS + 1
        marks[FEATURES + sum(again[i : i + n] << i for i in range(REPEATS))] = 1
    return marks


@dataclass
class Model:
    """``weights`` of the n-grams; ``slope`` and ``offset`` turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, marks: np.ndarray) -> np.ndarray:
        return marks @ self.weights / np.sqrt(np.maximum(marks.sum(axis=1), 1)) + self.bias

    def scores(self, marks: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(marks) + self.offset, -500, 500)))


def _train(sets: list[np.ndarray], good: np.ndarray, cost: float, passes: int) -> Model:
    """Fit the hinge-loss model on sets of n-grams (numbers) by dual coordinate descent."""
    width = FEATURES + (1 << REPEATS)
    counts = [np.ones(width), np.ones(width)]
    for found, label in zip(sets, good):
        counts[int(label)][found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sign = np.where(good, 1.0, -1.0)
    scale = np.array([1 / np.sqrt(max(1, len(s))) for s in sets])
    norm = np.array([(ratio[s] ** 2).sum() for s in sets]) * scale**2 + 1
    dual, weights, bias = np.zeros(len(sets)), np.zeros(width), 0.0
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(sets)):
            values = ratio[sets[i]] * scale[i]
            gradient = sign[i] * (weights[sets[i]] @ values + bias) - 1
            changed = min(max(dual[i] - gradient / norm[i], 0), cost)
            if changed != dual[i]:
                step = (changed - dual[i]) * sign[i]
                weights[sets[i]] += step * values
                bias += step
                dual[i] = changed
    return Model((weights * ratio).astype(np.float32), bias)


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton's method with a slight pull to 1 and 0."""
    at = np.array([1.0, 0.0])
    inputs = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        gradient = inputs.T @ (p - good) + 0.1 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2), gradient)
    return float(max(at[0], 1e-3)), float(at[1])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(presence(data)).tobytes() for data in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["good", "bits"])


def fit(labelled: DataFrame, cost: float = COST, passes: int = PASSES) -> Model:
    """Learn from ``labelled`` (``good`` boolean, ``text``), a bounded sample.

    With labels of one kind only, every text gets the share of good ones.
    """
    rows = labelled.select(F.col("good"), F.col("text").cast("string")).mapInArrow(_packed, "good boolean, bits binary").collect()
    rows.sort()  # whatever order the tasks ended in
    good = np.array([r["good"] for r in rows], bool)
    if good.all() or not good.any():
        return Model(np.zeros(FEATURES + (1 << REPEATS), np.float32), 0.0, 1.0, 5.0 if good.all() else -5.0)
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], np.uint8))) for r in rows]
    # Margins of texts that the model hasn't seen set the probabilities.
    fold = np.random.default_rng(1).permutation(len(sets)) % 3
    unseen = np.zeros(len(sets))
    for k in range(3):
        if len(set(good[fold != k])) == 2:
            part = _train([s for s, f in zip(sets, fold) if f != k], good[fold != k], cost, passes)
            unseen[fold == k] = [part.weights[s].sum() / np.sqrt(max(1, len(s))) + part.bias for s, f in zip(sets, fold) if f == k]
    model = _train(sets, good, cost, passes)
    model.slope, model.offset = _calibrated(unseen, good)
    return model


def with_scores(docs: DataFrame, model: Model, text: str = "text", score: str = "score", columns: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability that each whole text is good, as ``score``.

    A null text counts as empty; an empty one is scored like any other.  A
    column that is already called ``score`` is replaced.  ``columns`` names
    the columns to return besides, by default all.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in columns or docs.columns if c != score])
    scored = docs.select(*[F.col(f"`{c}`") for c in kept.columns], F.col(text).cast("string").alias("scored text"))
    schema = kept.schema.add(score, "double")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(batch.num_columns - 1))
            scores = [float(model.scores(presence(data)[None, :].astype(np.float32))[0]) for data in texts]
            columns = [*batch.columns[:-1], pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], score])

    return scored.mapInArrow(rate, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """About ``size`` texts of ``docs`` with their ``labels.quality`` as ``good``."""
    chosen = sampled(labels.where("quality IS NOT NULL AND doc_id IS NOT NULL"), size).select("doc_id", (F.col("quality") == 1).alias("good"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")


def held_out() -> F.Column:
    """Whether a document is kept for testing: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = fit(labelled_sample(docs, table(spark, tables_dir, "labels").where(~held_out())))
    out = with_scores(docs, model, columns=["doc_id"])
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
