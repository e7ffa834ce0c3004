"""Name the language of texts with a string kernel.

Two texts are alike by the n-grams of one to three bytes that both hold
(a blended-spectrum presence kernel).  Nyström landmarks stand for the corpus,
and a kernel ridge regression for each language against the rest is fitted on
them.  A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import stored, table
from brandlens.llm.ngrams import mark_ngrams, text_bytes

LENGTHS = (1, 2, 3)
FEATURES = 1 << 14
LANDMARKS = 128
SAMPLE = 3000  # labelled texts that the model is fitted on, at most
RIDGE = 1e-3
UNKNOWN = "und"
BATCH = 64


def presence(texts: list[np.ndarray]) -> np.ndarray:
    marks = np.zeros((len(texts), FEATURES), np.float32)
    for row, data in zip(marks, texts):
        mark_ngrams(row, data, LENGTHS)
    return marks


def kernel(marks: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each text and each landmark, divided by the geometric mean of their numbers."""
    sizes = np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))
    return (marks @ landmarks.T) / sizes


def _packed_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(presence([data])[0].astype(bool)).tobytes() for data in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["lang", "bits"])


def fit(labelled: DataFrame, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, landmark marks (packed) and weights learned from ``labelled`` (``lang``, ``text``), a bounded sample."""
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(_packed_marks, "lang string, bits binary").collect()
    rows.sort()  # whatever order the tasks ended in
    if not rows:
        return [], np.zeros((0, FEATURES // 8), np.uint8), np.zeros((0, 0), np.float32)
    bits = np.stack([np.frombuffer(r["bits"], np.uint8) for r in rows])
    names = sorted({r["lang"] for r in rows})
    truth = np.array([[r["lang"] == name for name in names] for r in rows], np.float64)
    # As many landmarks from each language as there are, up to an equal share.
    rng = np.random.default_rng(0)
    share = max(1, landmarks // len(names))
    chosen = np.concatenate([rng.permutation(np.flatnonzero(truth[:, k]))[:share] for k in range(len(names))])
    marks = np.unpackbits(bits[chosen], axis=1).astype(np.float32)
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.concatenate([kernel(np.unpackbits(bits[i : i + 256], axis=1).astype(np.float32), marks) for i in range(0, len(bits), 256)]) @ root
    # Every language weighs the same, however rare.
    weight = (truth / truth.sum(axis=0)).sum(axis=1, keepdims=True) * len(truth) / len(names)
    solved = np.linalg.solve(mapped.T @ (weight * mapped) + ridge * len(mapped) * np.eye(mapped.shape[1]), mapped.T @ (weight * truth))
    return names, bits[chosen], (root @ solved).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each whole text: ``key``, ``lang_pred`` and ``score`` (0 to 1), one row per row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when the model has seen no language.  Ties go to the language
    first in order.  Other columns are ignored.
    """
    names, packed, weights = model
    chosen = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    key_type = chosen.schema["key"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(packed, axis=1).astype(np.float32)

        def best(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            values = kernel(presence(texts), landmarks) @ weights
            return values.argmax(axis=1), values.max(axis=1)

        for batch in batches:
            found, waiting = [], []
            for data in text_bytes(batch.column(2)):
                waiting.append(data)
                if len(waiting) == BATCH or len(data) > 1 << 20:
                    found.append(best(waiting))
                    waiting = []
            if waiting:
                found.append(best(waiting))
            known = np.array(batch.column(1))
            top, value = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0))
            langs = [names[k] if ok else UNKNOWN for k, ok in zip(top, known)]
            scores = np.where(known, np.clip(value, 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["key", "lang_pred", "score"])

    rows = chosen.select("key", has_letter.alias("has_letter"), "text")
    if names:
        out = rows.mapInArrow(score, f"key {key_type}, lang_pred string, score double")
    else:
        out = rows.select("key", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return out.withColumnRenamed("key", key)


def sampled(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` of ``rows``, chosen by the hash of their key; all, if there are fewer."""
    return rows.where(F.pmod(F.xxhash64(key), F.lit(max(1, rows.count()))) < size)


def distinct_sample(rows: DataFrame, size: int) -> DataFrame:
    """``size`` distinct ``rows`` at most, chosen by the hash of all their columns; all, if there are fewer."""
    place = F.xxhash64(*rows.columns)
    number = rows.agg(F.approx_count_distinct(place)).first()[0]
    # The number is an estimate, so somewhat more rows are read than needed.
    near = stored(rows.where(F.pmod(place, F.lit(max(1, number))) < size * 3 // 2).distinct(), "sampled-rows")
    last = near.select(place.alias("place")).orderBy("place").limit(size).agg(F.max("place")).first()[0]
    return near.where(place <= F.lit(last))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(distinct_sample(docs.where(~held_out).where("lang IS NOT NULL").select("doc_id", "lang", "text"), SAMPLE))
    out = predict(docs, model)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
