"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two line ends.  Where those ends are is kept in a learned
index: a few straight segments predict the offset of a line end from its rank,
and small stored residuals correct every prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import table
from brandlens.llm.tokens import SLICE_BYTES

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SEED = 7
RATE = 100  # percent of texts that are rearranged
SUFFIX_FIRST = 50  # percent of those that begin with the suffix
MOST_ERROR = 127  # bytes by which a segment may miss a line end; residuals then take one byte
OUT = "key {}, n long, form string, prefix_chars long, middle_chars long, output binary"


class RankIndex:
    """Finds the offset of each rank in a rising list of offsets."""

    def __init__(self, offsets: np.ndarray, most_error: int = MOST_ERROR):
        starts, slopes, at, reach = [], [], 0, 64
        while at < len(offsets):
            # Slopes that keep every offset so far within the error; the segment ends where none is left.
            rises = offsets[at + 1 : at + 1 + reach] - offsets[at]
            steps = np.arange(1, len(rises) + 1)
            low = np.maximum.accumulate((rises - most_error) / steps)
            high = np.minimum.accumulate((rises + most_error) / steps)
            crossed = np.flatnonzero(low > high)
            if not len(crossed) and at + 1 + reach < len(offsets):
                reach *= 4
                continue
            length = crossed[0] if len(crossed) else len(rises)
            starts.append(at)
            slopes.append((low[length - 1] + high[length - 1]) / 2 if length else 0.0)
            at += length + 1
            reach = max(64, 2 * length)
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes)
        self.bases = offsets[self.starts]
        self.residuals = np.zeros(len(offsets), np.min_scalar_type(-most_error - 1))
        self.residuals[:] = offsets - self.at(np.arange(len(offsets)))

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of ``ranks``."""
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        predicted = self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)
        return predicted + self.residuals[ranks]


def line_ends(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines begin or end in the joined bytes ``text`` of several texts.

    ``ends`` holds 0 and the end of each text.  Returns the offsets and the
    rank among them of each of ``ends``.
    """
    cut = np.zeros(len(text) + 1, bool)
    cut[1:] = text == ord("\n")
    cut[ends] = True
    offsets = np.flatnonzero(cut)
    return offsets, np.searchsorted(offsets, ends)


def _draws(seed: int, key) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _rearrange(keys: list, text: np.ndarray, ends: np.ndarray, marks: tuple[bytes, ...], seed: int, rate: int, suffix_first: int) -> list[tuple]:
    offsets, ranks = line_ends(text, ends)
    index = RankIndex(offsets)
    counts = np.diff(ranks)
    draws = np.array([_draws(seed, key) for key in keys], np.int64)
    picks = np.sort(draws[:, :2] % (counts + 1)[:, None], axis=1) + ranks[:-1, None]
    cuts = index.at(picks)
    before_prefix, before_suffix, before_middle = marks
    rows = []
    for i, key in enumerate(keys):
        own = text[ends[i] : ends[i + 1]].tobytes()
        if not own or draws[i, 2] % 100 >= rate or any(mark in own for mark in marks):
            rows.append((key, counts[i], "plain", None, None, own))
            continue
        a, b = (cuts[i] - ends[i]).tolist()
        prefix, middle, suffix = own[:a], own[a:b], own[b:]
        if draws[i, 3] % 100 < suffix_first:
            form, output = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
        else:
            form, output = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
        rows.append((key, counts[i], form, _characters(prefix), _characters(middle), b"".join(output)))
    return rows


def _characters(part: bytes) -> int:
    """Code points in UTF-8 bytes: all but continuation bytes."""
    return int(np.count_nonzero(np.frombuffer(part, np.int8) >= -64))


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", marks: tuple[str, str, str] = MARKS, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Cut each text into prefix, middle and suffix at line ends and put the middle last.

    Returns one row for each row of ``docs``: ``key``; ``n``, its number of
    lines; ``form``, which is ``psm`` or ``spm`` by the order of the parts;
    ``prefix_chars`` and ``middle_chars`` in code points; and ``output``, the
    rearranged text.  The cuts and the form depend on ``seed`` and the key
    alone, so equal rows come out equal; a null key counts as an empty one.
    Texts that hold one of ``marks`` and empty ones stay as they are, with the
    form ``plain`` and no lengths, and so do all but ``rate`` percent of the
    others.  A null text counts as empty.  Other columns are ignored.
    """
    chosen = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    encoded = tuple(mark.encode() for mark in marks)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
            total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(total // SLICE_BYTES)) + 1).tolist(), len(texts)]
            for lo, hi in zip(cuts, cuts[1:]):
                ends = np.concatenate([[0], total[lo:hi] - (total[lo - 1] if lo else 0)])
                joined = np.frombuffer(b"".join(texts.slice(lo, hi - lo).to_pylist()), np.uint8)
                rows = _rearrange(keys.slice(lo, hi - lo).to_pylist(), joined, ends, encoded, seed, rate, suffix_first)
                types = [keys.type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    found = chosen.mapInArrow(rearrange, OUT.format(chosen.schema["key"].dataType.simpleString()))
    return found.select(F.col("key").alias(key), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    before_prefix, before_suffix, before_middle = (F.lit(mark) for mark in marks)

    def between(start: Column, end: Column) -> Column:
        return F.split_part(F.split_part(output, start, F.lit(2)), end, F.lit(1))

    middle = F.split_part(output, before_middle, F.lit(2))
    psm = F.concat(between(before_prefix, before_suffix), middle, between(before_suffix, before_middle))
    spm = F.concat(between(before_prefix, before_middle), middle, between(before_suffix, before_prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents with their middle put last, and of the texts restored from them."""
    made = fill_in_middle(table(spark, tables_dir, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
