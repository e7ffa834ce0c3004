"""Pack tokenised documents into fixed-size training sequences.

Bounded-space online packing: every partition keeps a fixed number of open
windows.  A document fills whole windows first; its rest goes to the open
window that it fills best.  When it fits nowhere, it tops up the fullest
window, which is then emitted.  What stays open at the end is merged, first
within the partition and then over groups of partitions.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import stored, table
from brandlens.llm.tokens import word_encoder

WINDOW = 1024
OPEN_WINDOWS = 64
END_ID = 0  # follows every document
RANKS_FILE = "byte_bpe_50k.tiktoken"
PARTITIONS_PER_MERGE = 256
PIECE_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Windows:
    """Open windows of one partition and the pieces of those emitted so far.

    A piece is (document, start, ids, tokens of the document).
    """

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, int]] = []  # (room left, key), fullest first
        self.pieces: dict[int, list[tuple]] = {}
        self.made = 0
        self.done: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += len(piece[2])
        self.next_id += 1

    def add(self, doc, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.window:
            self.emit([(doc, start, ids[start : start + self.window], total)])
            start += self.window
        while start < total:
            need = total - start
            at = bisect_left(self.open, (need, -1))
            if at == len(self.open) and len(self.open) < self.most:
                room, key = self.window, self.made
                self.made += 1
                self.pieces[key] = []
            else:
                room, key = self.open.pop(at if at < len(self.open) else 0)
            take = min(need, room)
            self.pieces[key].append((doc, start, ids[start : start + take], total))
            start += take
            if take == room:
                self.emit(self.pieces.pop(key))
            else:
                insort(self.open, (room - take, key))

    def merge(self) -> list[tuple]:
        """Join what is still open into whole windows; return the pieces of the last, unfilled one."""
        rest, room = [], self.window
        for _, key in self.open:
            for doc, start, ids, total in self.pieces[key]:
                while len(ids):
                    head, ids = ids[:room], ids[room:]
                    rest.append((doc, start, head, total))
                    start, room = start + len(head), room - len(head)
                    if not room:
                        self.emit(rest)
                        rest, room = [], self.window
        self.open, self.pieces = [], {}
        return rest


def _emit_powers(windows: Windows, rest: list[tuple]) -> None:
    """Emit a last, unfilled window as sequences of power-of-two lengths, which need no padding."""
    left = sum(len(p[2]) for p in rest)
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            doc, start, ids, total = rest.pop(0)
            if len(ids) > room:
                rest.insert(0, (doc, start + room, ids[room:], total))
            part.append((doc, start, ids[:room], total))
            room -= len(part[-1][2])
        windows.emit(part)


def _rows(pieces: list[tuple], task: int, is_open: bool, keep_ids: bool, schema: pa.Schema) -> pa.RecordBatch:
    blobs = [p[2].astype("<u4").tobytes() for p in pieces]
    columns = [
        [p[0] for p in pieces],
        [p[1] for p in pieces],
        [len(p[2]) for p in pieces],
        [zlib.crc32(b) for b in blobs],
        [p[3] for p in pieces],
        [None if is_open else p[4] for p in pieces],
        [None if is_open else p[5] for p in pieces],
        blobs if keep_ids or is_open else [None] * len(pieces),
        [task] * len(pieces),
        [is_open] * len(pieces),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", window: int = WINDOW, open_windows: int = OPEN_WINDOWS, keep_ids: bool = False) -> DataFrame:
    """Cut every document into pieces and lay them into sequences of ``window`` tokens.

    A document is the ids of its text followed by id 0; a null or empty text
    is that id alone.  Returns one row per piece: ``key``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (over little-endian
    unsigned 32-bit ids), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and with ``keep_ids`` the ids as ``ids`` (binary).  Sequences
    hold ``window`` ids, except the last few, whose lengths are powers of two.
    Repeated rows are packed as often as they occur; a null key is kept; other
    columns are ignored.  No rows give no pieces.
    """
    chosen = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    doc_type = chosen.schema["doc"].dataType.simpleString()
    layout = f"doc {doc_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, task long, open boolean"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task, windows = word_encoder(ranks), TaskContext.get().partitionId(), None
        for batch in batches:
            if windows is None:
                windows = Windows(window, open_windows, task << 32)
                schema = _schema(batch.schema.field(0).type)
            names = batch.column(0).to_pylist()
            for doc, ids in zip(names, encoder.encode(batch.column(1))):
                windows.add(doc, np.append(ids, np.uint32(END_ID)))
                if len(windows.done) >= 4096:
                    yield _rows(windows.done, task, False, keep_ids, schema)
                    windows.done = []
        if windows is not None:
            rest = windows.merge()
            yield _rows(windows.done, task, False, keep_ids, schema)
            yield _rows(rest, task, True, keep_ids, schema)

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("task", "ascending"), ("row", "ascending")])
        merge_id = group["task"][0].as_py() // PARTITIONS_PER_MERGE
        windows = Windows(window, open_windows, (1 << 62) + (merge_id << 32))
        windows.open = [(0, 0)]
        windows.pieces = {0: [(r["doc"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]) for r in group.to_pylist()]}
        _emit_powers(windows, windows.merge())
        return pa.Table.from_batches([_rows(windows.done, merge_id, False, keep_ids, _schema(group.schema.field("doc").type))])

    pieces = stored(chosen.mapInArrow(fill, layout), "packing")
    merge_key = F.floor(F.col("task") / PARTITIONS_PER_MERGE)
    left = pieces.where("open").withColumn("row", F.monotonically_increasing_id())
    merged = left.groupBy(merge_key).applyInArrow(merge, layout)
    out = pieces.where("NOT open").unionByName(merged)
    return out.select(F.col("doc").alias(key), *PIECE_COLUMNS, *(["ids"] if keep_ids else []))


def _schema(doc_type: pa.DataType) -> pa.Schema:
    longs = [(c, pa.int64()) for c in PIECE_COLUMNS]
    return pa.schema([("doc", doc_type), *longs, ("ids", pa.binary()), ("task", pa.int64()), ("open", pa.bool_())])


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack(table(spark, tables_dir, "documents"), read_ranks())
