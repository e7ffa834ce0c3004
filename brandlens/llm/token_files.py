"""Token ids of a corpus in compact binary files, ready for memory mapping.

A file is a run of little-endian 64-bit words:

- the header: the magic number, the file's place among all files, how many of
  its first documents have no key, and the numbers of documents, ids, key
  words, length words and blocks;
- the documents' keys, each as its difference to the one before, and their
  lengths, both in Simple-8b;
- where each block of 8192 ids starts, as a number of words after this list;
- the ids of all documents in Simple-8b, block by block;
- a zero word.

Documents stand in ascending order of their keys, within and across files.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from brandlens.llm import simple8b
from brandlens.llm.common import table
from brandlens.session import run_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1  # follows every document
FILE_IDS = 4 << 20  # ids from which a file is full; a document is never divided
BLOCK_IDS = 8192
IDS_AT_ONCE = 128 * BLOCK_IDS
READ_IDS = 32 * BLOCK_IDS
READ_DOCS = 4096
MAGIC = 0x3153444E454B4F54
HEADER_WORDS = 8
WORD_END = "</w>"  # how the vocabulary writes the end of a word
WORDS_AT_ONCE = 1024
SLICE_BYTES = 2 << 20
CACHED_WORDS = 400_000
# Punctuation after a word is a word of its own for the tokenizer.
PART_PUNCTUATION = (r"(\pL)([.,;:!?%*#&)]+)(\s|$)", r"\1 \2\3")
END_WORD = "\0" * 8


class LowerCaseEncoder:
    """Encodes texts with a vocabulary that drops white space and marks the ends of words.

    A word of letters stands for itself there, so each distinct one is encoded
    once, many new ones at a time.  Known words are kept in an Arrow array,
    which takes a fraction of the memory of Python strings in a dictionary.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        entries = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(entries.values()) + 1, bool)
        self._ends_word[[i for token, i in entries.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int32)

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, new: list[str]) -> None:
        words, rest, ids, lengths = [], [word for word in new if not word.isalpha()], [self._ids], []
        letters = [word for word in new if word.isalpha()]
        for at in range(0, len(letters), WORDS_AT_ONCE):
            part = letters[at : at + WORDS_AT_ONCE]
            found = self._ids_of(" ".join(part))
            ends = np.flatnonzero(self._ends_word[found]) + 1
            # Should the tokenizer know a letter that Python doesn't, or the reverse, the words are encoded one by one.
            if len(ends) == len(part):
                words += part
                ids.append(found)
                lengths.append(np.diff(ends, prepend=0))
            else:
                rest += part
        for at in range(0, len(rest), WORDS_AT_ONCE):
            part = rest[at : at + WORDS_AT_ONCE]
            found = [x.ids for x in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            words += part
            ids.append(np.array(list(chain.from_iterable(found)), np.uint32))
            lengths.append([len(x) for x in found])
        self._words = pa.concat_arrays([self._words, pa.array(words, pa.large_string())])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(lengths), dtype=np.int32)])
        self._ids = np.concatenate(ids)

    def _codes(self, words: pa.Array) -> np.ndarray:
        """The place of each of these distinct words among the known ones."""
        codes = pc.index_in(words, value_set=self._words)
        if codes.null_count:
            first, is_new = len(self._words), codes.is_null()
            new = words.filter(is_new)
            self._learn(new.to_pylist())
            codes = pc.replace_with_mask(codes, is_new, pc.add(pc.index_in(new, value_set=self._words.slice(first)), pa.scalar(first, pa.int32())))
        return codes.to_numpy()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit numbers; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        slices = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        for lo, hi in zip(cuts, cuts[1:]):
            yield from self._encode_slice(texts.slice(lo, hi - lo))

    def _encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._words) > CACHED_WORDS:
            self._forget()
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, *PART_PUNCTUATION))
        ends = lists.offsets.to_numpy().astype(np.int64)
        words = pc.dictionary_encode(lists.flatten())
        codes, each = self._codes(words.dictionary), words.indices.to_numpy(zero_copy_only=False)
        starts, lengths = self._ends[codes], np.diff(self._ends)[codes][each]
        id_ends = np.cumsum(lengths, dtype=np.int32)
        at = np.repeat(starts[each] - id_ends + lengths, lengths)
        at += np.arange(len(at), dtype=np.int32)
        ids = self._ids[at]
        return np.split(ids, np.concatenate([[0], id_ends])[ends[1:-1] - ends[0]])


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> LowerCaseEncoder:
    return LowerCaseEncoder(vocabulary)


class FileBuilder:
    """Collects the documents of one file; their ids are packed as they come, so few wait in memory unpacked."""

    def __init__(self):
        self.n_ids = 0
        self._keys, self._lengths = [], array("Q")
        self._waiting, self._n_waiting = [], 0
        self._parts, self._starts, self._n_words = [], [], 0

    def add(self, key: int | None, *ids: np.ndarray) -> None:
        """One more document; those without a key come first."""
        n = sum(map(len, ids))
        self._keys.append(key)
        self._lengths.append(n)
        self._waiting += ids
        self._n_waiting += n
        self.n_ids += n
        if self._n_waiting >= IDS_AT_ONCE:
            self._pack(self._n_waiting - self._n_waiting % IDS_AT_ONCE)

    def _pack(self, n: int) -> None:
        ids = np.concatenate(self._waiting or [np.empty(0, np.uint32)])
        for at in range(0, n, IDS_AT_ONCE):
            words, firsts = simple8b.encode(ids[at : min(at + IDS_AT_ONCE, n)], BLOCK_IDS)
            self._parts.append(words)
            self._starts += (firsts + self._n_words).tolist()
            self._n_words += len(words)
        self._waiting, self._n_waiting = [ids[n:].copy()], len(ids) - n

    def to_bytes(self, place: int) -> bytes:
        """The file without its last word."""
        self._pack(self._n_waiting)
        known = np.array([k for k in self._keys if k is not None], np.int64).astype(np.uint64)
        key_words, _ = simple8b.encode(np.diff(known, prepend=np.uint64(0)))
        length_words, _ = simple8b.encode(np.array(self._lengths, np.uint64))
        header = [MAGIC, place, len(self._keys) - len(known), len(self._keys), self.n_ids, len(key_words), len(length_words), len(self._starts)]
        return b"".join(np.asarray(part, "<u8").data for part in (header, key_words, length_words, self._starts, *self._parts))


def to_bytes(place: int, keys: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One file without its last word; documents without a key come first."""
    file = FileBuilder()
    for key, own in zip(keys, np.split(ids, np.cumsum(lengths)[:-1])):
        file.add(key, own)
    return file.to_bytes(place)


class TokenFile:
    """Reads one file, given its bytes or a memory map of them."""

    def __init__(self, data):
        words = np.frombuffer(data, "<u8")[:-1]
        magic, self.place, unkeyed, self.n_docs, self.n_ids, n_keys, n_lengths, n_blocks = (int(x) for x in words[:HEADER_WORDS])
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        keys, lengths, self._blocks, self._words = np.split(words[HEADER_WORDS:], np.cumsum([n_keys, n_lengths, n_blocks]))
        self.keys = [None] * unkeyed + np.cumsum(simple8b.decode(keys), dtype=np.uint64).astype(np.int64).tolist()
        self.lengths = simple8b.decode(lengths).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only the blocks that hold them are decoded."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        end = self._blocks[last] if last < len(self._blocks) else len(self._words)
        found = simple8b.decode(self._words[int(self._blocks[first]) : int(end)])
        return found[start - first * BLOCK_IDS : stop - first * BLOCK_IDS].astype(np.uint32)

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``."""
        return self.ids(int(self.starts[i]), int(self.starts[i] + self.lengths[i]))

    def runs(self) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """All documents in turn, a run of them at a time: their numbers and the ids of each.

        A run ends with the document that fills it, so few ids are in memory at once.
        """
        at = 0
        while at < self.n_docs:
            first = int(self.starts[at])
            stop = min(int(np.searchsorted(self.starts, first + READ_IDS)), at + READ_DOCS, self.n_docs)
            ends = (self.starts[at:stop] + self.lengths[at:stop] - first).tolist()
            ids = self.ids(first, first + ends[-1])
            yield slice(at, stop), [ids[a:b] for a, b in zip([0, *ends], ends)]
            at = stop


def write_token_files(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID, file_ids: int = FILE_IDS) -> None:
    """Encode every whole text, followed by ``end_id``, and write the ids to new files in the folder ``path``.

    ``vocabulary`` is the JSON text of a tokenizer that drops white space.
    ``key`` is a whole number.  Rows without one come first; rows with equal
    keys stay apart, in their order in ``docs``.  A null text counts as empty.
    Other columns are ignored.  No rows give no documents.
    """
    if not isinstance(docs.schema[key].dataType, IntegralType):
        raise TypeError(f"{key} must be a whole number")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, place = _encoder(vocabulary), TaskContext.get().partitionId() << 32
        end, file = np.array([end_id], np.uint32), FileBuilder()
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                file.add(name, ids, end)
                if file.n_ids >= file_ids:
                    yield pa.record_batch({"file": [file.to_bytes(place)]})
                    file, place = FileBuilder(), place + 1
        if file.n_ids:
            yield pa.record_batch({"file": [file.to_bytes(place)]})

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    # The row number lets Spark divide even documents that share one key.
    files = chosen.orderBy(F.col("key").asc_nulls_first(), "row").select("key", "text").mapInArrow(encode, "file binary")
    # Spark's text writer puts bytes out as they are, on every file system that
    # Spark can write to; its line end is the zero word after each file.
    files.select(F.col("file").cast("string")).write.option("lineSep", END_WORD).option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """One row for each document in the files of the folder ``path``.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (over little-endian unsigned 32-bit ids), and with
    ``keep_ids`` those ids as ``ids`` (binary).
    """

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(x.as_py(), "<u8") for x in batch.column(0)]
            yield pa.record_batch({"place": pa.array([int(w[1]) for w in words], pa.int64()), "n_ids": pa.array([int(w[4]) for w in words], pa.int64())})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                for part, found in file.runs():
                    own = [ids.astype("<u4", copy=False) for ids in found]
                    columns = {
                        "key": pa.array(file.keys[part], pa.int64()),
                        "place": pa.array([file.place] * len(own), pa.int64()),
                        "start": pa.array(file.starts[part], pa.int64()),
                        "n_tokens": pa.array(file.lengths[part], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                        "ids": pa.array([x.tobytes() if keep_ids else None for x in own], pa.binary()),
                    }
                    yield pa.record_batch(columns)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    sizes = files.select(F.substring("content", 1, 8 * HEADER_WORDS)).mapInArrow(headers, "place long, n_ids long")
    # Summed within each writing task first, then over the tasks.
    sizes = sizes.withColumn("task", F.shiftright("place", 32))
    tasks = sizes.groupBy("task").agg(F.sum("n_ids").alias("in task"))
    tasks = tasks.select("task", (F.sum("in task").over(Window.orderBy("task")) - F.col("in task")).alias("before task"))
    in_task = F.sum("n_ids").over(Window.partitionBy("task").orderBy("place")) - F.col("n_ids")
    before = sizes.select("task", "place", in_task.alias("in task")).join(tasks, "task").select("place", (F.col("in task") + F.col("before task")).alias("before"))
    found = files.select("content").mapInArrow(documents, "key long, place long, start long, n_tokens long, ids_crc32 long, ids binary")
    out = found.join(before, "place").select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
    return out if keep_ids else out.drop("ids")


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list the documents found there."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, read_vocabulary())
    return read_token_files(spark, path)
