"""Byte-level BPE ids for many texts at once, inside Spark tasks.

A single space between two other characters always starts a new word for the
tokenizer, so texts are cut there, each distinct word is encoded once, and the
ids of all texts are put together with array operations.  Texts with other
white space next to a space, or with a special token, are encoded whole.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How the vocabulary splits text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_WHOLE = r"^ | $| [\s\x0B\pZ\x{85}\x1C-\x1F]|[\s\x0B\pZ\x{85}\x1C-\x1F] |<\|endoftext\|>"

SLICE_BYTES = 4 << 20
CACHED_WORDS = 400_000


class WordEncoder:
    """Encodes texts with the vocabulary in ``ranks``, remembering the ids of words seen before."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids, self._starts, self._lengths = array("I"), array("q"), array("q")

    def _codes(self, words: list[str]) -> np.ndarray:
        index, ids, encode = self._index, self._ids, self._encoding.encode_ordinary
        codes = np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            code = index.get(word)
            if code is None:
                code = index[word] = len(self._starts)
                found = encode(word)
                self._starts.append(len(ids))
                self._lengths.append(len(found))
                ids.extend(found)
            codes[i] = code
        return codes

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._index) > CACHED_WORDS:
            self._forget()
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        words = pc.dictionary_encode(lists.flatten())
        codes = self._codes([" " + w for w in words.dictionary.to_pylist()])[words.indices.to_numpy(zero_copy_only=False)]
        first = pc.dictionary_encode(lists.flatten().take(pa.array(offsets[:-1])))
        codes[offsets[:-1]] = self._codes(first.dictionary.to_pylist())[first.indices.to_numpy(zero_copy_only=False)]
        lengths = np.array(self._lengths)[codes]
        ends = np.cumsum(lengths)
        at = np.repeat(np.array(self._starts)[codes] - ends + lengths, lengths)
        at += np.arange(len(at))
        ids = np.array(self._ids, dtype=np.uint32)[at]
        return np.split(ids, ends[offsets[1:-1] - 1])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit numbers; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        slices = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        for lo, hi in zip(cuts, cuts[1:]):
            part = texts.slice(lo, hi - lo)
            whole = pc.match_substring_regex(part, _WHOLE)
            plain = part.filter(pc.invert(whole))
            encoded = iter(self._encode_words(plain) if len(plain) else ())
            for i, is_whole in enumerate(whole.to_pylist()):
                if is_whole:
                    yield np.array(self._encoding.encode(part[i].as_py(), allowed_special="all"), dtype=np.uint32)
                else:
                    yield next(encoded)


@lru_cache(maxsize=1)
def word_encoder(ranks: bytes) -> WordEncoder:
    return WordEncoder(ranks)
