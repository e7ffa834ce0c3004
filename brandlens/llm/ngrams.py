"""Hashed n-grams of many texts at once, as array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_RNG = np.random.default_rng(7)
_LETTERS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in known or len(known[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base][:n]


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text with A-Z in lower case; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield _LOWER[data[start:end]]


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) <= 4)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text; words are runs of bytes other than space and \\t to \\r."""
    found, at = [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and not _is_space(data[end - 1 : end])[0]:  # up to the end of a word
            after = np.flatnonzero(_is_space(data[end : end + CHUNK_BYTES]))
            end = end + int(after[0]) + 1 if len(after) else min(end + CHUNK_BYTES, len(data))
        part = data[at:end]
        edges = np.diff(_is_space(part).astype(np.int8), prepend=1, append=1)
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * _powers(_BASE, len(part)), out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(part))[starts]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(data: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    hashes = word_hashes(data)
    width = min(words, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mix(total + hashes[i : i + n]) * np.uint64(_BASE)
    return np.unique(total)


def mark_ngrams(row: np.ndarray, data: np.ndarray, lengths: tuple[int, ...]) -> None:
    """Set ``row`` to 1 at the hash of every n-gram of bytes with one of ``lengths``; the size of ``row`` is a power of two."""
    shift = np.uint32(32 - (len(row).bit_length() - 1))
    for at in range(0, len(data), CHUNK_BYTES):
        part = data[at : at + CHUNK_BYTES + max(lengths) - 1].astype(np.uint32)
        grams = part + np.uint32(1)
        for n in range(1, max(lengths) + 1):
            if n > 1:
                grams = grams[:-1] * np.uint32(257) + part[n - 1 :] + np.uint32(1)
            if n in lengths and len(grams):
                row[(grams * np.uint32(0x9E3779B1)) >> shift] = 1
