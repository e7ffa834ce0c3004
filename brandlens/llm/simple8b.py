"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word, its selector, say how many numbers the other 60
bits hold, all in fields of one width.  A word takes as many of the next
numbers as fit and is always full, so it can be read without its neighbours.
A number of more than 60 bits takes an escape word with its low 60 bits; its
high bits follow as the next number.
"""

from __future__ import annotations

import numpy as np

# How many numbers a word holds, by selector; each gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
BITS_AT_ONCE = 1 << 16
_STEPS = np.ones(16, np.int64)
_STEPS[: len(COUNTS)] = COUNTS
_PAYLOAD = np.uint64((1 << 60) - 1)
_FIELDS = {selector: (count, np.arange(count, dtype=np.uint64) * np.uint64(60 // count)) for selector, count in enumerate((*COUNTS, 1, 1))}


def _bits(values: np.ndarray) -> np.ndarray:
    bits = np.empty(len(values), np.int8)
    for at in range(0, len(values), BITS_AT_ONCE):
        bits[at : at + BITS_AT_ONCE] = np.frexp(values[at : at + BITS_AT_ONCE].astype(np.float64))[1]
    return bits


def encode(values: np.ndarray, block: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The words (unsigned, 64 bits) that hold ``values`` (unsigned, up to 64 bits).

    No word crosses from one ``block`` of values to the next.  Also returns the
    number of the first word of each block.
    """
    values = values.astype(np.uint64)
    starts = np.arange(0, len(values), block or max(1, len(values)))
    bits = _bits(values)
    big = bits > 60
    if big.any():
        extra = np.cumsum(big)
        starts += extra[starts] - big[starts]
        values = np.repeat(values, 1 + big)
        low = np.flatnonzero(big) + np.arange(extra[-1])
        values[low + 1] >>= np.uint64(60)
        values[low] &= _PAYLOAD
        bits = _bits(values)
        bits[low] = 61
    n = len(values)
    stops = np.append(starts[1:], n)[: len(starts)]
    at = np.arange(n, dtype=np.int32)
    room = np.repeat(stops.astype(np.int32), stops - starts) - at
    selectors = np.full(n, ESCAPE, np.int8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[selector]
        # Whether the next numbers, as many as the selector takes, fit into its fields.
        fits, known = bits <= 60 // count, 1
        while known < count:
            step = min(known, count - known)
            fits[:-step] &= fits[step:]
            fits[-step:] = False
            known += step
        fits &= room >= count
        if count > 1 and not fits.any():
            break  # more numbers in narrower fields fit nowhere either
        np.putmask(selectors, fits, selector)
    # Word by word, in all blocks at once.
    steps, is_first = _STEPS[selectors], np.zeros(n, bool)
    here, end = starts, stops
    while len(here):
        is_first[here] = True
        here = here + steps[here]
        here, end = here[here < end], end[here < end]
    firsts = np.flatnonzero(is_first)
    selectors = selectors[firsts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        count, shifts = _FIELDS[selector]
        own = np.flatnonzero(selectors == selector)
        at, packed = firsts[own], words[own]
        for i in range(count):
            packed |= values[at + i] << shifts[i]
        words[own] = packed
    return words, np.searchsorted(firsts, starts)


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers in ``words``, which may be any run of whole blocks that ``encode`` made."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_STEPS[selectors])
    values = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        count, shifts = _FIELDS[selector]
        own = selectors == selector
        mask = np.uint64((1 << (60 // count)) - 1)
        values[(ends[own] - count)[:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & mask
    low = ends[selectors == ESCAPE] - 1
    if len(low):
        values[low] |= values[low + 1] << np.uint64(60)
        values = np.delete(values, low + 1)
    return values
