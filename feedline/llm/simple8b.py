"""Simple-8b: ids packed into 64-bit words, decoded a whole block at a time.

The top four bits of a word select how many ids share its other 60 bits
evenly. Selector 0 marks an id too large for them: its word holds an index
into the block's list of escaped ids.
"""

from __future__ import annotations

import numpy as np

#: Ids in a word, by selector.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
_ESCAPE = 0
_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, the selector of most ids that fit from there on."""
    narrowest = np.zeros(len(ids), np.uint8)  # the last selector with room for each id
    for count in COUNTS[1:]:
        fits = ids < np.uint64(1 << 60 // int(count))
        if not fits.any():
            break
        narrowest += fits
    best = np.minimum(narrowest, 1)
    run, size = narrowest, 1  # the least of each `size` neighbours
    for selector in range(2, len(COUNTS)):
        while size < COUNTS[selector]:
            run = np.minimum(run[:-1], narrowest[size:])
            size += 1
        fits = run >= selector
        if not fits.any():
            break
        best[: len(run)] += fits  # what fits here fits all selectors before
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escaped ids) of unsigned 64-bit ids."""
    ids = np.asarray(ids, np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    selectors = _selectors(ids)
    steps = COUNTS.astype(np.uint8)[selectors].tobytes()
    starts, at, end = [], 0, len(steps)
    while at < end:
        starts.append(at)
        at += steps[at]
    first = np.array(starts)
    chosen = selectors[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        if selector == _ESCAPE:
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        count = int(COUNTS[selector])
        for i in range(count):
            words[mine] |= ids[first[mine] + i] << np.uint64(60 // count * i)
    return words, ids[first[chosen == _ESCAPE]]


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids again: each selector's words are decoded together."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    first = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        payload = words[mine] & _PAYLOAD
        if selector == _ESCAPE:
            ids[first[mine]] = escaped[payload.astype(np.int64)]
            continue
        count = int(COUNTS[selector])
        width = 60 // count
        for i in range(count):
            ids[first[mine] + i] = payload >> np.uint64(width * i) & np.uint64((1 << width) - 1)
    return ids
