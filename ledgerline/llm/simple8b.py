"""Simple-8b: word-aligned packing of integers, vectorised over blocks.

A 64-bit word holds a 4-bit selector and a 60-bit payload of as many ids as fit at
the selector's width, the first id in the lowest bits. Selector 0 is the escape: its
payload is a place in a list of raw 64-bit ids, for those over 60 bits. Words never
cross a block of ``BLOCK`` ids, and each block's first word is listed, so blocks are
packed and unpacked side by side, and any of them on its own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Ids per word and bits per id of selectors 1 to 14.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([1] + [count for count, _ in PACKINGS], np.int64)
_LONGEST = PACKINGS[0][0]


def _first_wide_enough(ids: np.ndarray, largest: int) -> np.ndarray:
    """The first selector that is wide enough for each id (15: none)."""
    first = np.ones(ids.shape, np.uint8)
    for _, width in PACKINGS:
        if largest >> width:
            first += ids >= ids.dtype.type(1 << width)
    return first


_NARROWEST = _first_wide_enough(np.arange(1 << 16, dtype=np.uint32), (1 << 16) - 1)


def _selectors(narrowest: np.ndarray) -> np.ndarray:
    """For every place, the selector that packs most of the ids from there on.
    ``narrowest`` has the first selector wide enough for each id (15: none)."""
    highest, reach = {1: narrowest}, 1
    while reach * 2 <= _LONGEST:
        wider = highest[reach].copy()
        np.maximum(wider[:, :-reach], highest[reach][:, reach:], out=wider[:, :-reach])
        reach *= 2
        highest[reach] = wider
    chosen = np.zeros_like(narrowest)
    for selector in range(len(PACKINGS), 0, -1):  # later ones pack more and win
        count = PACKINGS[selector - 1][0]
        reach = 1 << (count.bit_length() - 1)
        most = highest[reach].copy()
        rest = count - reach
        if rest:
            np.maximum(most[:, :-rest], highest[reach][:, rest:], out=most[:, :-rest])
        chosen[most <= selector] = selector
    return chosen


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, each block's first word, raw ids of the escapes), all unsigned."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((n_blocks, BLOCK + _LONGEST), ids.dtype)
    full = np.zeros(n_blocks * BLOCK, ids.dtype)
    full[: len(ids)] = ids
    padded[:, :BLOCK] = full.reshape(n_blocks, BLOCK)
    largest = int(ids.max()) if len(ids) else 0
    if largest < 1 << 16:
        narrowest = _NARROWEST[padded.astype(np.uint16)]
    else:
        narrowest = _first_wide_enough(padded, largest)
    chosen = _selectors(narrowest)
    # All blocks walk from word to word together.
    starts = np.zeros(padded.shape, bool)
    block, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    end = np.full(n_blocks, BLOCK)
    if n_blocks:
        end[-1] = len(ids) - (n_blocks - 1) * BLOCK
    while len(block):
        starts[block, at] = True
        at = at + _COUNTS[chosen[block, at]]
        on = at < end[block]
        block, at = block[on], at[on]
    place = np.flatnonzero(starts)
    selector, values = chosen.ravel()[place], padded.ravel()
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(PACKINGS, 1):
        mine = np.flatnonzero(selector == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= values[place[mine] + k].astype(np.uint64) << np.uint64(k * width)
    escaped = np.flatnonzero(selector == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    per_block = np.bincount(place // padded.shape[1], minlength=n_blocks)
    return words, (np.cumsum(per_block) - per_block).astype(np.uint32), values[place[escaped]]


def unpack(words: np.ndarray, block_starts: np.ndarray, raw: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` got. For a run of blocks alone, give its words, its
    starts less the first one, and its number of ids."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(_COUNTS[selector])))
    block = np.repeat(np.arange(len(block_starts)), np.diff(np.append(block_starts.astype(np.int64), len(words))))
    width = BLOCK + _LONGEST
    place = before[:-1] - before[block_starts.astype(np.int64)][block] + block * width
    out = np.zeros(len(block_starts) * width, np.uint64)
    for s, (count, bits) in enumerate(PACKINGS, 1):
        mine = np.flatnonzero(selector == s)
        low, mask = words[mine], np.uint64((1 << bits) - 1)
        for k in range(count if len(mine) else 0):
            out[place[mine] + k] = (low >> np.uint64(k * bits)) & mask
    escaped = np.flatnonzero(selector == 0)
    out[place[escaped]] = raw[words[escaped].astype(np.int64)]
    return out.reshape(-1, width)[:, :BLOCK].ravel()[:n_ids]
