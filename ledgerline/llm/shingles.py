"""Words and word shingles of many texts as 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
_BASE = 0xD1342543DE82EF95
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def folding(separators: bytes) -> np.ndarray:
    """A table of bytes: 0 for ``separators``, A-Z as a-z, one more than the byte else."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\r\x0b\x0c"
BY_SPACE = folding(WHITE_SPACE)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all their bits stirred."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hashed_words(texts: list[str | None], fold: np.ndarray = BY_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of whole texts: (first text's number, hashes of all their words, places
    where each text's words begin, and the end)."""
    at = 0
    while at < len(texts):
        some, size, first = [], 0, at
        while at < len(texts) and (not some or size + len(texts[at] or "") <= CHUNK_BYTES):
            some.append((texts[at] or "").encode() + b"\n")
            size += len(some[-1])
            at += 1
        symbols = fold[np.frombuffer(b"\n" + b"".join(some), np.uint8)]
        inside = symbols > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])  # texts begin and end outside words
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        room = 1 << max(21, len(symbols).bit_length())
        powers = _powers(room)
        # A word's polynomial, moved to the same power wherever the word stands.
        sums = np.cumsum(symbols * powers[: len(symbols)])
        values = mixed((sums[ends - 1] - sums[starts - 1]) * powers[room - 1 - starts])
        limits = np.cumsum([1] + [len(x) for x in some])
        yield first, values, np.searchsorted(starts, limits)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct five-word runs.

    Words are split at ASCII white space and A-Z counts as a-z. A text of fewer words
    is one run; one without words has none.
    """
    sets = []
    for _, words, limits in hashed_words(texts):
        runs = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs *= _FACTOR
            runs[: max(0, len(words) - k)] += words[k:]
        runs = mixed(runs)
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(runs[a : b - SHINGLE_WORDS + 1])
                sets.append(found[np.append(True, found[1:] != found[:-1])])
            elif b > a:
                value = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    value = mixed(value * _FACTOR + word)
                sets.append(value)
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets
