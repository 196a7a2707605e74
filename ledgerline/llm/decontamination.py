"""Finding benchmark items in documents, also when up to a fifth of their words were changed.

A random walk embeds a run of words: at each step it writes down the word it stands on and goes on
to the next one or stays, as a bit of the word's hash for this step decides. After an inserted, lost or
replaced word two walks soon fall into step again, so runs that differ by few edits agree in many
steps. Items are sought by such walks over windows of their size: a few steps, drawn at random, make
a key; there are many draws, so that an item with a fifth of its words edited shares a key with
its place in a document in well over 9 of 10 cases, and an unchanged one always. Where keys meet, the walks are compared
in all drawn steps, and then the exact edit distance is taken.

Results: one row per document and item found there, with the fewest edits found and a
place that has them; none for clean documents. Null and empty texts and items match
nothing. Items of fewer than ``MIN_EDITED_WORDS`` words must stand there unchanged. Words
are compared without ASCII case and punctuation. In scripts written without spaces each
character is a word. Repeated rows each give their own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_columns
from ledgerline.llm.shingles import WHITE_SPACE, folding, hashed_words, mixed

MIN_EDITED_WORDS = 8
SIMILARITY = 0.8
# Items from so many words on: window length in words, and distance between windows in a document. An
# item is longer than a window by at least that distance less one, so one of them starts at an indexed word.
WINDOWS = [(8, 7, 2), (15, 12, 4), (20, 16, 4), (40, 32, 8), (64, 40, 8), *((96 << i, 56 << i, 8 << i) for i in range(24))]
WALKS, DRAWS, DRAWN_STEPS = 4, 6, 3
STEPS_PER_WORD = 1.7
LEAST_AGREEMENT = 0.2  # of the steps seen on telling words
TELLING_STEPS = 2
COMMON_SHARE = 0.02  # a word in more of the items than this tells little
ITEM_CHARS_AT_ONCE = 2_000_000
_PLAIN_WORDS = folding(WHITE_SPACE + bytes(c for c in range(33, 127) if not chr(c).isalnum()))
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters, or else full-width punctuation.
_UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])|[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")


def spaced(text: str | None) -> str | None:
    """``text`` with spaces around each character of a script that is written without them."""
    return text if not text or text.isascii() else _UNSPACED.sub(r" \1 ", text)


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A key of the run of ``length`` words from each place on."""
    keys = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for k in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(keys)]
    return mixed(keys)


def fewest_edits(item: list[int], words: list[int]) -> tuple[int, int]:
    """The least edit distance between ``item`` and any run of ``words``, and that run's
    end. All of a column's differences are kept in the bits of two integers."""
    size = len(item)
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, edits, best = full, 0, size, (size, 0)
    for place, word in enumerate(words, 1):
        equal = where.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = (down | ~(across | up)) & full, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = (less | ~((equal | down) | more)) & full, more & (equal | down)
        if edits < best[0]:
            best = edits, place
    return best


class Walks:
    """One family of random walks over windows of ``length`` words, with the steps drawn for its keys."""

    def __init__(self, length: int, number: int):
        random = np.random.default_rng([length, number])
        self.steps = int(length * STEPS_PER_WORD)
        self.draws = np.array([np.sort(random.choice(self.steps, DRAWN_STEPS, replace=False)) for _ in range(DRAWS)])
        self.seen = np.unique(self.draws)
        self.rows = np.searchsorted(self.seen, self.draws)
        self.seeds = random.integers(1, 1 << 63, self.steps // 64 + 1, dtype=np.uint64)
        self.salts = random.integers(1, 1 << 63, DRAWS, dtype=np.uint64)

    def embed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The words that walks from ``starts`` stand on in the seen steps (rows). ``words`` must go on
        for as many words as there are steps."""
        at, found = starts.copy(), np.empty((len(self.seen), len(starts)), np.uint64)
        row = 0
        for step in range(self.seen[-1] + 1):
            if step % 64 == 0:
                bits = mixed(words ^ self.seeds[step // 64])
            if step == self.seen[row]:
                found[row] = words[at]
                row += 1
            at += (bits[at] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
        return found

    def keys(self, found: np.ndarray) -> np.ndarray:
        """A key per draw (rows) and walk."""
        keys = np.repeat(self.salts[:, None], found.shape[1], axis=1)
        for k in range(DRAWN_STEPS):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + found[self.rows[:, k]]
        return mixed(keys)


class KeyTable:
    """Keys with the entry that each belongs to."""

    def __init__(self, keys: np.ndarray, entries: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.entries = keys[order], entries[order]
        self.shift = np.uint64(64 - max(16, (len(keys) * 16).bit_length()))
        self.maybe = np.zeros(1 << int(64 - self.shift), bool)
        self.maybe[self.keys >> self.shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``keys``, entry) of every match."""
        places = np.flatnonzero(self.maybe[keys >> self.shift])
        low, high = (np.searchsorted(self.keys, keys[places], side) for side in ("left", "right"))
        count = high - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(places, count), self.entries[np.repeat(low, count) + within]


class ItemIndex:
    """The items' walks and keys, and the search for the items in texts."""

    def __init__(self, items: list[tuple[object, str]]):
        self.names, self.items = [], []
        for first, words, limits in hashed_words([spaced(text) for _, text in items], _PLAIN_WORDS):
            for i, (a, b) in enumerate(zip(limits[:-1], limits[1:]), first):
                if a < b:
                    self.names.append(items[i][0])
                    self.items.append(words[a:b].copy())
        sizes = np.array([len(item) for item in self.items], np.int64)
        self.allowed = np.where(sizes >= MIN_EDITED_WORDS, (sizes * (1 - SIMILARITY) + 1e-9).astype(np.int64), 0)
        self.exact = []  # (length, keys) of the short items
        for size in range(1, MIN_EDITED_WORDS):
            if len(mine := np.flatnonzero(sizes == size)):
                self.exact.append((size, KeyTable(np.array([run_keys(self.items[i], size)[0] for i in mine]), mine)))
        counted, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, self.items)]), return_counts=True)
        common = counted[times > max(2, COMMON_SHARE * len(self.items))]
        self.walks = []  # (distance between windows, walks, keys, what the walks saw, where it tells, item and offset of each entry)
        for (least, length, apart), (more, *_) in zip(WINDOWS, WINDOWS[1:]):
            mine = np.flatnonzero((sizes >= least) & (sizes < more))
            if not len(mine):
                continue
            offsets = [np.arange(sizes[i] - length + 1) for i in mine]
            item, offset = np.repeat(mine, [len(x) for x in offsets]), np.concatenate(offsets)
            begin = np.cumsum(sizes[mine]) - sizes[mine]
            joined = np.concatenate([*(self.items[i] for i in mine), np.zeros(2 * length, np.uint64)])
            starts = np.repeat(begin, [len(x) for x in offsets]) + offset
            for number in range(WALKS):
                walks = Walks(length, number)
                seen = walks.embed(joined, starts)
                telling = ~np.isin(seen, common)
                # Keys of common words meet everywhere; only a walk that has no others keeps them.
                useful = telling[walks.rows].sum(axis=1) >= TELLING_STEPS
                useful |= ~useful.any(axis=0)
                draw, entry = np.nonzero(useful)
                self.walks.append((apart, walks, KeyTable(walks.keys(seen)[draw, entry], entry), seen, telling, item, offset))
        self.known = [frozenset(item.tolist()) for item in self.items]

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """(item, place in ``words`` where it would begin) wherever walks or short items meet."""
        found = [np.zeros((0, 2), np.int64)]
        for size, table in self.exact:
            places, items = table.find(run_keys(words, size))
            found.append(np.stack([items, places], axis=1))
        padded = np.concatenate([words, np.zeros(max((walks.steps + 1 for _, walks, *_ in self.walks), default=0), np.uint64)])
        for apart, walks, table, seen, telling, item, offset in self.walks:
            starts = np.arange(0, len(words), apart)
            here = walks.embed(padded, starts)
            places, entries = table.find(walks.keys(here).ravel())
            both = np.unique(places % len(starts) * len(item) + entries) if len(starts) else places
            windows, entries = both // len(item), both % len(item)
            told = telling[:, entries]
            alike = ((here[:, windows] == seen[:, entries]) & told).sum(axis=0) >= LEAST_AGREEMENT * told.sum(axis=0)
            windows, entries = windows[alike], entries[alike]
            found.append(np.stack([item[entries], starts[windows] - offset[entries]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, int]]:
        """(text number, item, edits, last word's number) for each item in each text."""
        for first, words, limits in hashed_words([spaced(text) for text in texts], _PLAIN_WORDS):
            best: dict[tuple[int, int], tuple[int, int]] = {}
            hits = self._hits(words)
            middles = hits[:, 1] + np.array([len(self.items[i]) // 2 for i in hits[:, 0]], np.int64)
            owners = np.searchsorted(limits, np.clip(middles, 0, max(0, len(words) - 1)), "right") - 1
            for (number, begin), text in zip(hits.tolist(), owners.tolist()):
                item, known, allowed = self.items[number], self.known[number], int(self.allowed[number])
                least = best.get((text, number), (allowed + 1, 0))
                if least[0] == 0:
                    continue
                # Edits before the window may have moved the item's begin, those after it its end.
                a, b = max(begin - 2 * allowed, int(limits[text])), min(begin + len(item) + 2 * allowed, int(limits[text + 1]))
                around = words[a:b].tolist()
                if sum(map(known.__contains__, around)) < len(item) - allowed:
                    continue
                edits, end = fewest_edits(item.tolist(), around)
                if (edits, a + end - int(limits[text])) < least:
                    best[text, number] = edits, a + end - int(limits[text])
            for (text, number), (edits, end) in best.items():
                yield first + text, self.names[number], edits, end


def item_blocks(items: DataFrame, item_key: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of bounded size, at least one block."""
    block, size = [], 0
    for row in items.where(F.col(text).isNotNull()).select(item_key, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= ITEM_CHARS_AT_ONCE:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key``, ``item_key``, ``edits`` (in words) and ``last_word`` (counted from 1)
    for every item found in a document. Items are sought block by block."""
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    schema = f"{key} {kinds[0]}, {item_key} {kinds[1]}, edits bigint, last_word bigint"
    found = None
    for block in item_blocks(items, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            index = ItemIndex(shared.value)

            def step(keys, texts):
                rows = [(keys[i], *rest) for i, *rest in index.search(texts)]
                return list(zip(*rows)) if rows else [[]] * 4

            return step

        part = map_columns(docs, [key, text], make, schema)
        found = part if found is None else found.union(part)
    return found

