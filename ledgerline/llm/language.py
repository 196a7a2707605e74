"""Telling a text's language by cross-parsing.

For each language a suffix automaton of labelled text knows every string that
occurs in it. A new text is read from left to right and cut into phrases, each the
longest match with the labelled text; the better the language fits, the fewer
phrases are needed. The count, normalised by the text's length and the labelled
text's, estimates the cross entropy, and the language with the least wins.

The automata are kept as one table of transitions, in which a missing
transition already leads to the start of the next phrase. Thousands of text blocks
then step through it together, one character at a time.

No two letters count as one: the commonest are one symbol each, all others are written
as several.

Results: one row per document, repeated rows included. A text that is null or has
no letter is ``und`` with score 0; any other text is NULL with score 0 if nothing was learned. Ties go
to the language first in alphabetical order. Texts are read whole, in blocks of
``BLOCK`` characters, each of which starts a new phrase.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_columns

UNKNOWN = "und"
BLOCK = 512
BLOCKS_AT_ONCE = 4096
SINGLE_SYMBOLS = 200  # the commonest letters; the samples' others take DIGITS symbols each
DIGITS, DIGIT_BITS = 4, 5
NEW_PHRASE = np.uint32(1 << 31)


def learn_samples(docs: DataFrame, learnable: Column, chars: int = 30_000, rows: int = 150, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Labelled text per language: up to ``chars`` characters, from at most ``rows``
    documents chosen by a hash of their id among those where ``learnable`` holds; of each, the first
    ``3 * chars / rows`` characters (600 by default).

    All languages get equally much, unless one has less.
    """
    # Only the learning sample is cut to pieces; texts to be judged are read whole.
    piece = F.substring(text, 1, max(1, chars // rows * 3))
    labelled = docs.where(learnable & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.xxhash64(key).alias("order"), F.col(lang).alias("lang"), piece.alias("piece"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))  # cut to ``rows`` before the shuffle
    samples: dict[str, str] = {}
    for row in sorted(labelled.withColumn("n", rank).where(F.col("n") <= rows).collect(), key=lambda row: (row.lang, row.n)):
        samples[row.lang] = f"{samples.get(row.lang, '')} {row.piece}"
    return {name: sample[:chars] for name, sample in samples.items() if any(map(str.isalpha, sample))}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


class LanguageModel:
    """The automata of all languages in one transition table."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        letters = Counter(char for _, sample in samples for char in sample.lower() if char.isalpha())
        ranked = [char for char, _ in letters.most_common()]
        self.first_digit = min(len(ranked), SINGLE_SYMBOLS) + 2
        self.width = self.first_digit + (1 << DIGIT_BITS)
        # 0: no letter; 1: a letter that no sample has, and so matches none; up to ``first_digit``: a
        # common letter, either case; above: a rare letter, by its rank.
        known = {char: i + 2 for i, char in enumerate(ranked)}
        self.symbol = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                self.symbol[code] = known.get(char.lower(), 1)
        tables, self.starts, self.bits = [], [], []
        offset = 0
        for _, sample in samples:
            symbols = self.symbols_of([sample])[0]
            table = self._table(suffix_automaton(symbols.tolist()), offset)
            tables.append(table.ravel())
            self.starts.append(offset * self.width)
            self.bits.append(np.log2(len(symbols) + 1))
            offset += len(table)
        self.moves = np.concatenate(tables) if tables else np.zeros(0, np.uint32)

    def _table(self, moves: list[dict[int, int]], offset: int) -> np.ndarray:
        """Row 0 has no phrase open; row s + 1 is state s. Entries are the next row's place in the joint table."""
        place = lambda row: (row + offset) * self.width
        fresh = np.full(self.width, place(0), np.uint32)
        for symbol, target in moves[0].items():
            fresh[symbol] = place(target + 1)
        table = np.tile(fresh | NEW_PHRASE, (len(moves) + 1, 1))
        for state, out in enumerate(moves):
            table[state + 1, list(out)] = [place(target + 1) for target in out.values()]
        return table

    def symbols_of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' symbols in one array, runs of non-letters as one, and where each text ends."""
        texts = [text or "" for text in texts]
        symbols = self.symbol[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        rare = symbols >= self.first_digit
        if rare.any():
            count = np.where(rare, DIGITS, 1)
            after = np.cumsum(count)
            place = np.arange(after[-1]) - np.repeat(after - count, count)
            symbols, rare = np.repeat(symbols, count), np.repeat(rare, count)
            digit = (symbols - self.first_digit) >> (place * DIGIT_BITS).astype(np.uint32) & ((1 << DIGIT_BITS) - 1)
            symbols = np.where(rare, self.first_digit + digit, symbols)
            ends = np.append(0, after)[ends]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
        kept_before = np.concatenate(([0], np.cumsum(keep)))
        return symbols[keep], kept_before[ends]

    def phrases(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Phrases needed per language (rows) and text (columns)."""
        starts = np.concatenate(([0], ends[:-1]))
        blocks = -(-(ends - starts) // BLOCK)
        owner = np.repeat(np.arange(len(ends)), blocks)
        first = starts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        size = np.minimum(ends[owner] - first, BLOCK)
        order = np.argsort(-size, kind="stable")
        total = np.zeros((len(self.languages), len(ends)), np.int64)
        for at in range(0, len(order), BLOCKS_AT_ONCE):
            mine = order[at : at + BLOCKS_AT_ONCE]
            begin, length = first[mine], size[mine]
            state = np.repeat(np.array(self.starts, np.uint32)[:, None], len(mine), axis=1)
            count = np.zeros(state.shape, np.uint32)
            live = np.searchsorted(-length, -np.arange(length[0]), side="left")
            for step, n in enumerate(live):
                moved = self.moves[state[:, :n] + symbols[begin[:n] + step]]
                count[:, :n] += moved >> 31
                state[:, :n] = moved & ~NEW_PHRASE
            for row, found in zip(total, count):
                row += np.bincount(owner[mine], found, len(ends)).astype(np.int64)
        return total

    def judge(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score: how much fewer phrases it needs than the runner-up."""
        symbols, ends = self.symbols_of(texts)
        letters = np.diff(np.concatenate(([0], np.concatenate(([0], np.cumsum(symbols > 0)))[ends])))
        if not self.languages:
            return [None if n else UNKNOWN for n in letters], [0.0] * len(texts)
        entropy = self.phrases(symbols, ends) * np.array(self.bits)[:, None]
        best = entropy.argmin(axis=0)
        least = entropy.min(axis=0)
        others = np.sort(entropy, axis=0)[1] if len(self.languages) > 1 else np.full(len(texts), np.inf)
        score = np.where(letters > 0, 1 - least / np.maximum(others, 1e-9), 0.0)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best, letters)]
        return names, np.clip(score, 0, 1).tolist()


@lru_cache(maxsize=2)
def model_of(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """The model of these samples, built once in each worker process."""
    return LanguageModel(samples)


def identify_language(docs: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    def make():
        model = model_of(shared.value)
        return lambda keys, texts: (keys, *model.judge(texts))

    return map_columns(docs, [key, text], make, f"{key} {docs.schema[key].dataType.simpleString()}, lang_pred string, score double")
