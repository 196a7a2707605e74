"""Counting the tokens of texts under a SentencePiece model, without shuffling words.

No piece of such a model has a space inside or at its end, so a text can be cut
before each run of spaces and the parts counted on their own. The model writes a space as
``▁``, so that character in a text is a space too. Two tiers answer for
a part: a table of frequent parts with their token counts, broadcast once, and a
cache in each worker, filled by the library for parts seen the first time. The
tables only save time; the library decides every count. Nothing is shuffled.

Results: one row per document, repeated rows included; a null or empty text has
0 bytes and 0 tokens. Texts are counted whole. If a model does have a piece with a
space inside, each text is given to the library in one go.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_columns

FREQUENT_PARTS = 30_000
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 1_000
LONGEST_PART = 40
CACHED_PARTS = 400_000
LAST_SPACE = {"": 1}  # a space at the end of a text is a part, and a token, of its own
_SPACED = re.compile("[ ▁]+[^ ▁]*")


def parts_of(text: str) -> list[str]:
    """The text, with the leading space the model adds, cut before each run of spaces.
    A single leading space is left out."""
    if "  " in text or text[0] == " " or text[-1] == " " or "▁" in text:
        return [part[1:] for part in _SPACED.findall(" " + text)]
    return text.split(" ")


class TokenCounter:
    """Counts with a table of ``frequent`` parts and the parts met so far."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.separable = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.frequent, self.cache = frequent or {}, dict(LAST_SPACE)

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.library.encode(texts, num_threads=1)]

    def counts(self, texts: list[str | None]) -> list[int]:
        if not self.separable:
            return self._lengths([text or "" for text in texts])
        frequent, cache, totals = self.frequent, self.cache, []
        for text in texts:
            parts = parts_of(text) if text else []
            sizes = list(map(frequent.get, parts))
            if None in sizes:
                rest = [part for part, size in zip(parts, sizes) if size is None]
                new = list({part for part in rest if part not in cache})
                if len(cache) + len(new) > CACHED_PARTS:
                    cache.clear()
                    cache.update(LAST_SPACE)
                    new = list(set(rest) - LAST_SPACE.keys())
                cache.update(zip(new, self._lengths(new)))
                totals.append(sum(filter(None, sizes)) + sum(map(cache.__getitem__, rest)))
            else:
                totals.append(sum(sizes))
        return totals


@lru_cache(maxsize=1)
def counter_of(model: bytes) -> TokenCounter:
    """The worker process's counter; later tasks find the parts that earlier ones met."""
    return TokenCounter(model)


def frequent_parts(docs: DataFrame, model: bytes, text: str = "text") -> dict[str, int]:
    """Token counts of the commonest parts in the beginnings of about ``SAMPLE_ROWS`` random texts:
    at most ``2 * SAMPLE_ROWS * SAMPLE_CHARS`` characters, however many documents there are.
    The sample decides only which parts are quick to look up; every count is the library's."""
    rows = docs.count()
    if not rows:
        return {}
    sample = docs.select(F.substring(text, 1, SAMPLE_CHARS).alias("text")).sample(min(1.0, SAMPLE_ROWS / rows), seed=1).limit(2 * SAMPLE_ROWS)
    common = Counter(part for row in sample.collect() if row.text for part in parts_of(row.text) if 0 < len(part) <= LONGEST_PART)
    parts = [part for part, _ in common.most_common(FREQUENT_PARTS)]
    return dict(zip(parts, TokenCounter(model)._lengths(parts)))


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    ``model_path`` names a SentencePiece model that the Spark driver can read; tasks
    get it by broadcast.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_parts(docs, model, text)))

    def make():
        model, frequent = shared.value
        counter = counter_of(model)
        counter.frequent = frequent
        return lambda keys, texts: (keys, [len(x.encode()) if x else 0 for x in texts], counter.counts(texts))

    return map_columns(docs, [key, text], make, f"{key} {docs.schema[key].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
