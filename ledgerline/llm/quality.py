"""Judging a document by which of its lines are content.

Every line with a word is described by a few figures (length, symbols, capitals,
repeats and so on). A linear-chain conditional random field, fitted here to labelled
documents, scores the label sequences content/boilerplate of a whole text, and
Viterbi decoding picks the best. A document stays if enough of its characters lie
in content lines. A plain base rule comes first: very short texts and texts that
keep repeating themselves go.

Results: one row per document, repeated rows included. A null or empty text has no
words, fails the base rule and goes. Texts are read whole, however long. If there are
no labelled rows of both kinds to learn from, all lines are content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_columns

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2_000
TRAINING_LINES = 40
_SYMBOLS = b"#*$%&|<>"
_MARKS = bytes(set(range(33, 127)) - set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,;:'\"()-?"))
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACES = b" \t\n\r\x0b\x0c"
_LEGAL = (b"licens", b"copyright", b"all rights reserved", b"cookie", b"http", b"terms of use")


def line_figures(line: bytes, words: list[bytes], repeated: bool) -> list[float]:
    """What the model knows about a line, each figure between 0 and 1."""
    n, size = len(words), len(line)
    lower = line.lower()
    return [
        1.0,
        min(n, 40) / 40,
        float(n < 4),
        min(1.0, 4 * (size - len(line.translate(None, _MARKS))) / size),
        (size - len(line.translate(None, _CAPITALS))) / size,
        (size - len(line.translate(None, b"0123456789"))) / size,
        1 - len(set(words)) / n,
        float(line.rstrip(_SPACES)[-1:] in (b".", b"!", b"?", b'"')),
        float(repeated),
        min(20.0, size / n) / 20,
        float(any(term in lower for term in _LEGAL)),
    ]


@dataclass(frozen=True)
class LineModel:
    """A two-label chain: ``weights`` score boilerplate against content for a line,
    ``moves[a][b]`` scores label b after label a (0 content, 1 boilerplate)."""

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, figures: list[list[float]]) -> list[int]:
        """The most probable label sequence (Viterbi)."""
        scores = (np.array(figures) @ np.array(self.weights)).tolist()
        (stay0, to1), (to0, stay1) = self.moves
        back, zero, one = [], 0.0, scores[0]
        for score in scores[1:]:
            from0, from1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
            zero, one = (one + to0 if from0 else zero + stay0), score + (one + stay1 if from1 else zero + to1)
            back.append((from0, from1))
        label = int(one > zero)
        labels = [label]
        for pair in reversed(back):
            label = int(pair[label])
            labels.append(label)
        return labels[::-1]


ALL_CONTENT = LineModel((-1.0,) + (0.0,) * 10, ((0.0, 0.0), (0.0, 0.0)))


def fit_line_model(chains: list[tuple[np.ndarray, np.ndarray]], rounds: int = 300, rate: float = 0.1) -> LineModel:
    """Maximum-likelihood weights for (figures, labels) chains, by gradient steps (Adam)."""
    length, width = max(len(y) for _, y in chains), chains[0][0].shape[1]
    x, y, on = np.zeros((len(chains), length, width)), np.zeros((len(chains), length), int), np.zeros((len(chains), length), bool)
    for i, (figures, labels) in enumerate(chains):
        x[i, : len(labels)], y[i, : len(labels)], on[i, : len(labels)] = figures, labels, True
    pair_on = on[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pair_on).sum() for b in (0, 1)] for a in (0, 1)])
    values = np.zeros(width + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros(x.shape[:2]), x @ values[:width]], axis=2)
        moves = values[width:].reshape(2, 2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            reached = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            forward[:, t] = np.where(on[:, t, None], reached, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            ahead = np.logaddexp.reduce(moves + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(on[:, t + 1, None], ahead, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * on
        pairs = np.exp(forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :] - total[:, None, None, None]) * pair_on[:, :, None, None]
        slope = np.concatenate([np.einsum("ct,ctf->f", y * on - chance, x), (seen - pairs.sum(axis=(0, 1))).ravel()]) / on.sum() - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(tuple(values[:width]), tuple(map(tuple, values[width:].reshape(2, 2).tolist())))


def repeated_words(words: list[bytes]) -> int:
    """Words inside ``WINDOW``-word windows that the text has more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    hashed = ids[:n].copy()
    for k in range(1, WINDOW):
        hashed *= np.uint64(0x9E3779B97F4A7C15)
        hashed += ids[k : k + n]
    ordered = np.sort(hashed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    places = np.flatnonzero(np.isin(hashed, twice)).tolist()
    windows = [ids[at : at + WINDOW].tobytes() for at in places]  # equal hashes are checked
    often, inside = Counter(windows), np.zeros(len(words) + 1, int)
    for at, window in zip(places, windows):
        if often[window] > 1:
            inside[at] += 1
            inside[at + WINDOW] -= 1
    return int((np.cumsum(inside) > 0).sum())


def lines_of(text: str) -> tuple[list[list[float]], list[int], int]:
    """Figures and sizes of the lines with a word, and how many equal an earlier line."""
    figures, sizes, seen = [], [], set()
    for line in text.encode().split(b"\n"):
        if words := line.split():
            figures.append(line_figures(line, words, line in seen))
            sizes.append(len(line))
            seen.add(line)
    return figures, sizes, len(figures) - len(seen)


def learn_lines(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality") -> LineModel:
    """A model fitted to at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash
    of their ids, with up to ``TRAINING_LINES`` lines each. Lines take their document's label
    (``good`` = 1: content). Two documents make a chain, so that labels change within chains."""
    known = labels.where(F.col(good).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(good).alias("good"))
    chosen = {row.id: int(row.good != 1) for row in known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS).collect()}
    if len(set(chosen.values())) < 2:
        return ALL_CONTENT

    def make():
        return lambda keys, texts: (keys, [lines_of(x or "")[0][:TRAINING_LINES] for x in texts])

    kind = docs.schema[key].dataType.simpleString()
    rows = map_columns(docs.where(F.col(key).isin(list(chosen))), [key, text], make, f"id {kind}, figures array<array<double>>").where("size(figures) > 0")
    singles = [(np.array(row.figures), np.full(len(row.figures), chosen[row.id])) for row in sorted(rows.collect())]
    if len({int(y[0]) for _, y in singles}) < 2:
        return ALL_CONTENT
    order = np.random.default_rng(0).permutation(len(singles)).tolist()
    pairs = zip(order[::2], order[1::2])
    return fit_line_model([tuple(map(np.concatenate, zip(singles[a], singles[b]))) for a, b in pairs])


def judge_quality(docs: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``key``, counts of words, characters in words, symbols,
    repeated lines and words in repeated windows, ``base_failed``, ``kept``, ``content_share``
    and ``line_labels`` (a C or B for each line with a word)."""

    def judge(text: str | None) -> tuple:
        text = text or ""
        raw = text.encode()
        words = raw.split()
        n, repeats = len(words), repeated_words(words)
        figures, sizes, copies = lines_of(text)
        labels = model.decode(figures) if figures else []
        share = sum(size for size, label in zip(sizes, labels) if not label) / max(1, sum(sizes))
        failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
        spaces = len(raw) - len(raw.translate(None, _SPACES))
        symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
        named = "".join("CB"[label] for label in labels)
        return n, len(text) - spaces, symbols, copies, repeats, failed, not failed and share >= MIN_CONTENT_SHARE, share, named

    def make():
        return lambda keys, texts: (keys, *zip(*map(judge, texts))) if keys else [[]] * 10

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return map_columns(docs, [key, text], make, f"{key} {kind}, {counts}, base_failed boolean, kept boolean, content_share double, line_labels string")
