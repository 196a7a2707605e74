"""Operators that look at one text at a time, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import quality
from ledgerline.llm.html_text import extract_text, visible_text
from ledgerline.llm.language import UNKNOWN, LanguageModel, identify_language, learn_samples, suffix_automaton
from ledgerline.llm.quality import ALL_CONTENT, fit_line_model, judge_quality
from ledgerline.llm.secret_scan import BASE58, BASE62, SecretScanner, scan_secrets
from ledgerline.llm.simple8b import BLOCK, pack, unpack
from ledgerline.llm.token_counts import TokenCounter, count_tokens
from ledgerline.llm.token_file import read_token_file, write_token_file
from ledgerline.session import new_table_path

ODD_TEXTS = ["", " ", "  two  spaces ", "a<|endoftext|>b <|startoftext|> c", "it's ΑΣ İstanbul ΣΑΣ. x\ty z", "\n\n x", "漢字 é é x", "<s> </s> ▁a ▁", "Word, WORD. word!"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_documents(spark):
    return spark.createDataFrame([(i, x) for i, x in enumerate([*ODD_TEXTS, None])], "doc_id long, text string")


# Quality


def plain_repeats(words: list[str]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)})


def test_repeated_windows_match_a_plain_count():
    pick = random.Random(1)
    for _ in range(60):
        words = [pick.choice("ab") for _ in range(pick.randrange(60))]
        assert quality.repeated_words([word.encode() for word in words]) == plain_repeats(words)


def test_quality_counts(spark, documents):
    rows = {row.doc_id: row for row in judge_quality(documents, ALL_CONTENT).collect()}
    assert len(rows) == 9
    assert (rows[8].n_words, rows[8].word_chars, rows[8].base_failed, rows[8].kept) == (2, 8, True, False)
    assert rows[4].n_words == rows[5].n_words == rows[6].n_words == 0 and rows[4].base_failed
    assert rows[1].kept and rows[1].n_words == 80
    lines = spark.createDataFrame([(1, "a # b\na # b\n\n\n<c>\na # b ")], "doc_id long, text string")
    row = judge_quality(lines, ALL_CONTENT).first()
    assert (row.n_dup_lines, row.n_symbols, row.line_labels) == (1, 5, "CCCC")


def test_decoding_finds_the_best_sequence():
    pick = np.random.default_rng(2)
    for _ in range(30):
        model = quality.LineModel(tuple(pick.normal(size=3)), tuple(map(tuple, pick.normal(size=(2, 2)))))
        figures = pick.normal(size=(6, 3))
        scores = figures @ np.array(model.weights)

        def value(labels):
            return sum(s * y for s, y in zip(scores, labels)) + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

        every = [[n >> i & 1 for i in range(6)] for n in range(64)]
        assert value(model.decode(figures.tolist())) == pytest.approx(max(map(value, every)))


def test_fitted_chain_tells_marked_lines_apart():
    pick = np.random.default_rng(3)
    chains = []
    for _ in range(80):
        labels = np.repeat(pick.integers(0, 2, 4), 3)
        chains.append((np.stack([np.ones(12), labels + pick.normal(0, 0.4, 12)], axis=1), labels))
    model = fit_line_model(chains[:60])
    right = [np.mean(np.array(model.decode(x.tolist())) == y) for x, y in chains[60:]]
    assert np.mean(right) > 0.93


# Token ids


def test_packing_round_trip():
    pick = np.random.default_rng(1)
    for n in (0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 9000):
        for top in (1, 2, 300, 50_000, 2**40, 2**63):
            ids = pick.integers(0, top, n, dtype=np.uint64)
            ids[3:4] = 2**64 - 1
            assert (unpack(*pack(ids), n) == ids).all()


def test_token_file_holds_what_the_tokenizer_gives(spark, documents):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for docs in (odd_documents(spark), documents):
        path = new_table_path(spark, "ids")
        write_token_file(docs, path, tokenizer("word_bpe_49k.json"), 1)
        start = 0
        read = {row.doc_id: row for row in read_token_file(spark, path).collect()}
        for doc_id, text in sorted((row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()):
            ids = library.encode(text or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(read[doc_id].ids, "<u4").tolist() == ids
            assert (read[doc_id].start, read[doc_id].n_tokens) == (start, len(ids))
            start += len(ids)


def test_token_file_of_nothing(spark, documents):
    path = new_table_path(spark, "ids")
    write_token_file(documents.limit(0), path, tokenizer("word_bpe_49k.json"), 1)
    assert read_token_file(spark, path).count() == 0


def test_token_counts_match_the_library(spark, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for docs in (odd_documents(spark), documents):
        texts = {row.doc_id: row.text or "" for row in docs.select("doc_id", "text").collect()}
        for row in count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect():
            assert (row.n_tokens, row.n_bytes) == (len(library.encode(texts[row.doc_id])), len(texts[row.doc_id].encode()))
    assert count_tokens(documents.limit(0), tokenizer("piece_bpe_32k.model")).count() == 0


def test_token_counts_of_random_spacing():
    pick = random.Random(12)
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        counter = TokenCounter(file.read())
    texts = ["".join(pick.choices([" ", "▁", "a", "word", "\u00a0", "\u3000", "\n", "\t", ".", "x▁ ", "  b"], k=pick.randrange(1, 9))) for _ in range(20_000)]
    assert counter.counts(texts) == counter._lengths(texts)


# Secrets: all credentials below are made up for the tests.


def base62_crc(body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def test_secret_spans_match_plain_expressions():
    plain = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile("[0-9a-f]+"), 0, 32),
    }
    pick = random.Random(4)
    bits = ["password", "PassWd", "api_key", "APIKEY", "token", " ", "=", ":", '"', "'", "é", "ſecret", "AKIA", "AKIAAKIA", "Z9" * 5, "abcdef01" * 3, "0", "ghij", "\n", "a" * 33]
    scanner = SecretScanner()
    for _ in range(3000):
        text = "".join(pick.choices(bits, k=pick.randrange(12)))
        want = sorted((m.start(), i, m.end(), k) for i, (k, (p, group, least)) in enumerate(plain.items()) for m in p.finditer(text) if len(m[group]) >= least)
        assert scanner.spans(text) == [(a, b, k) for a, _, b, k in want], text


def test_checksummed_tokens_need_their_checksum(spark):
    body = "A1b2C3" * 5
    good = base62_crc(body)
    bad = "000000" if good != "000000" else "000001"
    raw = bytes(range(78))
    value = int.from_bytes(b"\x04\x88\xad\xe4" + raw[4:] + b"", "big")
    key = value << 32 | int.from_bytes(hashlib.sha256(hashlib.sha256(value.to_bytes(78, "big")).digest()).digest()[:4], "big")
    xprv = ""
    while key:
        key, digit = divmod(key, 58)
        xprv = BASE58[digit] + xprv
    scanner = SecretScanner()
    assert scanner.spans(f"é ghp_{body}{good}.") == [(2, 42, "github")]
    assert scanner.spans(f"ghp_{body}{bad} npm_{body}{bad}") == []
    assert scanner.spans(f"npm_{body}{good}") == [(0, 40, "npm")]
    assert scanner.spans(xprv) == [(0, 111, "xprv")] and scanner.spans(xprv[:-1] + ("2" if xprv[-1] != "2" else "3")) == []


def test_secret_scan_keeps_every_row(documents):
    assert {row.doc_id: len(row.spans) for row in scan_secrets(documents).collect()} == dict.fromkeys(range(1, 10), 0)


# Pages


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<head><title>t</title></head><body><h1>A</h1><p>one  two<p>three<br>four</p>", "A\n\none two\n\nthree\nfour"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>N<tr><td>Long name<td>1</table>", "Name       N\nLong name  1"),
        ("<table><tr><td colspan=2>Both<tr><td>aa<td>b<td>c</table>", "Both\naa  b  c"),
        ("a<script>if (1 < 2) x('</p>')</script><style>p{}</style><!-- no --><b hidden>no</b><i style='display: none'>no</i>b", "ab"),
        ("<details><summary>S</summary>hidden</details><details open><summary>T</summary>shown</details>", "S\nT\nshown"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("a </p> b </div> <c", "a b <c"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<td>d</table>", "a  b\n   c  d"),
        ("<table><tr><td rowspan=0 colspan=2>both<td>b<tr><td>c<tr><td>d</table>", "both  b\n      c\n      d"),
        (f"<table><tr><td>{'w' * 60}<td>b<tr><td>a<td>c</table>", f"{'w' * 60}  b\na{' ' * 61}c"),
        (f"<table><tr><td>{'w' * 130}<td>b<tr><td>a<td>c</table>", f"{'w' * 130}\n{' ' * 122}b\na{' ' * 121}c"),
        ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b><i>no</i></div>", "yes"),
        ("<dialog>no</dialog><dialog open>yes</dialog><video>no</video><canvas>no</canvas>", "yes"),
        ("<svg><title>no</title><text>one</text><text>two</text></svg>", "one\ntwo"),
        ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
        ("<a title=\"x > y\">in</a> out", "in out"),
    ],
)
def test_layout(html, text):
    assert visible_text(html) == text


def test_deep_nesting_and_rows(spark):
    began = time.process_time()
    assert visible_text("<div>" * 50_000 + "x") == "x"
    assert visible_text("<p><button>" + "<div>" * 50_000 + "x") == "x"
    assert time.process_time() - began < 5
    for tags in ("<ul><li>a", "<blockquote>a", "<table><tr><td>a", "<ol><li><div>a"):
        assert visible_text(tags * 5_000).count("a") == 5_000
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (2, None)], "page_id long, html string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "a"), (1, "a"), (2, "")]


def random_page(pick: random.Random, depth: int = 0) -> tuple[str, list[str] | str]:
    """A made-up element as HTML, and what it shows: a string for text within a line, or else whole lines."""
    word = "".join(pick.choices("abc", k=pick.randrange(1, 6)))
    kind = pick.choice(["text", "b", "hidden", "div", "ul", "ol", "table"][: 7 if depth < 3 else 3])
    if kind == "text":
        return f" {word} ", f" {word} "
    if kind == "b":
        return f"<b>{word}</b>", word
    if kind == "hidden":
        return pick.choice([f"<i hidden>{word}</i>", f"<script>{word}</script>", f"<div style='display:none'><p>{word}</div>"]), ""
    if kind == "table":
        cells = [["".join(pick.choices("abc", k=pick.randrange(1, 9))) for _ in range(3)] for _ in range(pick.randrange(1, 4))]
        widths = [max(len(row[i]) for row in cells) for i in range(3)]
        lines = ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in cells]
        return "<table>" + "".join("<tr>" + "".join(f"<td>{cell}" for cell in row) for row in cells) + "</table>", ["", *lines, ""]
    parts = [random_page(pick, depth + 1) for _ in range(pick.randrange(1, 4))]
    if kind == "div":
        return f"<div>{''.join(html for html, _ in parts)}</div>", plain_lines([shown for _, shown in parts])
    html, lines = "", []
    for i, (inside, shown) in enumerate(parts, 1):
        marker = f"{i}. " if kind == "ol" else "- "
        item = plain_lines([shown])
        while item and not item[0]:
            item.pop(0)
        while item and not item[-1]:
            item.pop()
        lines += [(" " * len(marker) if k else marker) + line if line or not k else "" for k, line in enumerate(item)]
        html += f"<li>{inside}"
    return f"<{kind}>{html}</{kind}>", ["", *lines, ""]


def plain_lines(shown: list[list[str] | str]) -> list[str]:
    """Strings next to each other share a line."""
    lines, line = [], ""
    for part in [*shown, []]:
        if isinstance(part, str):
            line += part
            continue
        if line.strip():
            lines.append(" ".join(line.split()))
        line = ""
        lines += part
    return lines


def test_random_pages_match_a_plain_layout():
    pick = random.Random(14)
    for _ in range(3000):
        parts = [random_page(pick) for _ in range(pick.randrange(1, 5))]
        # Empty lines set blocks apart: one at most, and none at either end.
        want = re.sub("\n\n+", "\n\n", "\n".join(plain_lines([shown for _, shown in parts]))).strip("\n")
        page = "".join(html for html, _ in parts)
        assert re.sub(" +$", "", visible_text(page), flags=re.M) == re.sub(" +$", "", want, flags=re.M), page


# Languages


def test_automaton_knows_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 2, 1, 2]
    moves = suffix_automaton(text)
    inside = {tuple(text[a:b]) for a in range(8) for b in range(a, 9)}
    for n in range(5):
        for code in range(2**n):
            string, state = tuple(1 + (code >> i & 1) for i in range(n)), 0
            for symbol in string:
                state = moves[state].get(symbol) if state is not None else None
            assert (state is not None) == (string in inside)


def test_phrases_match_a_plain_parse():
    samples = (("x", "the cat sat on the mat"), ("y", "der hund und der ball"))
    model = LanguageModel(samples)
    for text in ["the hat", "der ball der cat", "zzz", "o"]:
        symbols, ends = model.symbols_of([text])
        for row, (_, sample) in zip(model.phrases(symbols, ends), samples):
            count, rest = 0, text
            while rest:
                size = max((n for n in range(1, len(rest) + 1) if rest[:n] in sample), default=1)
                count, rest = count + 1, rest[size:]
            assert row[0] == count


def test_language_of_odd_texts(spark, documents):
    got = {row.doc_id: (row.lang_pred, row.score) for row in identify_language(documents, {"en": "word runs alpha beta", "xx": "qqq zzz"}).collect()}
    assert got[1][0] == got[7][0] == "en" and 0 < got[1][1] <= 1
    assert got[4] == got[5] == got[6] == (UNKNOWN, 0.0)
    unlabelled = {row.doc_id: row.lang_pred for row in identify_language(documents, {}).collect()}
    assert [i for i, name in unlabelled.items() if name == UNKNOWN] == [4, 5, 6] and set(unlabelled.values()) == {UNKNOWN, None}


def test_languages_that_share_1500_letters():
    """Both languages are made up; they have the same letters but different words."""
    pick = random.Random(11)
    letters = [chr(0x4E00 + 7 * i) for i in range(1500)]
    words = {name: ["".join(pick.choices(letters, k=3)) for _ in range(600)] for name in "xy"}
    text = lambda name, size: " ".join(pick.choices(words[name], k=size))
    model = LanguageModel(tuple((name, text(name, 7000)) for name in "xy"))
    wanted = [pick.choice("xy") for _ in range(300)]
    assert model.judge([text(name, 12) for name in wanted])[0] == wanted


def test_samples_keep_each_text_with_its_label(spark):
    rows = [(1, "aaa", "x"), (1, "bbb", "y"), (None, "ccc", "x"), (2, None, "x"), (3, "12", "z"), (4, "ddd", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {name: sorted(sample.split()) for name, sample in learn_samples(docs, F.lit(True)).items()} == {"x": ["aaa", "ccc"], "y": ["bbb"]}
