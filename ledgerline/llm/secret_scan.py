"""Finding credentials in texts.

One pass of an Aho-Corasick automaton over the ASCII-lowered text finds every
keyword that a credential starts with; the regular expression of a kind is then
matched at those places only. Runs of hexadecimal digits have no keyword: a run
of 32 covers two neighbouring probes 16 bytes apart, so probing every 16th byte
finds the places to look. Kinds that carry their own checksum (GitHub and npm
tokens, extended private keys) count only if it is right.

Results: one row per document, repeated rows included. A null or empty text
has no spans. Spans are in code points, end exclusive. Within a kind, spans never
overlap (the leftmost wins); spans of different kinds may. Texts are scanned whole.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_columns

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
MIN_HEX = 32


def crc_suffix_holds(token: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the 30 before them."""
    body, said = token[-36:-6], token[-6:].decode()
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == said


def base58_check_holds(token: bytes) -> bool:
    """Whether the last four bytes are the start of the double SHA-256 of the rest."""
    value = 0
    for char in token.decode():
        value = value * 58 + BASE58.index(char)
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


# kind: keywords (lower case), the expression that must match at the keyword, and a check of the match.
KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 8,
    ),
    "access": (("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": ((), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= MIN_HEX),
    "github": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: crc_suffix_holds(m[0]),
    ),
    "npm": (("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_suffix_holds(m[0])),
    "xprv": (("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), lambda m: base58_check_holds(m[0])),
}
ORDER = {kind: i for i, kind in enumerate(KINDS)}

_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True


def _hex_starts(raw: bytes) -> list[int]:
    """Starts of the digit runs that hold two neighbouring probes."""
    step = MIN_HEX // 2
    probes = _IS_HEX[np.frombuffer(raw, np.uint8)[::step]]
    starts, done = [], 0
    for at in np.flatnonzero(probes[:-1] & probes[1:]) * step:
        if at >= done:
            start = int(at)
            while start and _IS_HEX[raw[start - 1]]:
                start -= 1
            starts.append(start)
            done = KINDS["hex"][1].match(raw, start).end()
    return starts


class SecretScanner:
    """Finds the spans of one text at a time; build one per task."""

    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for kind, (words, _, _) in KINDS.items():
            for word in words:
                self.keywords.add_word(word, (kind, len(word)))
        self.keywords.make_automaton()

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, kind) in code points, by start, then kind as listed."""
        if not text:
            return []
        raw = text.encode()
        # One character per byte, so that places in the scanned string are byte offsets.
        places = [(kind, end + 1 - size) for end, (kind, size) in self.keywords.iter(raw.lower().decode("latin-1"))]
        places += [("hex", start) for start in _hex_starts(raw)]
        found, done = [], dict.fromkeys(KINDS, 0)
        for kind, start in sorted(places, key=lambda place: place[1]):
            _, pattern, holds = KINDS[kind]
            if start >= done[kind] and (match := pattern.match(raw, start)):
                done[kind] = match.end()
                if holds(match):
                    found.append((start, match.end(), kind))
        if found and len(raw) != len(text):
            inner = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) == 0x80)
            found = [(a - bisect_left(inner, a), b - bisect_left(inner, b), kind) for a, b, kind in found]
        return sorted(found, key=lambda span: (span[0], ORDER[span[2]]))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, an array of (start, end, kind), for every row of ``docs``."""

    def make():
        scanner = SecretScanner()

        def step(keys, texts):
            return keys, [[{"start": a, "end": b, "kind": k} for a, b, k in scanner.spans(x)] for x in texts]

        return step

    return map_columns(
        docs, [key, text], make, f"{key} {docs.schema[key].dataType.simpleString()}, spans array<struct<start:bigint,end:bigint,kind:string>>"
    )
