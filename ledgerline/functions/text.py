"""String helpers for codes, free-text notes and parameter lists.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Personal-recognizance patterns: PR or P/R in any case, bounded by characters that are
# not ASCII letters. The standard test needs a non-letter before the token, or the
# token at the very start with a non-letter after it; the bare-token variant also
# accepts a token that is the whole text.
RECOGNIZANCE_PATTERN = r"[^A-Za-z][Pp]/?[Rr]([^A-Za-z]|$)|^[Pp]/?[Rr][^A-Za-z]"
RECOGNIZANCE_BARE_PATTERN = r"(^|[^A-Za-z])[Pp]/?[Rr]([^A-Za-z]|$)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: str | Column) -> Column:
    """Court, disposition and facility codes compare ignoring case and trailing spaces."""
    return F.upper(F.rtrim(col_of(c)))


def normalize_value(value: str | None) -> str | None:
    """The same normal form for a value given on the Spark driver (a parameter)."""
    return None if value is None else value.rstrip(" ").upper()


def clean_notes(c: str | Column) -> Column:
    """Each carriage return and each line feed becomes one space (CRLF gives two)."""
    return F.translate(col_of(c), "\r\n", "  ")


def mentions_recognizance(notes: str | Column, bare_token: bool = False) -> Column:
    """True when cleaned notes mention release on personal recognizance.

    NULL notes give NULL, which every filter treats as false.
    """
    pattern = RECOGNIZANCE_BARE_PATTERN if bare_token else RECOGNIZANCE_PATTERN
    return col_of(notes).rlike(pattern)


def split_tokens(c: str | Column, delimiter: str = ",") -> Column:
    """The list's tokens: trailing spaces of the whole text dropped, empty tokens kept.

    A NULL text gives a NULL array; callers explode it with ``posexplode_outer``
    so that it still yields one NULL token.
    """
    text = col_of(c) if delimiter == " " else F.rtrim(col_of(c))
    return F.split(text, re.escape(delimiter), -1)


def split_list(text: str | None, delimiter: str = ",") -> list[str | None]:
    """Tokens of a parameter list given on the Spark driver, by the rules of ``split_tokens``."""
    if text is None:
        return [None]
    if delimiter != " ":
        text = text.rstrip(" ")
    return text.split(delimiter)


def in_list(c: str | Column, values: Iterable[str | None]) -> Column:
    """``c IN (values)`` comparing normal forms; NULL never matches, and neither
    does its negation."""
    wanted = sorted({v for v in (normalize_value(x) for x in values) if v is not None})
    if not wanted:
        return F.when(col_of(c).isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return normalize_code(c).isin(wanted)
