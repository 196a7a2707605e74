"""The visible text of web pages, laid out as a browser would show it.

A tolerant tree builder supplies the end tags that HTML lets authors leave out and
ignores those that match nothing. Elements are laid out as they close: paragraphs
are set apart, list items get their marker and indent, table cells are put in
columns, spanning ones included. Text that is not shown (head, scripts, styles, templates, hidden
attributes, ``display:none``, ``visibility:hidden`` unless made visible again inside, closed details and
dialogs, what stands in for media that cannot be played) is left out; all other text is kept.

Results: one row per page, repeated rows included; null and empty pages have an empty
text. Pages are read whole, and nesting may be of any depth; beyond ``DEEPEST`` levels of
lists, quotes and tables text is no longer indented. A cell wider than ``WIDEST_COLUMN`` keeps its line, and
the cells to its right follow on the next one, in their columns.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_columns

_TAG = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S
)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe".split())
UNSEEN = frozenset("head script style title noscript template iframe object datalist video audio canvas defs desc metadata".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset("address article aside body details dialog div dd dt fieldset figcaption footer form header html legend li main nav section summary caption svg text".split())
# Start tag: (open elements that it ends, elements that these searches stop at).
ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th".split())
OWN_FLOW = frozenset("li td th table caption blockquote".split())
WIDEST_COLUMN = 120
DEEPEST = 50
MOST_SPANNED = 1000, 65_534  # columns, rows


class Flow:
    """Lines of laid-out text with the line being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def add(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self._write(first)
            for line in rest:
                self.lines.append("".join(self.line))
                self.line = [line] if line else []
            return
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self._write(text)

    def _write(self, text: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.blank |= spaced

    def take(self, lines: list[str]) -> None:
        """Puts finished lines below."""
        if lines:
            self.end_line()
            self._write("")
            self.lines += lines

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def in_columns(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Table rows of (cell lines, columns spanned, rows spanned) as lines with aligned cells."""
    widths: dict[int, int] = {}
    free_from: dict[int, int] = {}  # first row in which a column is free again
    placed, spanning = [], []
    for at, row in enumerate(rows):
        column, cells = 0, []
        for lines, across, down in row:
            while free_from.get(column, 0) > at:
                column += 1
            width = min(max(map(len, lines), default=0), WIDEST_COLUMN)
            if across == 1:
                widths[column] = max(widths.get(column, 0), width)
            else:
                spanning.append((column, across, width))
            if down > 1:
                free_from.update(dict.fromkeys(range(column, column + across), at + down))
            cells.append((column, lines))
            column += across
        placed.append(cells)
    for column, across, width in spanning:  # the last column spanned makes up for what is missing
        last = column + across - 1
        there = sum(widths.get(c, 0) for c in range(column, last + 1)) + 2 * (across - 1)
        widths[last] = widths.get(last, 0) + max(0, width - there)
    starts, left = {}, 0
    for column in range(max((cells[-1][0] for cells in placed if cells), default=0) + 1):
        starts[column] = left
        left += widths.get(column, 0) + 2
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if i < len(lines) and lines[i]:
                    if len(line) > max(0, starts[column] - 1):
                        out.append(line)
                        line = ""
                    line = line.ljust(starts[column]) + lines[i]
            out.append(line.rstrip())
    return out


def _number(written: str | None, most: int, otherwise: int = 1) -> int:
    return min(int(written), most) if written and written.isdecimal() and len(written) < 10 else otherwise


class Element:
    __slots__ = ("name", "flow", "level", "unseen", "invisible", "as_is", "marker", "count", "rows", "across", "down", "shown")

    def __init__(self, name: str, parent: Element | None, attributes: dict[str, str]):
        self.name = name
        own = parent is None or name in OWN_FLOW and parent.level < DEEPEST
        self.flow = Flow() if own else parent.flow
        self.level = parent.level + own if parent is not None else 0
        self.shown = name != "details" or "open" in attributes
        style = {what.lower(): value.lower() for what, value in _STYLE.findall(attributes.get("style", ""))}
        unseen = name in UNSEEN or "hidden" in attributes or style.get("display") == "none" or name == "dialog" and "open" not in attributes
        self.unseen = parent is not None and (parent.unseen or unseen or not parent.shown and name != "summary")
        self.invisible = style["visibility"] in ("hidden", "collapse") if style.get("visibility", "inherit") != "inherit" else parent is not None and parent.invisible
        self.as_is = name == "pre" or parent is not None and parent.as_is
        self.count = _number(attributes.get("start"), 10**9)
        self.rows = [] if name == "table" else parent.rows if parent is not None else None
        self.across = max(1, _number(attributes.get("colspan"), MOST_SPANNED[0]))
        self.down = _number(attributes.get("rowspan"), MOST_SPANNED[1]) or MOST_SPANNED[1]  # 0: to the end
        self.marker = "- "


def _attributes(written: str) -> dict[str, str]:
    if not written.strip(" /"):
        return {}
    return {name.lower(): unescape(value.strip("\"'")) for name, value in _ATTRIBUTE.findall(written)}


class Page:
    """Builds the tree of one page and lays it out on the way."""

    def __init__(self):
        self.open = [Element("", None, {})]
        self.places: dict[str, list[int]] = {}  # of the open elements of each name in ``open``

    def start(self, name: str, written: str) -> None:
        ends, stops = ENDS.get(name, ((), ()))
        if ends:
            self._end_first(ends, stops)
        if name in BLOCKS:
            self._end_first({"p"}, TABLE_PARTS | {"button", "li", "dd"})
        top = self.open[-1]
        if name == "br":
            if not top.unseen:
                top.flow.end_line(always=True)
            return
        if name in VOID:
            if name == "hr":
                top.flow.block(True)
            return
        if name in ("td", "th", "tr") and top.rows is None:
            name = "div"  # a cell outside any table
        attributes = _attributes(written)
        element = Element(name, top, attributes)
        if name == "li" and self._last("ol") > self._last("ul"):
            owner = self.open[self._last("ol")]
            number = _number(attributes.get("value"), 10**9, owner.count)
            element.marker, owner.count = f"{number}. ", number + 1
        if not element.unseen:
            if name in BLOCKS and element.flow is top.flow:
                element.flow.block(name in SPACED)
            if name == "tr":
                element.rows.append([])
        self.places.setdefault(name, []).append(len(self.open))
        self.open.append(element)

    def _last(self, name: str) -> int:
        """The place of the innermost open element of this name, or 0."""
        places = self.places.get(name)
        return places[-1] if places else 0

    def _end_first(self, names, stops) -> None:
        """Closes the innermost open element of ``names`` and all inside it, unless one of ``stops`` is between."""
        place = max(map(self._last, names))
        if place and place > max(map(self._last, stops), default=0):
            while len(self.open) > place:
                self.close()

    def end(self, name: str) -> None:
        self._end_first({name}, () if name in TABLE_PARTS else {"td", "th", "table"})

    def close(self) -> None:
        element, top = self.open.pop(), self.open[-1]
        self.places[element.name].pop()
        if element.unseen:
            return
        flow = element.flow
        if flow is top.flow:
            if element.name in BLOCKS:
                flow.block(element.name in SPACED)
            return
        lines = flow.finished()
        if element.name in ("td", "th"):
            if not element.rows:
                element.rows.append([])
            element.rows[-1].append((lines, element.across, element.down))
            return
        if element.name == "li":
            lines = [(element.marker if not i else " " * len(element.marker)) + line if line or not i else "" for i, line in enumerate(lines)]
        elif element.name == "blockquote":
            lines = [f"> {line}".rstrip() for line in lines]
        elif element.name == "table":
            lines = lines + in_columns(element.rows)
        spaced = element.name in SPACED
        top.flow.block(spaced)
        top.flow.take(lines)
        top.flow.block(spaced)

    def text(self, text: str) -> None:
        top = self.open[-1]
        if text and top.shown and not top.unseen and not top.invisible:
            top.flow.add(unescape(text), top.as_is)

    def result(self) -> str:
        while len(self.open) > 1:
            self.close()
        return "\n".join(self.open[0].flow.finished()).replace("\xa0", " ").strip("\n")


def visible_text(html: str | None) -> str:
    page, at, html = Page(), 0, html or ""
    while match := _TAG.search(html, at):
        page.text(html[at : match.start()])
        at = match.end()
        closing, name, written = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if closing:
            page.end(name)
            continue
        page.start(name, written)
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            stop = end.start() if end else len(html)
            page.text(html[at:stop])
            at = stop
    page.text(html[at:])
    return page.result()


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and ``text`` for every row of ``pages``."""
    kind = pages.schema[key].dataType.simpleString()
    return map_columns(pages, [key, html], lambda: lambda keys, found: (keys, list(map(visible_text, found))), f"{key} {kind}, text string")
