"""Render HTML pages as plain text the way a browser lays them out.

A page is read once. Open elements are kept on a stack, end tags that HTML lets authors
leave out are supplied, and every piece of visible text flows into the layout around it:
blocks begin on lines of their own, paragraphs are set apart by a blank line, list items
carry a mark and are indented by depth, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<[a-zA-Z][^>]*+>""",
    re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.IGNORECASE)
_MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
_COLUMNS = re.compile(r"""colspan\s*=\s*["']?(\d{1,3})""", re.IGNORECASE)
_ROWS = re.compile(r"""rowspan\s*=\s*["']?(\d{1,3})""", re.IGNORECASE)
_START = re.compile(r"""start\s*=\s*["']?(\d{1,9})""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NEVER_SHOWN = frozenset("head script style template noscript title iframe datalist".split())
# Any other start tag, and any text, ends a head that is still open.
_IN_HEAD = frozenset("html head base link meta title noscript noframes style script template".split())
_UNPARSED = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
             for tag in ("script", "style", "title", "textarea", "iframe")}
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_BLOCKS = _SPACED | frozenset("""address article aside body dd details div dt fieldset figcaption footer form header
                              legend li main nav section summary tr caption""".split())
_CELLS = frozenset(("td", "th"))
# A start tag ends open elements of these kinds, up to the nearest element named last.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"tr", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "thead", "tbody"}, {"table"}),
    "body": ({"head"}, {"html"}), "option": ({"option"}, {"select"}),
} | {tag: ({"p"}, {"td", "th", "li", "div", "section", "article", "body"}) for tag in _BLOCKS - {"li", "dt", "dd", "tr", "body", "caption"}}
#: Columns are padded up to this width; wider ones hold running text.
_WIDEST = 40


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the column ``text`` to ``pages``, rendered from ``html``; other columns stay as they are.

    All text that the page shows is kept, from head to foot. A null page gives null, a page
    without visible text an empty text. Broken markup never fails: what is not closed ends
    with its parent, and what is no tag is text. Whole pages are rendered.
    """
    return pages.withColumn("text", F.arrow_udf(_render_all, "string")("html"))


def _render_all(pages: pa.Array) -> pa.Array:
    return pa.array([None if page is None else render(page) for page in pages.to_pylist()], pa.string())


class _Flow:
    """Lines of text that blocks, breaks and words are added to."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.prefix = ""
        self.gap = False

    def add(self, text: str) -> None:
        self.words.append(text)

    def end_line(self) -> None:
        line = " ".join("".join(self.words).split())
        self.words.clear()
        if line:
            self.add_lines([self.prefix + line])
            self.prefix = " " * len(self.prefix)

    def add_lines(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class _Element:
    __slots__ = ("tag", "gone", "unseen", "item", "rows", "outer", "columns", "deep", "spans", "prefix")

    def __init__(self, tag: str, gone: bool, unseen: bool, prefix: str) -> None:
        # What is in an unseen element can be made visible again, but nothing in one that is gone.
        self.tag, self.gone, self.unseen, self.prefix = tag, gone, unseen, prefix
        self.item: int | None = None  # next number of an ordered list
        self.rows: list[list[str]] | None = None  # of a table
        self.outer: _Flow | None = None  # what surrounds a cell
        self.columns = self.deep = 1  # columns and rows of a cell
        self.spans: dict[int, int] = {}  # rows that cells above still take up, by column

    @property
    def hidden(self) -> bool:
        return self.gone or self.unseen

    def add_cell(self, text: str, columns: int, deep: int) -> None:
        """Put a cell into the last row of a table, beside those that reach down into it."""
        row = self.rows[-1]
        while self.spans.get(len(row)):
            self.spans[len(row)] -= 1
            row.append("")
        if deep > 1:
            self.spans.update(dict.fromkeys(range(len(row), len(row) + columns), deep - 1))
        row += [text] + [""] * (columns - 1)

    def add_row(self) -> None:
        for column in self.spans:
            if self.rows and column >= len(self.rows[-1]) and self.spans[column]:
                self.spans[column] -= 1
        self.rows.append([])


def render(page: str) -> str:
    """The visible text of one HTML page."""
    layout, at = _Layout(), 0
    last = page.rfind(">") + 1  # no tag ends behind it
    while token := _TOKEN.search(page, at, last):
        layout.text(page[at: token.start()])
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(page)
        if token[2]:
            tag = token[2].lower()
            if token[1]:
                layout.close(tag)
                continue
            layout.open(tag, token[3])
            if tag in _UNPARSED:
                end = _UNPARSED[tag].search(page, at)
                layout.text(page[at: end.start() if end else len(page)])
                at = end.start() if end else len(page)
    layout.text(page[at:])
    return layout.finish()


def _hides(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element with these attributes is gone, and whether it is unseen (None: as its parent)."""
    if not attributes or not _MAY_HIDE.search(attributes):
        return False, None
    gone, unseen = False, None
    for name, value in _ATTRIBUTE.findall(attributes):
        gone |= name.lower() == "hidden"
        if name.lower() == "style":
            gone |= bool(_NO_DISPLAY.search(value))
            if stated := _VISIBILITY.findall(value):
                unseen = stated[-1].lower() != "visible"
    return gone, unseen


class _Layout:
    def __init__(self) -> None:
        self.flow = _Flow()
        self.stack = [_Element("html", False, False, "")]
        self.open_tags = {"html": 1}

    def text(self, text: str) -> None:
        if self.stack[-1].tag == "head" and text.strip():
            self._end_head()
        if not text or self.stack[-1].hidden:
            return
        text = unescape(text) if "&" in text else text
        if self.open_tags.get("pre"):
            first, *more = text.split("\n")
            self.flow.add(first)
            for line in more:
                self._end_preformatted()
                self.flow.add(line)
        else:
            self.flow.add(text)

    def _end_preformatted(self) -> None:
        self.flow.add_lines([self.flow.prefix + "".join(self.flow.words).rstrip()])
        self.flow.words.clear()

    def _end_head(self) -> None:
        while self.stack[-1].tag == "head":
            self._close_to(len(self.stack) - 1)

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _ENDS:
            ended, within = _ENDS[tag]
            if any(self.open_tags.get(t) for t in ended):
                self._end_implied(ended, within)
        top = self.stack[-1]
        if tag in _VOID:
            if not top.hidden and tag in ("br", "hr"):
                self.flow.block(tag == "hr")
            return
        gone, unseen = _hides(attributes)
        element = _Element(tag, top.gone or gone or tag in _NEVER_SHOWN, top.unseen if unseen is None else unseen, self.flow.prefix)
        if not element.hidden:
            if tag in _BLOCKS:
                nested = tag in ("ul", "ol") and self.open_tags.get("li")
                self.flow.block(tag in _SPACED and not nested)
                element.prefix = self.flow.prefix
            if tag == "li":
                self.flow.prefix = self.flow.prefix + self._mark()
            elif tag == "ol":
                start = _START.search(attributes)
                element.item = int(start[1]) if start else 1
            elif tag == "table":
                element.rows = []
            elif tag == "tr" and (table := self._table()):
                table.add_row()
            elif tag == "option":
                self.flow.add(" ")
            elif tag in _CELLS and self._table():
                columns = _COLUMNS.search(attributes)
                element.columns = int(columns[1]) if columns else 1
                rows = _ROWS.search(attributes)
                element.deep = int(rows[1]) if rows else 1
                element.outer, self.flow = self.flow, _Flow()
        self.stack.append(element)
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def _mark(self) -> str:
        around = next((e for e in reversed(self.stack) if e.tag in ("ul", "ol")), None)
        if around is None or around.item is None:
            return "- "
        around.item += 1
        return f"{around.item - 1}. "

    def _table(self) -> _Element | None:
        if not self.open_tags.get("table"):
            return None
        return next((e for e in reversed(self.stack) if e.rows is not None), None)

    def _end_implied(self, ended: set[str], within: set[str]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in within:
                return
            if self.stack[depth].tag in ended:
                self._close_to(depth)
                if not any(self.open_tags.get(t) for t in ended):
                    return
                self._end_implied(ended, within)
                return

    def close(self, tag: str) -> None:
        if not self.open_tags.get(tag) or tag == "html":
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self._close_to(depth)
                return
            if self.stack[depth].tag in _CELLS and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body"):
                return  # an end tag in a cell does not reach beyond it

    def _close_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._leave(self.stack.pop())

    def _leave(self, element: _Element) -> None:
        tag = element.tag
        self.open_tags[tag] -= 1
        if element.hidden:
            return
        if element.outer is not None:
            cell, self.flow = self.flow.text(), element.outer
            table = self._table()
            if not table.rows:
                table.add_row()
            table.add_cell(cell, element.columns, element.deep)
        elif tag == "pre" and self.flow.words:
            self._end_preformatted()
        elif element.rows:
            self.flow.end_line()
            self.flow.add_lines(_aligned(element.rows))
        if tag in _BLOCKS:
            nested = tag in ("ul", "ol") and self.open_tags.get("li")
            self.flow.block(tag in _SPACED and not nested)
            self.flow.prefix = element.prefix

    def finish(self) -> str:
        self._close_to(1)
        return self.flow.text()


def _aligned(rows: list[list[str]]) -> list[str]:
    """The lines of a table, with every column as wide as its widest cell, within limits."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            wide = max(map(len, cell.split("\n")))
            widths[i:i + 1] = [max(wide, widths[i]) if i < len(widths) else wide]
    lines = []
    for row in rows:
        cells = [cell.split("\n") for cell in row]
        for i in range(max(map(len, cells), default=0)):
            parts = [(c[i] if i < len(c) else "").ljust(min(w, _WIDEST)) for c, w in zip(cells, widths)]
            if line := "  ".join(parts).rstrip():
                lines.append(line)
    return lines
