"""Visible text of web pages, laid out as a browser would show it.

Tags open and close elements as HTML's rules for omitted tags say.  Invisible
elements and all inside them are left out.  Blocks start on lines of their own,
list items get a bullet or number, and the cells of a table are aligned.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from portlake.llm.batches import add_columns

#: Cells are padded to their column's width, but not beyond this many characters.
WIDEST = 40

VOID = set("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
INVISIBLE = set("head script style template noscript title object iframe audio video canvas svg datalist".split())
#: What can stand in a head; any other tag ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks set off by an empty line, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
LINES = set("""address article aside body caption center dd details dialog div dt fieldset figcaption footer form
header hr html legend li main menu nav option section summary tr""".split())
#: What an opening tag closes first, and the elements beyond which it closes nothing.
_CELL = {"td", "th"}
_ROW = _CELL | {"tr"}
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "option": ({"option"}, {"select"}), "td": (_CELL, {"table"}), "th": (_CELL, {"table"}),
                "tr": (_ROW, {"table"})} | {t: (_ROW | {"thead", "tbody", "tfoot", "caption"}, {"table"})
                                            for t in ("thead", "tbody", "tfoot")}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


class _Lines:
    """Text that grows at its end, with white space collapsed."""

    def __init__(self):
        self.parts: list[str] = []
        self._gap = ""

    def new_line(self, lines: int = 1) -> None:
        if self.parts and self._gap.count("\n") < lines:
            self._gap = "\n" * lines

    def put(self, text: str) -> None:
        self.parts += [self._gap, text]
        self._gap = ""

    def flow(self, text: str) -> None:
        words = text.split()
        if self.parts and not self._gap and (not words or text[0].isspace()):
            self._gap = " "
        if words:
            self.put(" ".join(words))
            if text[-1].isspace():
                self._gap = " "

    def text(self) -> str:
        return "".join(self.parts)


class _Page(HTMLParser):
    """Keeps the open elements and writes text into the innermost cell or the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.count: dict[str, int] = {}
        self.hidden_from: int | None = None
        self.out = [_Lines()]
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open and self.open[-1] == "head" and tag not in IN_HEAD:
            self._pop()
        if tag in IMPLIED_ENDS:
            ends, scope = IMPLIED_ENDS[tag]
            self._close_innermost(ends, scope)
        elif tag in SPACED or tag in LINES:
            self._close_innermost({"p"}, _CELL | {"table", "button"})
        if tag in VOID:
            if self.hidden_from is None:
                self._void(tag, dict(attrs))
            return
        self.open.append(tag)
        self.count[tag] = self.count.get(tag, 0) + 1
        if self.hidden_from is not None:
            return
        given = dict(attrs)
        if tag in INVISIBLE or "hidden" in given or _HIDDEN_STYLE.search(given.get("style") or ""):
            self.hidden_from = len(self.open)
            return
        self._line(tag)
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in _CELL and self.tables:
            self.out.append(_Lines())
        elif tag in ("ul", "ol", "menu"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            at = self.lists[-1] if self.lists else None
            if at is not None:
                self.lists[-1] = at + 1
            self.out[-1].put("  " * (len(self.lists) - 1) + ("- " if at is None else f"{at + 1}. "))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        scope = {"table"} if tag in _ROW else set() if tag in ("table", "body", "html") else _CELL
        self._close_innermost({tag}, scope)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and not data.isspace():
            self._pop()
        if self.hidden_from is not None:
            return
        if self.count.get("pre"):
            self.out[-1].put(data)
        else:
            self.out[-1].flow(data)

    def _void(self, tag: str, given: dict) -> None:
        if tag == "br":
            self.out[-1].new_line()
        elif tag == "hr":
            self._line(tag)
        elif tag == "img" and given.get("alt"):
            self.out[-1].flow(given["alt"])

    def _line(self, tag: str) -> None:
        if tag in SPACED and not (tag in ("ul", "ol") and self.lists):
            self.out[-1].new_line(2)
        elif tag in SPACED or tag in LINES:
            self.out[-1].new_line()

    def _close_innermost(self, tags: set[str], scope: set[str]) -> None:
        """Closes the outermost open element of ``tags`` that lies inside ``scope``."""
        if not any(self.count.get(t) for t in tags):
            return
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in tags:
                found = at
                if len(tags) == 1:
                    break
            elif self.open[at] in scope:
                break
        while found is not None and len(self.open) > found:
            self._pop()

    def _pop(self) -> None:
        tag = self.open.pop()
        self.count[tag] -= 1
        if self.hidden_from is not None:
            if len(self.open) < self.hidden_from:
                self.hidden_from = None
            return
        if tag in _CELL and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(" ".join(self.out.pop().text().split()))
        elif tag == "table":
            self._write_table(self.tables.pop())
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        self._line(tag)

    def _write_table(self, rows: list[list[str]]) -> None:
        widths: list[int] = []
        for row in rows:
            widths += [0] * (len(row) - len(widths))
            for i, cell in enumerate(row):
                widths[i] = max(widths[i], min(len(cell), WIDEST))
        for row in rows:
            if any(row):
                self.out[-1].new_line()
                self.out[-1].put(" | ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip())

    def finish(self) -> str:
        self.close()
        while self.open:
            self._pop()
        return self.out[0].text().strip()


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees; empty for None."""
    page = _Page()
    page.feed(html or "")
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of column ``html``.

    NULL and empty pages have an empty text.  Unclosed, crossed and stray tags are
    repaired, never an error.  An existing column ``text`` is replaced; repeated
    rows are treated alike.
    """
    return add_columns(pages, "html", {"text": "string"}, lambda: lambda rows: [(visible_text(h),) for h in rows])
